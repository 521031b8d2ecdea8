import pytest

from riskmart.operators import ranking
from riskmart.sources.mart import Mart
from tests import awkward
from tests.support import get_local_session


@pytest.fixture(scope="session")
def spark():
    return get_local_session()


@pytest.fixture
def mart(spark, tmp_path):
    return Mart(spark, str(tmp_path / "mart"))


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("awkward")
    awkward.write_edge_case_tables(folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    awkward.write_empty_tables(folder)
    return str(folder)


@pytest.fixture
def many_partitions(spark, monkeypatch):
    """Simulate large inputs by disabling AQE partition coalescing and forcing range-partitioned ranking."""
    monkeypatch.setattr(ranking, "ONE_RANGE_ROWS", 0)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
