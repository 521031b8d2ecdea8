import pytest
import tiktoken

from riskmart.llm import frames, queries


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test twice: with the default broadcast thresholds, then with lower ones to force shuffle joins."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def vocabulary():
    return queries.load_production_vocabulary()


@pytest.fixture(scope="session")
def library_encoding(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
