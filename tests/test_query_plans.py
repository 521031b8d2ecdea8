"""Test physical plan properties that cannot be verified from query results on small datasets."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from riskmart import catalog
from riskmart.cli import QUERIES
from riskmart.operators import frames
from riskmart.queries.inputs import read_silver_table
from riskmart.session import get_shared_dir, apply_planning_defaults


def get_query_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.fixture
def no_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def eager_skew_handling(spark, no_broadcasts):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize("dataset", catalog.EXTRACTS)
def test_cleaning_uses_no_shuffles_or_python_udfs(spark, awkward_folder, dataset):
    assert not re.search(
        "Exchange|Python",
        get_query_plan(read_silver_table(spark, awkward_folder, dataset)),
    )


def test_ledger_report_prunes_unused_columns(spark, awkward_folder):
    plan = get_query_plan(QUERIES["bad_rate_by_mob"](spark, awkward_folder))
    assert re.findall(r"(\w+):string", re.search("ReadSchema: (.*)", plan)[1]) == [
        "loan_start_date",
        "installment_num",
        "due_amt",
        "overdue_amt",
        "snapshot_date",
    ]
    assert "StringEndsWith(snapshot_date,-01)" in plan


def test_train_window_filter_is_pushed_down(spark, awkward_folder):
    plan = get_query_plan(QUERIES["approx_cap_bounds"](spark, awkward_folder))
    assert "GreaterThanOrEqual(snapshot_date,2023-04-01)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "preloan_click_features",
        "point_in_time_click_features",
        "click_leakage_audit",
        "rolling_split_summary",
        "label_definition_grid",
        "model_evaluation",
        "column_summaries",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(
    spark, awkward_folder, name
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python",
        get_query_plan(QUERIES[name](spark, awkward_folder)),
    )


def test_clicks_are_aggregated_before_shuffle(spark, awkward_folder, no_broadcasts):
    plan = (
        QUERIES["preloan_click_features"](spark, awkward_folder)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    exchange_children = re.findall(r"Exchange.*\n\W*(\w+)", plan)
    assert exchange_children and set(exchange_children) <= {
        "HashAggregate",
        "ObjectHashAggregate",
    }


def test_query_does_not_modify_session_config(spark, awkward_folder):
    session = spark.newSession()
    original_conf = session.conf.getAll
    QUERIES["bad_rate_by_mob"](session, awkward_folder).collect()
    assert session.conf.getAll == original_conf


def test_planning_defaults_preserve_existing_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.codegen.hugeMethodLimit", "9000")
    assert (
        apply_planning_defaults(session).conf.get("spark.sql.codegen.hugeMethodLimit")
        == "9000"
    )
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_only_dataframes_within_row_limit_are_broadcast(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(frames, "SMALL_ROWS", 10)
    large_df = spark.range(11)
    assert "Broadcast" not in get_query_plan(
        large_df.join(frames.broadcast_if_small(large_df), "id")
    )
    assert "Broadcast" in get_query_plan(
        large_df.join(frames.broadcast_if_small(spark.range(10)), "id")
    )
    assert (
        frames.materialize_by_size(large_df).count() == 11
        and not frames.materialize_by_size(large_df).isLocal()
    )
    assert frames.materialize_by_size(spark.range(10)).isLocal()


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(spark)
