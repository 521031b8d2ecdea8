from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from riskmart.operators.frames import create_small_df
from riskmart.sources.schemas import build_schema
from riskmart.sources.storage import Storage

SCHEMA = build_schema({"key": "string", "amount": "bigint", "snapshot_date": "date"})
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def table(mart):
    return mart.table("amounts", SCHEMA)


def rows(table, *records):
    return create_small_df(table.spark, records, SCHEMA)


def read_sorted_rows(table):
    return sorted(map(tuple, table.read_or_empty().collect()))


def files(table, month):
    return sorted(Path(table.path, f"snapshot_date={month}").glob("*.parquet"))


def add_up(amounts):
    return amounts.groupBy("key", "snapshot_date").agg(F.sum("amount").alias("amount"))


def test_replace_partitions_leaves_other_partitions_untouched(table):
    table.replace_partitions(rows(table, ("a", 1, JANUARY), ("b", 2, FEBRUARY)))
    january_files = files(table, JANUARY)
    table.replace_partitions(rows(table, ("c", 3, FEBRUARY)))
    assert read_sorted_rows(table) == [("a", 1, JANUARY), ("c", 3, FEBRUARY)]
    assert files(table, JANUARY) == january_files


def test_replace_partitions_clears_expected_partition_without_rows(table):
    table.replace_partitions(rows(table, ("a", 1, JANUARY), ("b", 2, FEBRUARY)))
    table.replace_partitions(rows(table), [(FEBRUARY,)])
    assert read_sorted_rows(table) == [("a", 1, JANUARY)]


def test_overwrite_drops_old_partitions_and_limits_rows_per_file(mart):
    table = mart.table("amounts", SCHEMA, max_rows_per_file=2)
    table.overwrite(rows(table, ("a", 1, JANUARY)))
    table.overwrite(rows(table, *[("b", 2, FEBRUARY)] * 5))
    assert read_sorted_rows(table) == [("b", 2, FEBRUARY)] * 5
    assert len(files(table, FEBRUARY)) == 3


@pytest.fixture
def totals(mart):
    return mart.batched(
        "totals", SCHEMA, combine=add_up, partition="snapshot_date", fan_in=3
    )


def current(totals, months=None):
    return sorted(map(tuple, totals.read(months).collect()))


def test_batch_replay_is_idempotent(totals):
    assert current(totals) == []
    for batch_id in (0, 1, 1):
        totals.add(rows(totals, ("a", 2, JANUARY), ("a", 3, JANUARY)), batch_id)
    assert current(totals) == [("a", 10, JANUARY)]
    with pytest.raises(ValueError, match="another stream"):
        totals.add(rows(totals), 0)


def test_small_batch_appends_without_rewriting_existing_files(spark, totals):
    totals.add(rows(totals, *((str(key), 1, JANUARY) for key in range(1000))))
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in Path(totals.path).rglob("*.parquet")
    }
    totals.add(rows(totals, ("7", 1, JANUARY), ("7", 1, FEBRUARY)))
    new_files = set(Path(totals.path).rglob("*.parquet")) - set(original_mtimes)
    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert spark.read.parquet(*map(str, new_files)).count() == 2
    assert len(current(totals)) == 1001 and ("7", 2, JANUARY) in current(totals)
    assert (
        current(totals, [FEBRUARY]) == [("7", 1, FEBRUARY)]
        and len(totals.read([FEBRUARY]).inputFiles()) == 1
    )


@pytest.mark.parametrize(
    "unmarked, visible",
    [("batches-2-3", 2), ("batches-0-3", 3)],
    ids=["batch", "compaction"],
)
def test_interrupted_write_causes_no_data_loss_or_duplicates(
    totals, monkeypatch, unmarked, visible
):
    original_write_text = Storage.write_text
    batch_df = rows(totals, ("a", 1, JANUARY))

    def fail_before_commit_marker(self, path):
        if path.endswith(unmarked):
            raise InterruptedError
        original_write_text(self, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "write_text", fail_before_commit_marker)
        for batch_id in range(3):
            totals.add(batch_df, batch_id)
    assert current(totals) == [("a", visible, JANUARY)]

    for batch_id in (2, 3):
        totals.add(batch_df, batch_id)
    assert current(totals) == [("a", 4, JANUARY)]
    assert len(totals.read().inputFiles()) == 2 and len(totals.superseded()) == 3


def test_writers_with_different_fan_in_do_not_duplicate_keys(totals):
    for table in (totals, replace(totals, fan_in=2), totals):
        table.add(rows(totals, ("a", 1, JANUARY)))
    assert current(totals) == [("a", 3, JANUARY)]


def test_run_log_state_reflects_latest_event(mart):
    with mart.run_log.step("load", [JANUARY, FEBRUARY]):
        assert mart.run_log.finished("load") == set()
    with pytest.raises(InterruptedError), mart.run_log.step("load", [FEBRUARY]):
        raise InterruptedError
    Path(mart.root, "run_log", "load", "99999999999999999999-cut.json").write_text(
        '{"months": ["2024-'
    )
    assert mart.run_log.states("load") == {JANUARY: "finished", FEBRUARY: "failed"}


def test_run_log_reports_noncontiguous_months_without_opening_files(mart, monkeypatch):
    months = [date(2024, 5, 1), JANUARY, date(2023, 12, 1), FEBRUARY]
    with pytest.raises(OSError), mart.run_log.step("load", months):
        raise OSError("disk full")
    monkeypatch.delattr(Storage, "read_text")
    assert mart.run_log.states("load") == dict.fromkeys(months, "failed")
    assert [
        path.read_text()
        for path in Path(mart.root, "run_log", "load").glob("*failed.event")
    ] == ["disk full"] * 2
