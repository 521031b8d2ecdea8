"""Test that each stream matches its reference SQL after incremental input, a restart and a replay of its last batch."""

from pathlib import Path

import pytest

from riskmart import catalog
from riskmart.queries import streams_sql
from riskmart.queries.inputs import read_silver_table
from riskmart.sources.extracts import read_parquet
from riskmart.streaming import scores, stores
from riskmart.streaming.files import read_stream
from tests import awkward
from tests.support import assert_same_table, run_sql, write_source_file


@pytest.fixture
def feed(spark, mart, tmp_path):
    """Stream half of each table, delete the last checkpoint commit to force a replay, then stream the rest."""

    def run_with_replay(start_query, **tables):
        for part in range(2):
            for name, rows in tables.items():
                write_source_file(
                    tmp_path / "inbox" / f"{name}.parquet" / f"part-{part}.parquet",
                    name,
                    rows[part::2],
                )
            start_query(
                *(read_stream(spark, str(tmp_path / "inbox"), name) for name in tables)
            ).awaitTermination()
            if part == 0:
                (commit_file,) = Path(mart.root, "stream_progress").rglob("commits/0")
                commit_file.unlink()
                commit_file.with_name(".0.crc").unlink(missing_ok=True)

    return run_with_replay


def test_labels(mart, feed, awkward_folder):
    feed(
        lambda ledger_stream: stores.stream_labels(mart, ledger_stream),
        loan_ledger=awkward.ledger(),
    )
    assert_same_table(
        mart.streamed_labels.read(),
        run_sql(streams_sql.STREAM_LEDGER_LABELS, awkward_folder),
    )


def test_preloan_clicks(spark, mart, feed, awkward_folder):
    ledger_df = read_silver_table(spark, awkward_folder, catalog.LEDGER)
    feed(
        lambda click_stream: stores.stream_preloan_clicks(
            mart, click_stream, ledger_df
        ),
        clickstream=awkward.clickstream(),
    )
    averages_df = mart.click_totals.read().selectExpr(
        "customer_id", "n_click_rows AS n_pairs", *catalog.CLICK_MEANS
    )
    assert_same_table(
        averages_df, run_sql(streams_sql.STREAM_PRELOAN_CLICKS, awkward_folder)
    )


def test_applications(mart, feed, awkward_folder):
    feed(
        lambda *streams: stores.stream_applications(mart, *streams),
        customer_attributes=awkward.attributes(),
        customer_financials=awkward.financials(),
    )
    applications_df = mart.applications.read().drop("batch_id")
    assert_same_table(
        applications_df, run_sql(streams_sql.STREAM_APPLICATION_JOIN, awkward_folder)
    )


def test_score_drift(spark, mart, feed, awkward_folder):
    reference_df = read_parquet(spark, awkward_folder, "model_scores").filter(
        "data_type = 'training'"
    )
    current_rows = [row for row in awkward.scores() if row["data_type"] == "current"]
    feed(
        lambda score_stream: scores.stream_score_drift(
            mart, score_stream, reference_df
        ),
        model_scores=current_rows,
    )
    assert_same_table(
        mart.score_drift.read(),
        run_sql(streams_sql.STREAM_PREDICTION_DRIFT, awkward_folder),
    )
