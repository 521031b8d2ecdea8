from datetime import date
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskmart.operators import drift, suites
from riskmart.operators.comparison import SUMMARY_QUANTILES, DatasetComparison
from riskmart.operators.frames import create_small_df
from riskmart.plans import monitoring
from riskmart.queries.monitoring import monitoring_run
from riskmart.sources.extracts import read_parquet
from tests.support import make_source_df

JUNE, JULY = date(2024, 6, 1), date(2024, 7, 1)


def labels(spark, n_good, n_bad):
    return spark.range(n_good + n_bad).select(
        (F.col("id") >= n_good).cast("int").alias("label")
    )


def make_monitoring_set(spark, ages):
    rows = [(JUNE, age, i % 2) for i, age in enumerate(ages)]
    return create_small_df(spark, rows, "snapshot_date date, age int, label int")


@pytest.mark.parametrize(
    "reference, current, psi",
    [
        ((3532, 1374), (343, 155), 0.004671748507219763),
        ((371, 142), (3544, 1395), 0.00015807171137458158),
        ((5, 0), (50, 0), 0.0),
        ((5, 5), (4, 0), (0.5 - 1) * log(0.5 / 1) + (0.5 - 0.0001) * log(0.5 / 0.0001)),
    ],
)
def test_label_psi_matches_known_values(spark, reference, current, psi):
    report = drift.label_drift(labels(spark, *reference), labels(spark, *current))
    assert report.first().psi == pytest.approx(psi, rel=1e-12)


def test_bin_count_is_exact_at_powers_of_two(spark):
    rows = [(n, False, n, 0.0, 1.0) for n in (1, 2, 3, 2**29, 2**29 + 1)]
    moments_df = create_small_df(
        spark,
        rows,
        "n int, is_current boolean, n_values bigint, min_value double, max_value double",
    )
    assert [
        row.n_bins
        for row in drift.compute_shared_ranges(moments_df, ["n"]).orderBy("n").collect()
    ] == [1, 2, 3, 30, 31]


def test_metric_exactly_at_threshold_passes(spark):
    comparison = DatasetComparison(
        make_monitoring_set(spark, [30] * 30), make_monitoring_set(spark, [30] * 33)
    )
    assert all(
        result.passed
        for result in suites.check_data_drift(comparison)
        if result.test == "row_count"
    )


def test_changed_column_type_or_missing_column_fails_stability_suite(spark):
    reference_df = make_monitoring_set(spark, [30, 40])
    current_df = reference_df.withColumn("age", F.col("age").cast("double")).drop(
        "label"
    )
    results = suites.check_data_stability(DatasetComparison(reference_df, current_df))
    assert {
        (result.test, result.column_name) for result in results if not result.passed
    } == {
        ("column_type", "age"),
        ("column_type", "label"),
        ("column_count", "*"),
    }


def test_drift_check_is_skipped_when_datasets_are_missing(mart):
    assert monitoring.check_drift(
        mart, JUNE, monitoring.load_monitoring_sets(mart, JUNE)
    ).isEmpty()
    assert mart.report_history("drift_checks").first().status == "skipped"
    assert {row.n_rows for row in mart.report_history("dataset_summary").collect()} == {
        0
    }


def test_missing_tables_are_treated_as_empty(spark, tmp_path):
    assert monitoring_run(spark, str(tmp_path)).isEmpty()


def test_skipped_or_failed_suites_do_not_block_other_suites(
    spark, mart, awkward_folder, monkeypatch
):
    def raise_error(*_):
        raise RuntimeError("made to fail")

    monkeypatch.setattr(suites, "data_quality", raise_error)
    comparison = DatasetComparison(
        make_monitoring_set(spark, [30, 40, None]), make_monitoring_set(spark, [35, 90])
    )
    report_without_scores = monitoring.monitor(
        mart,
        JULY,
        comparison,
        make_source_df(spark, "model_scores", []),
        "legacy_boost",
    )
    assert {row.suite for row in report_without_scores.collect()} == {
        "data_drift_tests",
        "target_drift_tests",
        "data_stability_tests",
        "performance_tests",
    }
    failed_steps_df = mart.report_history("monitoring_steps").filter(
        "status = 'failed'"
    )
    assert [row.step for row in failed_steps_df.collect()] == ["data_quality_tests"]

    scores_df = read_parquet(spark, awkward_folder, "model_scores")
    report_without_features = monitoring.monitor(
        mart,
        JUNE,
        monitoring.load_monitoring_sets(mart, JUNE),
        scores_df,
        "legacy_boost",
    )
    assert [row.suite for row in report_without_features.collect()] == [
        "prediction_drift_tests"
    ]
    assert {row.run_date for row in mart.report_history("test_results").collect()} == {
        JUNE,
        JULY,
    }


def test_full_run_scans_features_four_times_and_scores_twice(spark, mart):
    def track_row_reads(df):
        rows_read = spark.sparkContext.accumulator(0)
        return (
            spark.createDataFrame(
                df.coalesce(1).rdd.map(lambda row: rows_read.add(1) or row), df.schema
            ),
            rows_read,
        )

    features_df, feature_reads = track_row_reads(
        make_monitoring_set(spark, [0, 1, 0, 1, 0])
    )
    score_rows = [
        {
            "model_name": "m",
            "model_predictions": 0.5,
            "snapshot_date": JUNE,
            "data_type": "training",
        }
    ]
    scores_df, score_reads = track_row_reads(
        make_source_df(spark, "model_scores", score_rows)
    )
    all_scores_df = scores_df.withColumn("data_type", F.lit("training")).union(
        scores_df.withColumn("data_type", F.lit("current"))
    )
    comparison = DatasetComparison(
        features_df, make_monitoring_set(spark, [30, 40]), thorough=True
    )
    assert monitoring.monitor(mart, JUNE, comparison, all_scores_df, "m").count() == 6
    assert monitoring.get_failed_steps(mart, JUNE) == []
    assert (feature_reads.value, score_reads.value) == (4 * 5, 2 * 2)


def test_quantiles_from_first_pass_sketch_are_exact(spark):
    ages = [
        *np.random.default_rng(1).integers(0, 9000, 20_000).tolist(),
        *[4000] * 10_000,
    ]
    comparison = DatasetComparison(
        make_monitoring_set(spark, [*ages, None]),
        make_monitoring_set(spark, [None]),
        thorough=True,
    )
    summaries = {
        row.dataset: row
        for row in comparison.column_summaries().filter("column_name = 'age'").collect()
    }
    expected = np.quantile(ages, list(SUMMARY_QUANTILES.values()))
    assert [
        summaries["reference"][name] for name in SUMMARY_QUANTILES
    ] == pytest.approx(expected)
    assert (summaries["reference"].n_distinct, summaries["reference"].n_missing) == (
        len(set(ages)),
        1,
    )
    assert (summaries["current"].n_distinct, summaries["current"].q50) == (0, None)
