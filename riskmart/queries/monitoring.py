"""Drift reports and test suites that compare a run date's month with its training window.

Missing tables are treated as empty so that monitoring does not fail on the data gaps it should detect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators import drift, suites
from riskmart.operators.comparison import DatasetComparison, ScoreComparison
from riskmart.periods import ModelCalendar, as_date, month_range
from riskmart.plans import monitoring
from riskmart.queries.inputs import (
    FIRST_RUN,
    LAST_RUN,
    MONITORED_MODEL,
    RUN_DATE,
    DateLike,
    read_source_or_empty,
)
from riskmart.session import run_in_parallel
from riskmart.sources.mart import Mart


def _load_feature_sets(
    spark: SparkSession, data_dir: str, run_date: DateLike
) -> tuple[DataFrame, DataFrame]:
    calendar = ModelCalendar.at(run_date)
    features_df = read_source_or_empty(spark, data_dir, "feature_archive")
    return calendar.train.of(features_df), calendar.current.of(features_df)


def _load_feature_comparison(
    spark: SparkSession, data_dir: str, run_date: DateLike, thorough: bool = False
) -> DatasetComparison:
    return DatasetComparison(
        *_load_feature_sets(spark, data_dir, run_date), thorough=thorough
    )


def _load_score_comparison(
    spark: SparkSession, data_dir: str, run_date: DateLike
) -> ScoreComparison:
    return monitoring.build_score_comparison(
        read_source_or_empty(spark, data_dir, "model_scores"), as_date(run_date)
    )


def _compute_score_drift(
    spark: SparkSession, data_dir: str, run_date: DateLike, model_name: str
) -> DataFrame:
    scores_df = read_source_or_empty(spark, data_dir, "model_scores").filter(
        F.col("model_name") == model_name
    )
    return monitoring.build_score_comparison(scores_df, as_date(run_date)).stability


def monthly_drift_report(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Write and return the population stability index (PSI) for every feature and the label."""
    return monitoring.check_drift(
        Mart.scratch(spark),
        run_date,
        _load_feature_comparison(spark, data_dir, run_date),
    )


def rolling_drift_history(
    spark: SparkSession,
    data_dir: str,
    first_run: DateLike = FIRST_RUN,
    last_run: DateLike = LAST_RUN,
) -> DataFrame:
    """Write and return per-column drift for a range of monthly runs."""
    features_df = read_source_or_empty(spark, data_dir, "feature_archive")
    return monitoring.track_drift(
        Mart.scratch(spark), features_df, month_range(first_run, last_run)
    )


def column_summaries(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return counts, moments and exact quantiles for each monitored column in the reference and current datasets."""
    return _load_feature_comparison(spark, data_dir, run_date).column_summaries()


def column_distributions(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return reference and current histograms for each monitored column to help diagnose drift."""
    return _load_feature_comparison(spark, data_dir, run_date).column_distributions()


def dataset_summary(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Summarise size, missing values, constant columns and duplicates for the reference and current datasets."""
    return _load_feature_comparison(spark, data_dir, run_date).dataset_summary()


def missing_value_report(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the null count and null rate for each monitored column in the reference and current datasets."""
    return _load_feature_comparison(spark, data_dir, run_date).missing_values()


def label_drift_report(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return the reference and current label distributions and their PSI."""
    return drift.label_drift(*_load_feature_sets(spark, data_dir, run_date))


def prediction_drift_report(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Summarise and compare each model's training and current scores."""
    return _load_score_comparison(spark, data_dir, run_date).drift_report()


def prediction_summary(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Write and return the range, quartiles, mode, and null and duplicate counts of each model's training and current scores."""
    return monitoring.report_predictions(
        Mart.scratch(spark), run_date, _load_score_comparison(spark, data_dir, run_date)
    )


def prediction_distribution(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Return a histogram of training and current scores for each model."""
    return _load_score_comparison(spark, data_dir, run_date).distribution()


def data_drift_tests(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Check column drift, the share of drifted columns and the table's shape."""
    return suites.results_to_dataframe(
        spark,
        suites.check_data_drift(_load_feature_comparison(spark, data_dir, run_date)),
    )


def data_quality_tests(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Check missing values, most common value shares, duplicates and constant columns."""
    return suites.results_to_dataframe(
        spark, suites.data_quality(_load_feature_comparison(spark, data_dir, run_date))
    )


def target_drift_tests(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Check for drift in the label's distribution, mean and correlation with each feature."""
    return suites.results_to_dataframe(
        spark,
        suites.check_target_drift(_load_feature_comparison(spark, data_dir, run_date)),
    )


def data_stability_tests(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Check current values against the training data's ranges, categories, means and null rates."""
    return suites.results_to_dataframe(
        spark,
        suites.check_data_stability(
            _load_feature_comparison(spark, data_dir, run_date)
        ),
    )


def prediction_drift_tests(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = RUN_DATE,
    model_name: str = MONITORED_MODEL,
) -> DataFrame:
    """Check that a model's current and training scores match in distribution, mean, standard deviation and tail quantiles."""
    score_drift_df = _compute_score_drift(spark, data_dir, run_date, model_name)
    return suites.results_to_dataframe(
        spark, suites.prediction_drift(score_drift_df, model_name)
    )


def performance_tests(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = RUN_DATE,
    model_name: str = MONITORED_MODEL,
) -> DataFrame:
    """Run model health checks on input values, score drift and the default rate."""
    comparison = _load_feature_comparison(spark, data_dir, run_date)
    score_drift_df, _ = run_in_parallel(
        spark,
        lambda: _compute_score_drift(spark, data_dir, run_date, model_name),
        lambda: comparison.prepare("n_unexpected"),
    )
    return suites.results_to_dataframe(
        spark, suites.check_performance(comparison, score_drift_df, model_name)
    )


def monitoring_run(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = RUN_DATE,
    model_name: str = MONITORED_MODEL,
) -> DataFrame:
    """Write all reports and test results for a month and return pass and fail counts per suite."""
    comparison = _load_feature_comparison(spark, data_dir, run_date, thorough=True)
    scores_df = read_source_or_empty(spark, data_dir, "model_scores")
    return monitoring.monitor(
        Mart.scratch(spark), run_date, comparison, scores_df, model_name
    )
