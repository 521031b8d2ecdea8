"""The six monitoring test suites, which apply pass/fail checks to the metrics of a dataset comparison.

A suite returns no results if either dataset is empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart.operators.comparison import DatasetComparison, MetricPair
from riskmart.operators.drift import COLUMN_DRIFT_THRESHOLD, CURRENT, REFERENCE
from riskmart.operators.frames import create_small_df

WHOLE_SET = "*"
# Allow for floating-point error so that a metric exactly at its threshold still passes.
_SLACK = 1 + 1e-12


@dataclass(frozen=True)
class Thresholds:
    """Failure thresholds for the checks. ``tolerance`` is relative to the reference value."""

    tolerance: float = 0.1
    column_psi: float = COLUMN_DRIFT_THRESHOLD
    drifted_share: float = 0.3
    label_psi: float = 0.2
    score_psi: float = 0.2
    correlation_change: float = 0.25
    mean_sigmas: float = 2.0


STANDARD_LIMITS = Thresholds()


class CheckResult(NamedTuple):
    """The result of a single column-level or dataset-level check."""

    test: str
    column_name: str
    reference_value: float | None
    current_value: float | None
    passed: bool


def results_to_dataframe(
    spark: SparkSession, verdicts: Iterable[CheckResult]
) -> DataFrame:
    """Convert check results to a DataFrame, casting all metrics, including counts, to double."""
    rows = [
        (
            test,
            column,
            *(None if value is None else float(value) for value in values),
            passed,
        )
        for test, column, *values, passed in verdicts
    ]
    schema = "test string, column_name string, reference_value double, current_value double, passed boolean"
    return create_small_df(spark, rows, schema)


def _check_within_tolerance(
    test: str, column: str, values: MetricPair, limits: Thresholds
) -> CheckResult:
    reference, current = values
    passed = (
        None not in values
        and abs(current - reference) <= limits.tolerance * abs(reference) * _SLACK
    )
    return CheckResult(test, column, *values, passed)


def _check_increase_within_tolerance(
    test: str, column: str, values: MetricPair, limits: Thresholds
) -> CheckResult:
    return CheckResult(
        test,
        column,
        *values,
        values.current <= (1 + limits.tolerance) * values.reference * _SLACK,
    )


def _check_no_increase(test: str, values: MetricPair) -> CheckResult:
    return CheckResult(test, WHOLE_SET, *values, values.current <= values.reference)


def _check_below_threshold(
    test: str, column: str, value: float | None, threshold: float
) -> CheckResult:
    return CheckResult(test, column, None, value, value is None or value < threshold)


def _check_shape(
    comparison: DatasetComparison, limits: Thresholds
) -> Iterator[CheckResult]:
    n_columns = comparison.types.map(len)
    yield CheckResult(
        "column_count", WHOLE_SET, *n_columns, n_columns.reference == n_columns.current
    )
    yield _check_within_tolerance("row_count", WHOLE_SET, comparison.n_rows, limits)
    yield _check_no_increase("constant_columns", comparison.n_constant_columns)


def _check_missing_values(
    comparison: DatasetComparison, columns: Iterable[str], limits: Thresholds
) -> Iterator[CheckResult]:
    for column in columns:
        missing_shares = (
            comparison.moments[column]
            .map(lambda moments: moments.n_missing)
            .over(comparison.n_rows)
        )
        yield _check_increase_within_tolerance(
            "missing_share", column, missing_shares, limits
        )
    yield _check_increase_within_tolerance(
        "missing_cell_share", WHOLE_SET, comparison.missing_cell_share, limits
    )


def _check_missing_row_share(
    comparison: DatasetComparison, limits: Thresholds
) -> CheckResult:
    return _check_increase_within_tolerance(
        "missing_row_share",
        WHOLE_SET,
        comparison.n_rows_with_missing.over(comparison.n_rows),
        limits,
    )


def _check_values(
    comparison: DatasetComparison, columns: Iterable[str], limits: Thresholds
) -> Iterator[CheckResult]:
    for column in columns:
        unexpected_share = comparison.n_unexpected[column] / comparison.n_rows.current
        if column in comparison.categorical:
            yield CheckResult(
                "out_of_list_share",
                column,
                None,
                unexpected_share,
                unexpected_share == 0,
            )
            continue
        yield CheckResult(
            "out_of_range_share", column, None, unexpected_share, unexpected_share == 0
        )
        means = comparison.moments[column].map(lambda moments: moments.mean)
        sigma = comparison.moments[column].reference.std
        passed = (
            None not in (*means, sigma)
            and abs(means.current - means.reference) <= limits.mean_sigmas * sigma
        )
        yield CheckResult("mean_in_2_sigma", column, *means, passed)


def _check_label_mean(comparison: DatasetComparison, limits: Thresholds) -> CheckResult:
    return _check_within_tolerance(
        "label_mean",
        "label",
        comparison.moments["label"].map(lambda moments: moments.mean),
        limits,
    )


def _check_correlations(
    comparison: DatasetComparison, limits: Thresholds
) -> Iterator[CheckResult]:
    for column, corr in comparison.label_correlations.items():
        if column != "label":
            passed = (
                None in corr
                or abs(corr.current - corr.reference) <= limits.correlation_change
            )
            yield CheckResult("target_correlation", column, *corr, passed)


def check_data_drift(
    comparison: DatasetComparison, limits: Thresholds = STANDARD_LIMITS
) -> list[CheckResult]:
    """Check per-column drift, the share of drifted columns, and the table shape."""
    if not comparison.has_rows:
        return []
    psi_rows = comparison.column_drift.select("column_name", "psi").collect()
    column_results = [
        _check_below_threshold("column_drift", column, psi, limits.column_psi)
        for column, psi in psi_rows
    ]
    drifted_share = sum(not result.passed for result in column_results) / len(
        column_results
    )
    return [
        *column_results,
        _check_below_threshold(
            "drifted_share", WHOLE_SET, drifted_share, limits.drifted_share
        ),
        *_check_shape(comparison, limits),
    ]


def data_quality(
    comparison: DatasetComparison, limits: Thresholds = STANDARD_LIMITS
) -> list[CheckResult]:
    """Check missing values, the share of each column's most common value, constant columns and duplicates."""
    comparison.prepare(
        "moments",
        "n_rows_with_missing",
        "n_most_common",
        "n_duplicate_rows",
        "n_duplicate_columns",
    )
    if not comparison.has_rows:
        return []
    return [
        *_check_missing_values(comparison, comparison.columns, limits),
        _check_missing_row_share(comparison, limits),
        *(
            _check_within_tolerance(
                "most_common_share", column, counts.over(comparison.n_rows), limits
            )
            for column, counts in comparison.n_most_common.items()
        ),
        _check_increase_within_tolerance(
            "duplicate_row_share",
            WHOLE_SET,
            comparison.n_duplicate_rows.over(comparison.n_rows),
            limits,
        ),
        _check_no_increase("constant_columns", comparison.n_constant_columns),
        _check_no_increase("duplicate_columns", comparison.n_duplicate_columns),
    ]


def check_target_drift(
    comparison: DatasetComparison, limits: Thresholds = STANDARD_LIMITS
) -> list[CheckResult]:
    """Check for drift in the label's distribution, mean, and correlation with each feature."""
    if "label" not in comparison.columns:
        return []
    comparison.prepare("moments", "label_correlations", "label_drift")
    if not comparison.has_rows:
        return []
    return [
        _check_below_threshold(
            "label_drift", "label", comparison.label_drift.first().psi, limits.label_psi
        ),
        _check_label_mean(comparison, limits),
        *_check_correlations(comparison, limits),
    ]


def prediction_drift(
    score_drift_df: DataFrame, model_name: str, limits: Thresholds = STANDARD_LIMITS
) -> list[CheckResult]:
    """Check the PSI, mean, standard deviation and tail quantiles of a model's scores.

    ``score_drift_df`` is the ``stability`` output of a score comparison.
    """
    stats_by_dataset = {
        row.dataset: row
        for row in score_drift_df.filter(F.col("model_name") == model_name).collect()
    }
    if not stats_by_dataset:
        return []
    column = "model_predictions"
    score_stats = MetricPair(stats_by_dataset[REFERENCE], stats_by_dataset[CURRENT])
    metric_by_test = {
        "mean": "mean",
        "std": "std",
        "quantile_05": "q05",
        "quantile_95": "q95",
    }
    return [
        _check_below_threshold(
            "prediction_drift", column, score_stats.current.psi, limits.score_psi
        ),
        *(
            _check_within_tolerance(
                test, column, score_stats.map(itemgetter(metric)), limits
            )
            for test, metric in metric_by_test.items()
        ),
    ]


def check_data_stability(
    comparison: DatasetComparison, limits: Thresholds = STANDARD_LIMITS
) -> list[CheckResult]:
    """Check ranges, categories, means, missing values and shape. Added, dropped or retyped columns also fail."""
    comparison.prepare("n_unexpected", "n_rows_with_missing")
    if not comparison.has_rows:
        return []
    reference_types, current_types = comparison.types
    changed_columns = [
        column
        for column in {**reference_types, **current_types}
        if reference_types.get(column) != current_types.get(column)
    ]
    return [
        *(
            CheckResult("column_type", column, None, None, False)
            for column in changed_columns
        ),
        *_check_values(comparison, comparison.columns, limits),
        *_check_missing_values(comparison, comparison.columns, limits),
        _check_missing_row_share(comparison, limits),
        *_check_shape(comparison, limits),
    ]


def check_performance(
    comparison: DatasetComparison,
    score_drift_df: DataFrame,
    model_name: str,
    limits: Thresholds = STANDARD_LIMITS,
) -> list[CheckResult]:
    """Check model health: feature values, prediction drift and, if labels are available, the default rate."""
    if not comparison.has_rows:
        return []
    feature_columns = [column for column in comparison.columns if column != "label"]
    score_results = prediction_drift(score_drift_df, model_name, limits)
    return [
        *_check_values(comparison, feature_columns, limits),
        *_check_missing_values(comparison, feature_columns, limits),
        *(
            [_check_label_mean(comparison, limits)]
            if "label" in comparison.columns
            else []
        ),
        *(result for result in score_results if result.test == "prediction_drift"),
    ]


def summarize_suites(results_df: DataFrame) -> DataFrame:
    """Count passed and failed checks per ``suite`` and list the first three failures in sorted order."""
    failure_name = F.when(~F.col("passed"), F.concat_ws(":", "test", "column_name"))
    return results_df.groupBy("suite").agg(
        F.count("*").cast("int").alias("n_tests"),
        F.count_if("passed").cast("int").alias("n_passed"),
        F.count(failure_name).cast("int").alias("n_failed"),
        F.concat_ws(
            ",", F.slice(F.sort_array(F.collect_list(failure_name)), 1, 3)
        ).alias("first_failures"),
    )
