"""Monitoring jobs. Results are stored by run date, so each report accumulates a history."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators import drift, suites
from riskmart.operators.comparison import DatasetComparison, ScoreComparison
from riskmart.operators.frames import create_small_df, union_with_source
from riskmart.operators.suites import STANDARD_LIMITS, Thresholds
from riskmart.periods import ModelCalendar, as_date
from riskmart.session import parallel_map
from riskmart.sources.mart import Mart

log = logging.getLogger(__name__)

_OUTCOME_SCHEMA = "step string, status string, detail string"


def load_monitoring_sets(
    mart: Mart, run_date: date | str, thorough: bool = False
) -> DatasetComparison:
    """Load the monitoring datasets written by training for a date, treating a missing one as empty."""
    datasets = (
        mart.monitoring_set(as_date(run_date), name).read_or_empty()
        for name in ("reference", "production")
    )
    return DatasetComparison(*datasets, thorough=thorough)


def build_score_comparison(predictions: DataFrame, run_date: date) -> ScoreComparison:
    """Build a comparison of the training predictions and the run date's current predictions."""
    current_df = predictions.filter("data_type = 'current'").filter(
        F.col("snapshot_date") == run_date
    )
    return ScoreComparison(predictions.filter("data_type = 'training'"), current_df)


def _store_report(
    mart: Mart,
    run_date: date,
    reports: Mapping[str, Callable[[], DataFrame]],
    name: str,
) -> DataFrame:
    return mart.store_report(name, run_date, reports[name]())


def check_drift(
    mart: Mart, run_date: date | str, datasets: DatasetComparison
) -> DataFrame:
    """Run the scheduled drift check, store the drift and summary reports, and return the column drift.

    If either dataset is missing or empty, the run is recorded as skipped and the result is empty.
    """
    run_date = as_date(run_date)
    reports = {
        "column_drift": lambda: datasets.column_drift,
        "label_drift": lambda: datasets.label_drift,
        "dataset_summary": datasets.dataset_summary,
        "missing_values": datasets.missing_values,
    }
    column_drift, *_ = parallel_map(
        mart.spark, partial(_store_report, mart, run_date, reports), reports
    )
    outcome = (
        ("finished", None)
        if datasets.has_rows
        else ("skipped", "the reference or the current set has no rows")
    )
    mart.store_report(
        "drift_checks",
        run_date,
        create_small_df(mart.spark, [("drift_check", *outcome)], _OUTCOME_SCHEMA),
    )
    log.info("the drift check of %s is %s", run_date, outcome[0])
    return column_drift


def report_predictions(
    mart: Mart, run_date: date | str, scores: ScoreComparison
) -> DataFrame:
    """Store the prediction drift and summary reports, and return the summary."""
    reports = {
        "prediction_summary": scores.summary,
        "prediction_drift": scores.drift_report,
    }
    return parallel_map(
        mart.spark, partial(_store_report, mart, as_date(run_date), reports), reports
    )[0]


def track_drift(
    mart: Mart, labelled_df: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Store and return per-column drift for each run date, measured against that date's training window."""
    history_df = drift.drift_history(
        labelled_df, [ModelCalendar(run_date) for run_date in run_dates]
    )
    table = mart.table(
        "reports/drift_history", history_df.schema, partitions=("run_date",)
    )
    table.replace_partitions(history_df, [(run_date,) for run_date in run_dates])
    return table.read().filter(F.col("run_date").isin(list(run_dates)))


def _try_run_steps(
    mart: Mart, steps: Mapping[str, Callable[[], object]]
) -> tuple[dict[str, object], list[tuple]]:
    """Run steps concurrently; return the successful results and the outcome of every step."""

    def try_run_step(name: str) -> object:
        try:
            return steps[name]()
        except Exception as error:
            log.exception("the monitoring step %s failed", name)
            return error

    results = dict(
        zip(steps, parallel_map(mart.spark, try_run_step, steps, at_once=len(steps)))
    )
    errors = {
        name: result
        for name, result in results.items()
        if isinstance(result, Exception)
    }
    outcomes = [
        (
            (name, "failed", str(errors[name]))
            if name in errors
            else (name, "finished", None)
        )
        for name in steps
    ]
    return {
        name: result for name, result in results.items() if name not in errors
    }, outcomes


def monitor(
    mart: Mart,
    run_date: date | str,
    datasets: DatasetComparison,
    predictions: DataFrame,
    model_name: str,
    thresholds: Thresholds = STANDARD_LIMITS,
) -> DataFrame:
    """Run the monitoring job, store all reports and test results, and return a summary per suite.

    A report or suite that raises is logged and recorded in ``monitoring_steps``; the others still run.
    """
    run_date = as_date(run_date)
    scores = build_score_comparison(predictions, run_date)
    reports = {
        "prediction_drift": scores.drift_report,
        "prediction_summary": scores.summary,
        "prediction_distribution": scores.distribution,
        "column_drift": lambda: datasets.column_drift,
        "column_summaries": datasets.column_summaries,
        "column_distributions": datasets.column_distributions,
        "label_drift": lambda: datasets.label_drift,
        "dataset_summary": datasets.dataset_summary,
        "missing_values": datasets.missing_values,
    }
    suite_steps = {
        "data_drift_tests": lambda: suites.check_data_drift(datasets, thresholds),
        "data_quality_tests": lambda: suites.data_quality(datasets, thresholds),
        "target_drift_tests": lambda: suites.check_target_drift(datasets, thresholds),
        "prediction_drift_tests": lambda: suites.prediction_drift(
            scores.stability, model_name, thresholds
        ),
        "data_stability_tests": lambda: suites.check_data_stability(
            datasets, thresholds
        ),
        "performance_tests": lambda: suites.check_performance(
            datasets, scores.stability, model_name, thresholds
        ),
    }
    report_steps = {
        name: partial(_store_report, mart, run_date, reports, name) for name in reports
    }
    results, outcomes = _try_run_steps(mart, report_steps | suite_steps)
    mart.store_report(
        "monitoring_steps",
        run_date,
        create_small_df(mart.spark, outcomes, _OUTCOME_SCHEMA),
    )
    results_by_suite = {
        suite: suites.results_to_dataframe(mart.spark, results.get(suite, ()))
        for suite in suite_steps
    }
    return suites.summarize_suites(
        mart.store_report(
            "test_results", run_date, union_with_source(results_by_suite, "suite")
        )
    )


def get_failed_steps(mart: Mart, run_date: date | str) -> list[str]:
    """Return the names of the reports and suites that raised in the latest monitoring run for a date."""
    steps_df = mart.report_history("monitoring_steps").filter(
        F.col("run_date") == as_date(run_date)
    )
    return [row.step for row in steps_df.filter("status = 'failed'").collect()]
