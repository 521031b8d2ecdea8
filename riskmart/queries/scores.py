"""Queries for scoring with stored models and evaluating stored scores against labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskmart.operators import evaluation
from riskmart.operators.splits import split_by_time
from riskmart.periods import ModelCalendar
from riskmart.plans import backtest, gold, inference
from riskmart.queries.inputs import (
    FIRST_MONTH,
    LAST_MONTH,
    RUN_DATE,
    SCORECARD,
    DateLike,
    read_feature_archive,
    read_source,
    create_temp_model_bank,
    read_silver_tables,
)


def inference_backfill(
    spark: SparkSession,
    data_dir: str,
    model_name: str = "scorecard_2024_03_01",
    first_month: DateLike = FIRST_MONTH,
    last_label_month: DateLike = LAST_MONTH,
) -> DataFrame:
    """Backfill a stored model's predictions for every month whose labels have matured."""
    bank = create_temp_model_bank(spark, data_dir)
    return inference.backfill_scores(
        bank,
        model_name,
        first_month,
        last_label_month,
        read_feature_archive(spark, data_dir),
    )


def score_from_extracts(
    spark: SparkSession,
    data_dir: str,
    run_date: DateLike = RUN_DATE,
    model_name: str = SCORECARD,
) -> DataFrame:
    """Build features from the raw extracts and score each application with a stored model."""
    features = gold.valid_feature_rows(read_silver_tables(spark, data_dir), run_date)
    return inference.score_months(
        create_temp_model_bank(spark, data_dir), model_name, features
    ).drop("data_type")


def stored_model_backtest(
    spark: SparkSession, data_dir: str, run_date: DateLike = RUN_DATE
) -> DataFrame:
    """Backtest each stored model's performance and stability on the applicants in the raw extracts."""
    return backtest.backtest(
        create_temp_model_bank(spark, data_dir),
        read_silver_tables(spark, data_dir),
        run_date,
    )


def _load_labelled_scores(
    spark: SparkSession, data_dir: str, model_date: DateLike
) -> DataFrame:
    scores = split_by_time(
        read_source(spark, data_dir, "model_scores"), ModelCalendar.at(model_date)
    )
    return evaluation.attach_labels(scores, read_feature_archive(spark, data_dir))


def model_evaluation(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute AUC, Gini, F1 and top-decile precision and lift per model on the train, test and out-of-time splits."""
    return evaluation.ranking_metrics(
        _load_labelled_scores(spark, data_dir, model_date)
    )


def score_calibration(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compare each model's mean score with the observed default rate, by split and score band."""
    return evaluation.calibration(_load_labelled_scores(spark, data_dir, model_date))


def approx_auc(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Approximate AUC (within 0.002) and Gini (within 0.004) per model and split, without ranking the scores."""
    return evaluation.approximate_auc(
        _load_labelled_scores(spark, data_dir, model_date)
    )


def auc_stability(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute each model's AUC drop across the train, test and out-of-time splits, with warning flags."""
    return evaluation.auc_stability(model_evaluation(spark, data_dir, model_date))


def model_comparison(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compare the models' out-of-time performance and degradation, and recommend one for production."""
    return evaluation.compare_models(model_evaluation(spark, data_dir, model_date))


def top_percent_lift(
    spark: SparkSession, data_dir: str, model_date: DateLike = RUN_DATE
) -> DataFrame:
    """Compute each model's out-of-time lift and default capture rate in its riskiest 1% to 50% of loans."""
    return evaluation.top_lift(
        ModelCalendar.at(model_date).oot.of(
            _load_labelled_scores(spark, data_dir, model_date)
        )
    )


def monthly_model_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly ranking and calibration metrics for each model."""
    scores = read_source(spark, data_dir, "model_scores")
    return evaluation.monthly_performance(
        evaluation.attach_labels(scores, read_feature_archive(spark, data_dir), "left")
    )
