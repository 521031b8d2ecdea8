"""Backtest all stored models on applicants whose outcomes are now known."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.operators.evaluation import (
    MODEL_SPLIT,
    attach_labels,
    ranking_metrics,
    with_stability,
)
from riskmart.operators.features import (
    CUSTOMER_MONTH,
    STANDARD_STORES,
    StoreSettings,
    outcomes_by_application,
)
from riskmart.operators.frames import union_by_name
from riskmart.operators.splits import split_by_time
from riskmart.periods import ModelCalendar
from riskmart.plans.gold import Silver, write_features_and_labels
from riskmart.sources.model_bank import ModelBank


def backtest(
    model_bank: ModelBank,
    silver: Silver,
    run_date: date | str,
    settings: StoreSettings = STANDARD_STORES,
) -> DataFrame:
    """Rebuild the feature and label stores, write each model's predictions, then save and return the evaluation report.

    Each prediction is joined to every label for its application. ``n_scored`` and ``n_unlabelled`` count predictions;
    the other metrics are computed over the joined rows. Models are not refitted and production predictions are unchanged.
    """
    mart = model_bank.mart
    calendar = ModelCalendar.at(run_date)
    write_features_and_labels(mart, silver, run_date, settings, allow_empty=True)
    features_df = mart.feature_store.read()
    predictions_table = mart.backtest_scores(calendar.model_date)
    if models := model_bank.load_all():
        predictions_table.overwrite(
            union_by_name(model.score(features_df) for model in models)
        )

    scores_df = split_by_time(predictions_table.read_or_empty(), calendar)
    outcomes_df = outcomes_by_application(mart.label_store.read(), settings.label)
    counts_df = (
        attach_labels(scores_df, outcomes_df, "left")
        .groupBy(*MODEL_SPLIT)
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(F.isnull("label")).alias("n_unlabelled"),
        )
    )
    metrics_df = counts_df.join(
        ranking_metrics(scores_df.join(outcomes_df, CUSTOMER_MONTH)),
        list(MODEL_SPLIT),
        "left",
    )
    return mart.store_report(
        "backtest",
        calendar.model_date,
        with_stability(metrics_df.fillna(0, ["n_rows", "n_bad"])),
    )
