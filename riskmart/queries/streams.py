"""Streaming queries that process all available input in a directory and return the final output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.queries.inputs import (
    SCORECARD,
    read_source_stream,
    read_source,
    create_temp_model_bank,
    read_silver_table,
)
from riskmart.sources.mart import Mart
from riskmart.streaming import scores, stores


def stream_ledger_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain one label per loan and month from the ledger stream."""
    mart = Mart.scratch(spark)
    stores.stream_labels(
        mart, read_source_stream(spark, data_dir, catalog.LEDGER)
    ).awaitTermination()
    return mart.streamed_labels.read()


def stream_preloan_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each borrower's pre-loan clickstream averages."""
    mart = Mart.scratch(spark)
    ledger = read_silver_table(spark, data_dir, catalog.LEDGER)
    stores.stream_preloan_clicks(
        mart, read_source_stream(spark, data_dir, catalog.CLICKSTREAM), ledger
    ).awaitTermination()
    return mart.click_totals.read().selectExpr(
        "customer_id", "n_click_rows AS n_pairs", *catalog.CLICK_MEANS
    )


def stream_application_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the attributes and financials streams into application records."""
    mart = Mart.scratch(spark)
    input_streams = (
        read_source_stream(spark, data_dir, dataset)
        for dataset in (catalog.ATTRIBUTES, catalog.FINANCIALS)
    )
    stores.stream_applications(mart, *input_streams).awaitTermination()
    return mart.applications.read_or_empty().drop("batch_id")


def stream_scoring(
    spark: SparkSession, data_dir: str, model_name: str = SCORECARD
) -> DataFrame:
    """Score a stream of feature rows with a stored model."""
    bank = create_temp_model_bank(spark, data_dir)
    features = read_source_stream(spark, data_dir, "feature_archive")
    scores.stream_scores(bank.mart, features, bank.load(model_name)).awaitTermination()
    return bank.mart.streamed_scores(model_name).read_or_empty()


def stream_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each model's monthly score drift from the prediction stream."""
    mart = Mart.scratch(spark)
    data_type = F.col("data_type")
    current = read_source_stream(spark, data_dir, "model_scores").filter(
        data_type == "current"
    )
    reference = read_source(spark, data_dir, "model_scores").filter(
        data_type == "training"
    )
    scores.stream_score_drift(mart, current, reference).awaitTermination()
    return mart.score_drift.read()
