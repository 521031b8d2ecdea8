"""Streaming queries for model scoring and score drift monitoring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmart.operators.drift import psi_term
from riskmart.operators.frames import materialize_by_size
from riskmart.operators.scoring import Model
from riskmart.sources.mart import Mart
from riskmart.streaming.files import build_checkpointed_writer

# Use fixed bins over [0, 1], since edges derived from the data's range would shift with every batch.
SCORE_BINS = 10
DRIFT_THRESHOLD = 0.2


def stream_scores(
    mart: Mart, features: DataFrame, model: Model, every: str | None = None
) -> StreamingQuery:
    """Append each streamed row's prediction to ``mart.streamed_scores``. The file sink commits each batch exactly once."""
    table = mart.streamed_scores(model.name)
    writer = build_checkpointed_writer(
        model.score(features), mart, f"scores/{model.name}", every
    )
    return writer.partitionBy(*table.partitions).format("parquet").start(table.path)


def _bin_counts() -> Column:
    score_bin = F.least(
        F.floor(SCORE_BINS * F.col("model_predictions")), F.lit(SCORE_BINS - 1)
    )
    return F.array(
        *(F.count_if(score_bin == bin_index) for bin_index in range(SCORE_BINS))
    )


def stream_score_drift(
    mart: Mart,
    scores: DataFrame,
    reference: DataFrame,
    threshold: float = DRIFT_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each model's monthly PSI against its ``reference`` scores into ``mart.score_drift``.

    The streaming state is one histogram per model and month, so a late row simply updates its month.
    """
    expected_histograms = materialize_by_size(
        reference.groupBy("model_name").agg(
            F.count("*").alias("n_expected"), _bin_counts().alias("expected")
        )
    )
    monthly_histograms = scores.groupBy("model_name", "snapshot_date").agg(
        F.count("*").alias("n_rows"),
        F.avg("model_predictions").alias("mean_score"),
        _bin_counts().alias("observed"),
    )
    psi = sum(
        psi_term(
            F.col("expected")[bin_index],
            F.col("n_expected"),
            F.col("observed")[bin_index],
            F.col("n_rows"),
        )
        for bin_index in range(SCORE_BINS)
    )

    def upsert(batch_df: DataFrame, _: int) -> None:
        psi_df = batch_df.join(expected_histograms, "model_name", "left").withColumn(
            "psi", psi
        )
        drift_df = psi_df.withColumn(
            "drifted", F.coalesce(F.col("psi") >= threshold, F.lit(False))
        )
        # A replayed batch must be recomputed to rebuild the streaming state; the upsert is idempotent.
        mart.score_drift.add(drift_df)

    return (
        build_checkpointed_writer(monthly_histograms, mart, "score_drift", every)
        .outputMode("update")
        .foreachBatch(upsert)
        .start()
    )
