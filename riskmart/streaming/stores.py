"""Streaming queries that incrementally update labels, clickstream averages and applications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskmart import catalog
from riskmart.operators import clicks, labels
from riskmart.operators.features import CUSTOMER_MONTH
from riskmart.operators.frames import union_by_name, union_with_source
from riskmart.operators.joins import join_pairs
from riskmart.operators.labels import STANDARD_LABEL, LabelDefinition
from riskmart.operators.silver import (
    clean_attributes,
    clean_clickstream,
    clean_financials,
    clean_ledger,
)
from riskmart.session import materialize
from riskmart.sources.mart import Mart
from riskmart.streaming.files import build_checkpointed_writer

_RECORD_FIELDS = {
    catalog.ATTRIBUTES: (*CUSTOMER_MONTH, "age"),
    catalog.FINANCIALS: (
        *CUSTOMER_MONTH,
        "annual_income",
        "outstanding_debt",
        "interest_rate",
    ),
}


def stream_labels(
    mart: Mart,
    ledger: DataFrame,
    definition: LabelDefinition = STANDARD_LABEL,
    every: str | None = None,
) -> StreamingQuery:
    """Derive labels from a raw ledger stream and upsert them into ``mart.streamed_labels``."""

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        mart.streamed_labels.add(
            labels.loan_labels(clean_ledger(batch_df), definition), batch_id
        )

    return (
        build_checkpointed_writer(ledger, mart, "streamed_labels", every)
        .foreachBatch(upsert)
        .start()
    )


def stream_preloan_clicks(
    mart: Mart,
    clickstream: DataFrame,
    silver_ledger: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Update each borrower's pre-loan clickstream totals and averages in ``mart.click_totals``."""
    loans = materialize(clicks.loan_months(silver_ledger))

    def upsert(batch_df: DataFrame, batch_id: int) -> None:
        mart.click_totals.add(
            clicks.preloan_totals(clean_clickstream(batch_df), loans), batch_id
        )

    return (
        build_checkpointed_writer(clickstream, mart, "click_totals", every)
        .foreachBatch(upsert)
        .start()
    )


def stream_applications(
    mart: Mart, attributes: DataFrame, financials: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Join the attribute and financial streams and append matched records to ``mart.applications``.

    Records are buffered indefinitely in a table partitioned by month, and each batch reads only the
    months it contains. A pair is written by the batch containing its later record, before that record
    is buffered. A replayed batch therefore either overwrites its own output or is skipped as already
    complete, so each pair appears exactly once.
    """
    cleaned = {
        catalog.ATTRIBUTES: clean_attributes(attributes),
        catalog.FINANCIALS: clean_financials(financials),
    }
    records = union_with_source(
        {
            dataset: df.select(*_RECORD_FIELDS[dataset])
            for dataset, df in cleaned.items()
        }
    )

    def select_dataset(dataset: str, df: DataFrame) -> DataFrame:
        return df.filter(F.col("dataset") == dataset).select(*_RECORD_FIELDS[dataset])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if mart.application_parts.holds(batch_id):
            return
        new_df = materialize(batch_df)
        buffered_df = mart.application_parts.read(
            month for (month,) in new_df.select("snapshot_date").distinct().collect()
        )
        joined_df = union_by_name(
            join_pairs(
                select_dataset(catalog.ATTRIBUTES, left),
                select_dataset(catalog.FINANCIALS, right),
                CUSTOMER_MONTH,
            )
            for left, right in (
                (new_df, union_by_name([new_df, buffered_df])),
                (buffered_df, new_df),
            )
        )
        mart.applications.replace_partitions(
            joined_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        mart.application_parts.add(new_df, batch_id)

    return (
        build_checkpointed_writer(records, mart, "applications", every)
        .foreachBatch(process_batch)
        .start()
    )
