"""Audit the gold store joins for dropped rows and data leakage, by application month.

An application is a customer with attributes in a given month. Every input is first deduplicated to one row
per customer and month, so duplicates count once and no customer can become a hot key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators.features import CUSTOMER_MONTH
from riskmart.operators.frames import union_with_source
from riskmart.operators.labels import STANDARD_LABEL, LabelDefinition


def _build_event_flags(events: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per customer and month with any event, with a boolean flag for each event type."""
    events_df = union_with_source(
        {event_type: df.select(*CUSTOMER_MONTH) for event_type, df in events.items()},
        "kind",
    )
    return events_df.groupBy(*CUSTOMER_MONTH).agg(
        *(
            F.bool_or(F.col("kind") == event_type).alias(event_type)
            for event_type in events
        )
    )


def application_funnel(
    silver: Mapping[str, DataFrame], definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Count each month's applications, those with a credit file, and those that also have a label.

    The inner joins silently drop unmatched applications, so this is the only place where a missing
    monthly extract shows up as lost training rows.
    """
    outcomes_df = silver[catalog.LEDGER].filter(F.col("mob") == definition.mob_cutoff)
    event_flags_df = _build_event_flags(
        {
            "applied": silver[catalog.ATTRIBUTES],
            "has_credit_file": silver[catalog.FINANCIALS],
            "has_label": outcomes_df.withColumn(
                "snapshot_date", F.add_months("snapshot_date", -definition.mob_cutoff)
            ),
        }
    )
    applications_df = event_flags_df.filter("applied")
    counts_df = applications_df.groupBy("snapshot_date").agg(
        F.count("*").alias("n_applications"),
        F.count_if("has_credit_file").alias("n_with_credit_file"),
        F.count_if(F.col("has_credit_file") & F.col("has_label")).alias("n_labelled"),
    )
    return counts_df.withColumn(
        "labelled_share", F.col("n_labelled") / F.col("n_applications")
    )


def audit_click_leakage(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Count each month's applications whose pre-loan clickstream averages leak future data.

    The averages cover all activity before a customer's latest loan. For that customer's earlier applications,
    this includes activity in or after the application month, which is unavailable at inference time.
    """
    event_flags_df = _build_event_flags(
        {
            "applied": silver[catalog.ATTRIBUTES],
            "borrowed": silver[catalog.LEDGER].filter(F.col("mob") == 0),
            "clicked": silver[catalog.CLICKSTREAM],
        }
    )
    month = F.col("snapshot_date")
    customer_window = Window.partitionBy("customer_id")
    is_pre_loan_click = F.col("clicked") & (month < F.col("last_loan"))
    applications_df = (
        event_flags_df.withColumn(
            "last_loan", F.max(F.when(F.col("borrowed"), month)).over(customer_window)
        )
        .withColumn(
            "last_averaged",
            F.max(F.when(is_pre_loan_click, month)).over(customer_window),
        )
        .filter("applied")
    )
    counts_df = applications_df.groupBy("snapshot_date").agg(
        F.count("*").alias("n_applications"),
        F.count("last_averaged").alias("n_with_activity"),
        F.count_if(F.col("last_averaged") >= month).alias("n_leaking"),
    )
    return counts_df.withColumn(
        "leaking_share", F.col("n_leaking") / F.col("n_applications")
    )
