"""Loan default labels derived from the silver ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.flags import indicator

LOAN_MONTH_KEYS = ["loan_id", "snapshot_date"]


@dataclass(frozen=True)
class LabelDefinition:
    """A loan has defaulted if it is ``dpd_cutoff`` or more days past due at ``mob_cutoff`` months on book."""

    dpd_cutoff: int = 30
    mob_cutoff: int = 6

    @property
    def name(self) -> str:
        return f"{self.dpd_cutoff}dpd_{self.mob_cutoff}mob"

    def is_bad(self) -> Column:
        """Return 1 if ``dpd`` is at or above the cutoff, and 0 if it is lower or null."""
        return indicator(F.col("dpd") >= self.dpd_cutoff)


STANDARD_LABEL = LabelDefinition()


def row_labels(
    ledger: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Label each ledger row at the months-on-book cutoff, without deduplicating."""
    return ledger.filter(F.col("mob") == definition.mob_cutoff).select(
        "customer_id",
        "loan_id",
        definition.is_bad().alias("label"),
        "snapshot_date",
        F.lit(definition.name).alias("label_def"),
    )


def combine_labels(labels: DataFrame) -> DataFrame:
    """Aggregate partial labels per loan and month, summing ``n_rows``. The result is bad if any partial label is."""
    return labels.groupBy(*LOAN_MONTH_KEYS).agg(
        F.max("label").alias("label"),
        F.sum("n_rows").alias("n_rows"),
        F.max("label_def").alias("label_def"),
    )


def loan_labels(
    ledger: DataFrame, definition: LabelDefinition = STANDARD_LABEL
) -> DataFrame:
    """Return one label per loan and month, with the number of source ledger rows."""
    return combine_labels(row_labels(ledger, definition).withColumn("n_rows", F.lit(1)))


def diff_labels(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the loan labels that were inserted, deleted or updated between ``old_df`` and ``new_df``."""
    before = old_df.select(*LOAN_MONTH_KEYS, F.col("label").alias("old_label"))
    after = new_df.select(*LOAN_MONTH_KEYS, F.col("label").alias("new_label"))
    change_type = (
        F.when(F.isnull("old_label"), "inserted")
        .when(F.isnull("new_label"), "deleted")
        .otherwise("updated")
    )
    return (
        before.join(after, LOAN_MONTH_KEYS, "full")
        .filter(~F.col("old_label").eqNullSafe(F.col("new_label")))
        .select(*LOAN_MONTH_KEYS, change_type.alias("change"), "old_label", "new_label")
    )
