"""Profiling of the loan types observed in credit files, as opposed to the fixed list that has flag columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.functions.cleaning import parse_loan_list, loan_type_key
from riskmart.operators.cells import as_doubles, with_slot_names
from riskmart.operators.silver import filter_monthly_snapshots


def summarize_loan_types(financials: DataFrame) -> DataFrame:
    """Count rows and occurrences per month and loan type, and mark the types that have a flag column."""
    sorted_items = F.sort_array(parse_loan_list(F.col("type_of_loan")))
    loan_lists = filter_monthly_snapshots(financials).select(
        "snapshot_date", sorted_items.alias("items")
    )

    def mark_first_occurrence(item: Column, index: Column) -> Column:
        # In a sorted array, the first occurrence of a type is the one that differs from the previous element.
        return F.struct(
            item.alias("loan_type"),
            (~item.eqNullSafe(F.get("items", index - 1))).alias("first"),
        )

    exploded = loan_lists.select(
        "snapshot_date", F.inline(F.transform("items", mark_first_occurrence))
    )
    counts = exploded.groupBy("snapshot_date", "loan_type").agg(
        F.count_if("first").alias("n_rows"), F.count("*").alias("n_mentions")
    )
    return counts.withColumn(
        "known", loan_type_key(F.col("loan_type")).isin(*catalog.LOAN_TYPES)
    )


def with_loan_columns(financials: DataFrame) -> DataFrame:
    """Return customer, month and ``loan_columns``, the distinct flag column names for the row's loan types."""

    def to_column_name(loan_type: Column) -> Column:
        return F.concat(F.lit("loan_"), F.regexp_replace(loan_type, "[^a-z0-9]", "_"))

    names = F.array_distinct(
        F.transform(parse_loan_list(F.col("type_of_loan")), to_column_name)
    )
    return filter_monthly_snapshots(financials).select(
        "customer_id", "snapshot_date", names.alias("loan_columns")
    )


def count_flag_values(df: DataFrame, flag_cols: Sequence[str]) -> DataFrame:
    """Count the ones, zeros and nulls per month and flag column.

    Each row is exploded only into the few flags that equal 1. Nulls are counted per null mask, as each month has few
    distinct masks, and zeros are derived by subtraction.
    """
    arrays = df.select("snapshot_date", as_doubles(flag_cols).alias("cells"))
    set_slots = F.array_compact(
        F.transform("cells", lambda value, slot: F.when(value == 1, slot))
    )
    ones = (
        arrays.select("snapshot_date", F.explode(set_slots).alias("slot"))
        .groupBy("snapshot_date", "slot")
        .count()
    )
    masks = arrays.groupBy(
        "snapshot_date",
        F.transform("cells", lambda value: value.isNull()).alias("nulls"),
    ).count()
    null_counts = (
        masks.select(
            "snapshot_date", "count", F.posexplode("nulls").alias("slot", "absent")
        )
        .groupBy("snapshot_date", "slot")
        .agg(
            F.expr("sum(IF(absent, 0, count)) AS n_values"),
            F.expr("sum(IF(absent, count, 0)) AS n_nulls"),
        )
    )
    counts = null_counts.join(ones, ["snapshot_date", "slot"], "left").selectExpr(
        "snapshot_date",
        "slot",
        "coalesce(count, 0) AS n_ones",
        "n_values - n_ones AS n_zeros",
        "n_nulls",
    )
    return with_slot_names(counts, flag_cols, "column_name")
