"""Clickstream metrics averaged over the period before a loan or an application.

Clicks are first aggregated by customer and date. Partial aggregation runs before the shuffle, so
high-traffic accounts do not skew the join. Each customer's loan or application months are collected
into one small array, so the join does not fan out with the number of loans. Integer sums are
exact, so the averages do not depend on row order or on micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.catalog import CLICK_METRICS

# SQL aggregate expressions over click rows, keyed by output column.
_AGGREGATES = {
    "n_click_rows": "count(*)",
    **{f"sum_{metric}": f"sum({metric})" for metric in CLICK_METRICS},
    **{f"n_{metric}": f"count({metric})" for metric in CLICK_METRICS},
}
TOTAL_COLUMNS = tuple(_AGGREGATES)
# SQL expressions that derive each metric's mean from its totals; null if the metric has no values.
MEAN_EXPRESSIONS = tuple(
    f"try_divide(sum_{metric}, n_{metric}) AS avg_{metric}" for metric in CLICK_METRICS
)


def _months_per_customer(events: DataFrame) -> DataFrame:
    """Collect each customer's distinct ``months``. The array size is bounded by the number of calendar months."""
    return events.groupBy("customer_id").agg(
        F.collect_set("snapshot_date").alias("months")
    )


def loan_months(ledger: DataFrame) -> DataFrame:
    """Return the ``months`` in which each customer's loans were disbursed."""
    return _months_per_customer(ledger.filter(F.col("mob") == 0))


def _with_later_months(clicks: DataFrame, months_df: DataFrame) -> DataFrame:
    """Aggregate clicks by customer and date, adding subsequent ``months`` as ``later``. Drop dates that have none."""
    day = F.col("snapshot_date")
    totals = (F.expr(f"{sql} AS {column}") for column, sql in _AGGREGATES.items())
    joined_df = (
        clicks.groupBy("customer_id", day).agg(*totals).join(months_df, "customer_id")
    )
    return joined_df.filter(day < F.array_max("months")).withColumn(
        "later", F.filter("months", lambda m: m > day)
    )


def _sum_weighted_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(F.expr(f"sum({column} * weight) AS {column}") for column in TOTAL_COLUMNS)
    )


def add_up_totals(partial: DataFrame) -> DataFrame:
    """Merge partial totals into one row per customer and derive the means."""
    return _sum_weighted_totals(
        partial.withColumn("weight", F.lit(1)), "customer_id"
    ).selectExpr("*", *MEAN_EXPRESSIONS)


def preloan_totals(clicks: DataFrame, loan_months_df: DataFrame) -> DataFrame:
    """Compute totals per customer, weighting each click row by the number of :func:`loan_months` after it."""
    weighted_df = _with_later_months(clicks, loan_months_df).withColumn(
        "weight", F.size("later").cast("bigint")
    )
    return _sum_weighted_totals(weighted_df, "customer_id")


def preloan_features(clicks: DataFrame, ledger: DataFrame) -> DataFrame:
    """Compute each borrower's mean click metrics over the months before their loans were disbursed."""
    return preloan_totals(clicks, loan_months(ledger)).selectExpr(
        "customer_id", *MEAN_EXPRESSIONS
    )


def point_in_time_features(clicks: DataFrame, applications: DataFrame) -> DataFrame:
    """Compute mean click metrics from activity before each application month, to avoid data leakage.

    Each click row is assigned to the next application only. A running sum over each customer's
    application months then carries it forward to the later ones.
    """
    keys = ["customer_id", "snapshot_date"]
    months_df = _months_per_customer(applications)
    next_application_columns = {
        "snapshot_date": F.array_min("later"),
        "weight": F.lit(1),
    }
    assigned_df = _with_later_months(clicks, months_df).withColumns(
        next_application_columns
    )
    spine_df = months_df.select(
        "customer_id", F.explode("months").alias("snapshot_date")
    )
    window_spec = (
        "PARTITION BY customer_id ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING"
    )
    cumulative_df = spine_df.join(
        _sum_weighted_totals(assigned_df, *keys), keys, "left"
    ).selectExpr(
        *keys,
        *(
            f"sum({column}) OVER ({window_spec}) AS {column}"
            for column in TOTAL_COLUMNS
        ),
    )
    return cumulative_df.selectExpr(
        *keys, "coalesce(n_click_rows, 0) AS n_click_rows", *MEAN_EXPRESSIONS
    )
