"""Drift detection between a reference and a current dataset using the population stability index (PSI).

Functions take the melted values of both datasets, distinguished by ``is_current``. The data is scanned
twice, once for ranges and once for bins, and only counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskmart import catalog
from riskmart.operators.cells import melt, with_slot_names, slot_isin
from riskmart.operators.frames import (
    broadcast_if_small,
    materialize_by_size,
    create_small_df,
)
from riskmart.operators.statistics import count_min_max_aggregates
from riskmart.periods import ModelCalendar, Period

REFERENCE, CURRENT = "reference", "current"
CATEGORICAL = (*catalog.SELECTED_FLAGS, "label")

# PSI thresholds at or above which a column, the label or a model's scores are flagged as drifted.
COLUMN_DRIFT_THRESHOLD = 0.3
LABEL_DRIFT_THRESHOLD = 0.1
SCORE_DRIFT_THRESHOLD = 0.3
# Substituted for an empty bin's proportion to avoid log(0).
EMPTY_BIN_PROPORTION = 0.0001


def union_reference_and_current(reference: DataFrame, current: DataFrame) -> DataFrame:
    """Union both datasets, adding an ``is_current`` flag to distinguish them."""
    return reference.withColumn("is_current", F.lit(False)).unionByName(
        current.withColumn("is_current", F.lit(True))
    )


def with_dataset_names(summary_df: DataFrame) -> DataFrame:
    """Replace the ``is_current`` flag with a ``dataset`` name column."""
    dataset_name = F.when(F.col("is_current"), CURRENT).otherwise(REFERENCE)
    return summary_df.withColumn("is_current", dataset_name).withColumnRenamed(
        "is_current", "dataset"
    )


def _bin_proportion(n: Column, total: Column) -> Column:
    return F.when(total > 0, F.when(n > 0, n / total).otherwise(EMPTY_BIN_PROPORTION))


def psi_term(
    n_reference: Column,
    total_reference: Column,
    n_current: Column,
    total_current: Column,
) -> Column:
    """Return one bin's contribution to the PSI, or null if either dataset has no values."""
    p = _bin_proportion(n_reference, total_reference)
    q = _bin_proportion(n_current, total_current)
    return (p - q) * F.ln(p / q)


def _sum_per_dataset(value_sql: str, prefix: str) -> list[Column]:
    """Build aggregates that sum ``value_sql`` into ``<prefix>_reference`` and ``<prefix>_current``."""
    return [
        F.expr(f"sum(IF(is_current, 0, {value_sql})) AS {prefix}_reference"),
        F.expr(f"sum(IF(is_current, {value_sql}, 0)) AS {prefix}_current"),
    ]


def compute_shared_ranges(
    stats_df: DataFrame, keys: Sequence[str], is_categorical: Column | None = None
) -> DataFrame:
    """Compute each group's totals, value range and number of bins across both datasets.

    ``stats_df`` holds each dataset's :func:`~riskmart.operators.statistics.count_min_max_aggregates`.
    Groups matching ``is_categorical`` get one bin per value, indicated by a null ``n_bins``.
    """
    n_values = F.sum("n_values")
    # Sturges' rule, ceiling(log2(n)) + 1. Use bit length because a floating-point log is inexact at powers of two.
    n_bins = F.when(n_values > 1, F.length(F.bin(n_values - 1)) + 1).otherwise(1)
    return stats_df.groupBy(*keys).agg(
        *_sum_per_dataset("n_values", "total"),
        F.expr("min(is_current) < max(is_current) AS in_both_sets"),
        F.min("min_value").alias("low"),
        F.max("max_value").alias("high"),
        F.expr("min(min_value) FILTER (WHERE NOT is_current) AS reference_low"),
        F.expr("max(max_value) FILTER (WHERE NOT is_current) AS reference_high"),
        (n_bins if is_categorical is None else F.when(~is_categorical, n_bins)).alias(
            "n_bins"
        ),
    )


def _bin_index() -> Column:
    """Return the bin of ``value``, or null if it is null. Rows must already be joined to their group's range."""
    value = F.col("value")
    low = F.col("low")
    n_bins = F.col("n_bins")
    offset = F.coalesce(
        F.floor(F.try_divide(n_bins * (value - low), F.col("high") - low)), F.lit(0)
    )
    return (
        F.when(n_bins.isNull() | value.isNull(), value)
        .otherwise(F.least(offset, n_bins - 1))
        .alias("bin")
    )


def _dataset_totals() -> list[Column]:
    return [
        F.max(column).alias(column) for column in ("total_reference", "total_current")
    ]


def histogram(
    values_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str], weight: str = "1"
) -> DataFrame:
    """Count each dataset's values per group and ``bin``, with ``n_outside`` for those outside the reference range.

    Each row is weighted by ``weight``. Null values go into a null bin with counts of 0, so that an
    all-null group still has a row.
    """
    in_reference_range = F.coalesce(
        F.col("value").between(F.col("reference_low"), F.col("reference_high")),
        F.lit(False),
    )
    return (
        values_df.join(broadcast_if_small(ranges_df), list(keys))
        .groupBy(*keys, _bin_index())
        .agg(
            *_sum_per_dataset(f"IF(value IS NULL, 0, {weight})", "n"),
            F.sum(
                F.when(in_reference_range | F.isnull("value"), 0).otherwise(
                    F.expr(weight)
                )
            ).alias("n_outside"),
            *_dataset_totals(),
        )
    )


def stability(
    histogram_df: DataFrame, keys: Sequence[str], threshold: float
) -> DataFrame:
    """Compute each group's ``psi`` and ``drifted`` flag from a :func:`histogram`."""
    psi = F.sum(
        psi_term(
            *map(
                F.col, ("n_reference", "total_reference", "n_current", "total_current")
            )
        )
    )
    return histogram_df.groupBy(*keys).agg(
        F.sum("n_reference").alias("n_reference"),
        F.sum("n_current").alias("n_current"),
        psi.alias("psi"),
        F.coalesce(psi >= threshold, F.lit(False)).alias("drifted"),
    )


def distribution(
    histogram_df: DataFrame, ranges_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add bin edges to an equal-width :func:`histogram` and fill in empty bins with zero counts."""
    range_width = F.col("high") - F.col("low")
    all_bins_df = ranges_df.filter(F.isnotnull("low")).withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.col("n_bins") - 1))
    )
    return all_bins_df.join(
        histogram_df.select(*keys, "bin", "n_reference", "n_current"),
        [*keys, "bin"],
        "left",
    ).select(
        *keys,
        "bin",
        (F.col("low") + F.col("bin") * range_width / F.col("n_bins")).alias("bin_low"),
        (F.col("low") + (F.col("bin") + 1) * range_width / F.col("n_bins")).alias(
            "bin_high"
        ),
        *(
            F.coalesce(column, F.lit(0)).alias(column)
            for column in ("n_reference", "n_current")
        ),
    )


def drift_history(
    df: DataFrame,
    calendars: Sequence[ModelCalendar],
    columns: Sequence[str] = catalog.MONITORED_COLUMNS,
    categorical_columns: Sequence[str] = CATEGORICAL,
) -> DataFrame:
    """Compute per-column drift between each calendar's training window and current month, in two scans overall.

    A month belongs to many runs, which often use the same bin edges for a column. Each value is counted once
    per distinct set of edges (``grid``), and the monthly counts are then aggregated per run.
    """
    run_months = [
        (calendar.model_date, is_current, month)
        for calendar in calendars
        for is_current, period in ((False, calendar.train), (True, calendar.current))
        for month in period.months()
    ]
    schema = "run_date date, is_current boolean, snapshot_date date"
    run_months_df = F.broadcast(create_small_df(df.sparkSession, run_months, schema))
    months = [month for _, _, month in run_months]
    melted_df = melt(
        Period(min(months), max(months)).of(df), columns, ["snapshot_date"]
    )
    month_keys = ["snapshot_date", "slot"]
    run_keys = ["run_date", "slot"]

    stats_df = (
        melted_df.groupBy(*month_keys)
        .agg(*count_min_max_aggregates())
        .join(run_months_df, "snapshot_date")
    )
    ranges_df = compute_shared_ranges(
        stats_df, run_keys, slot_isin(columns, categorical_columns)
    ).filter("in_both_sets")
    grid_id = F.min("run_date").over(
        Window.partitionBy("slot", "low", "high", "n_bins")
    )
    run_grids_df = materialize_by_size(
        ranges_df.withColumn("grid", grid_id).join(run_months_df, "run_date")
    )

    monthly_grids_df = run_grids_df.select(
        *month_keys, "grid", "low", "high", "n_bins"
    ).distinct()
    monthly_counts_df = (
        melted_df.join(broadcast_if_small(monthly_grids_df), month_keys)
        .groupBy(*month_keys, "grid", _bin_index())
        .agg(F.count("value").alias("n"))
    )
    run_counts_df = monthly_counts_df.join(run_grids_df, [*month_keys, "grid"])
    histogram_df = run_counts_df.groupBy(*run_keys, "bin").agg(
        *_sum_per_dataset("n", "n"), *_dataset_totals()
    )
    return with_slot_names(
        stability(histogram_df, run_keys, COLUMN_DRIFT_THRESHOLD).select(
            *run_keys, "psi", "drifted"
        ),
        columns,
        "column_name",
    )


def label_drift(
    reference: DataFrame, current: DataFrame, threshold: float = LABEL_DRIFT_THRESHOLD
) -> DataFrame:
    """Return each dataset's label counts and quartiles with the PSI, or no rows if either dataset is empty."""
    counts_df = (
        union_reference_and_current(reference.select("label"), current.select("label"))
        .filter("label IN (0, 1)")
        .groupBy("is_current")
        .agg(
            F.expr("count_if(label = 0) AS n_good"),
            F.expr("count_if(label = 1) AS n_bad"),
        )
    )
    return label_drift_from_counts(counts_df, threshold)


def label_drift_from_counts(
    counts_df: DataFrame, threshold: float = LABEL_DRIFT_THRESHOLD
) -> DataFrame:
    """Compute :func:`label_drift` from each dataset's ``n_good`` and ``n_bad`` counts."""
    counts_df = counts_df.selectExpr(
        "is_current", "n_good", "n_bad", "n_good + n_bad AS n"
    ).filter("n > 0")
    # There are at most two rows to collect, and the reference sorts first.
    paired_df = counts_df.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("sets")
    ).filter("size(sets) = 2")
    reference = F.col("sets")[0]
    current = F.col("sets")[1]
    psi = sum(
        psi_term(reference[field], reference["n"], current[field], current["n"])
        for field in ("n_good", "n_bad")
    )

    def label_quantile(level: float) -> Column:
        # Sorted labels change from 0 to 1 after the last good loan, so the counts determine the quantile.
        return F.least(
            F.greatest((F.col("n") - 1) * level - (F.col("n_good") - 1), F.lit(0.0)),
            F.lit(1.0),
        )

    return with_dataset_names(
        paired_df.select(F.inline("sets"), psi.alias("psi"))
    ).select(
        "dataset",
        "n_good",
        "n_bad",
        (F.col("n_bad") / F.col("n")).alias("default_rate"),
        label_quantile(0.25).alias("q25"),
        label_quantile(0.5).alias("q50"),
        label_quantile(0.75).alias("q75"),
        "psi",
        (F.col("psi") >= threshold).alias("drifted"),
    )


def latest_drift(results: DataFrame) -> DataFrame:
    """Return the latest result per model and month: the one with the highest ``n_rows``, as row counts only grow."""
    latest_result = F.max(F.struct("n_rows", "mean_score", "psi", "drifted")).alias(
        "newest"
    )
    return (
        results.groupBy("model_name", "snapshot_date")
        .agg(latest_result)
        .select("model_name", "snapshot_date", "newest.*")
    )
