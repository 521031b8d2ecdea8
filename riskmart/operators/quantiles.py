"""Exact and approximate quantiles of many columns at once.

Spark's ``percentile`` holds all distinct values of a group in one task's memory, and sorting would
shuffle every value. Instead, a first scan builds a quantile sketch per group, which gives lower and
upper bounds for each target rank. A second scan counts each distinct value within those bounds and
buckets the rest. The counts are ranked across the cluster, and standard aggregates derive the exact
quantiles from the ranks. About 0.3% of the values are shuffled per quantile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.functions.literals import double_array
from riskmart.operators.cells import melt, with_slot_names
from riskmart.operators.frames import materialize_in_memory
from riskmart.operators.ranking import add_running_totals

# The medians, quartiles and tail percentiles that imputation and capping use, in thousandths.
CAP_PER_MILLES = (5, 10, 20, 250, 500, 750, 980, 990, 995)
# Number of equal-frequency bins in each group's sketch. The rank error is at most half a bin.
SKETCH_STEPS = 1000


def value_counts(long_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each non-null ``value`` per group."""
    return (
        long_df.filter(F.isnotnull("value"))
        .groupBy(*keys, "value")
        .agg(F.count("*").alias("n"))
    )


def sketch() -> list[Column]:
    """Return aggregates for the non-null count, null count and equal-frequency bin edges (``marks``)."""
    levels = double_array(step / SKETCH_STEPS for step in range(SKETCH_STEPS + 1))
    return [
        F.count("value").alias("n_total"),
        F.count_if(F.isnull("value")).alias("n_null"),
        F.percentile_approx("value", levels, 2 * SKETCH_STEPS).alias("marks"),
    ]


def _estimate_quantile_bounds(
    sketch_df: DataFrame, keys: Sequence[str], positions: Sequence[Column]
) -> DataFrame:
    """Return each group's ``n_null`` and the bounds ``low_i`` and ``high_i`` around the i-th position."""
    bin_indices = F.array(
        *(
            F.floor(F.try_divide(position * SKETCH_STEPS, "n_total"))
            for position in positions
        )
    )
    # The bounds extend one full bin on either side of the bin that contains the position.
    bound_exprs = [
        f"marks[int(least(greatest(steps[{i}] + {offset}, 0), {SKETCH_STEPS}))] AS {bound}_{i}"
        for i in range(len(positions))
        for bound, offset in (("low", -1), ("high", 2))
    ]
    return sketch_df.withColumn("steps", bin_indices).selectExpr(
        *keys, "n_null", *bound_exprs
    )


def rank_near_positions(
    long_df: DataFrame,
    keys: Sequence[str],
    positions: Sequence[Column],
    sketch_df: DataFrame | None = None,
    weight: str = "1",
) -> DataFrame:
    """Return counts with running totals for which :func:`value_at` is exact on both sides of each position.

    A position is a zero-based index into a group's values in ascending order. It may be fractional,
    and may depend on the keys, the non-null count ``n_total`` and the null count ``n_null``.
    The number of groups must be small, e.g. one per table column. Passing ``sketch_df``, precomputed with
    :func:`sketch`, saves a scan and allows the input to be distinct values with their counts as ``weight``.
    """
    if sketch_df is None:
        sketch_df = long_df.groupBy(*keys).agg(*sketch())
    # Materialize the bounds because recomputing the sketch may produce slightly different bin edges.
    bounds_df = materialize_in_memory(
        _estimate_quantile_bounds(sketch_df, keys, positions).withColumnsRenamed(
            {key: f"_{key}" for key in keys}
        )
    )
    indices = range(len(positions))
    bucket_index_sql = " + ".join(f"int(value > high_{i})" for i in indices)
    in_bounds_sql = " OR ".join(
        f"value >= low_{i} AND value <= high_{i}" for i in indices
    )
    buckets_df = (
        long_df.filter(F.isnotnull("value"))
        .join(
            F.broadcast(bounds_df),
            [F.col(key).eqNullSafe(F.col(f"_{key}")) for key in keys],
        )
        .groupBy(
            *keys,
            "n_null",
            F.expr(bucket_index_sql),
            F.expr(f"IF({in_bounds_sql}, value, double('NaN'))"),
        )
        .agg(
            F.min("value").alias("first"),
            F.max("value").alias("last"),
            F.expr(f"sum({weight}) AS size"),
        )
    )
    # In a bucket outside the bounds, only the minimum and maximum can be adjacent to a target position.
    endpoints_sql = "inline(array(named_struct('value', first, 'n', 1L), named_struct('value', last, 'n', size - 1)))"
    counts_df = buckets_df.selectExpr(*keys, "n_null", endpoints_sql).filter("n > 0")
    return add_running_totals(counts_df, keys, "value", ["n"])


def quantile_position(level: float | Column) -> Column:
    """Return the zero-based position of a quantile among a group's values in ascending order."""
    return (F.col("n_total") - 1) * level


def value_at(position: Column) -> Column:
    """Return an aggregate over ranked counts for the value at an integer position, or null if out of range."""
    return F.max(
        F.when(
            (F.col("n_before") <= position) & (position < F.col("n_total")),
            F.col("value"),
        )
    )


def interpolate(position: Column, below: Column, above: Column) -> Column:
    """Return an aggregate that linearly interpolates between two adjacent values at a fractional position."""
    return below + (above - below) * F.max(position - F.floor(position))


def quantile(level: float | Column) -> Column:
    """Return an aggregate over ranked counts for the linearly interpolated quantile."""
    position = quantile_position(level)
    return interpolate(
        position, value_at(F.floor(position)), value_at(F.ceil(position))
    )


def exact_quantiles(
    long_df: DataFrame, keys: Sequence[str], levels: Mapping[str, float | Column]
) -> DataFrame:
    """Compute exact quantiles per group, with one column per named level. All-null groups are omitted."""
    ranked_df = rank_near_positions(
        long_df, keys, [quantile_position(level) for level in levels.values()]
    )
    return ranked_df.groupBy(*keys).agg(
        *(quantile(level).alias(name) for name, level in levels.items())
    )


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns."""
    return dict(
        with_slot_names(
            exact_quantiles(melt(df, columns), ["slot"], {"median": 0.5}), columns
        ).collect()
    )


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mode of each column, omitting all-null columns. Ties resolve to the smallest value."""
    counts_df = value_counts(melt(df, columns), ["slot"])
    return dict(
        with_slot_names(
            counts_df.groupBy("slot").agg(F.expr("min_by(value, struct(-n, value))")),
            columns,
        ).collect()
    )


def approximate_quantiles(
    df: DataFrame,
    features: Sequence[str],
    per_milles: Sequence[int] = CAP_PER_MILLES,
    accuracy: int = 4000,
) -> DataFrame:
    """Estimate quantiles in one scan without shuffling the values. The rank error is at most ``1 / accuracy``."""
    levels = double_array(per_mille / 1000 for per_mille in per_milles)
    sketch_df = (
        melt(df, features)
        .groupBy("slot")
        .agg(
            F.count("value").alias("n_values"),
            F.percentile_approx("value", levels, accuracy).alias("estimates"),
        )
    )
    estimates_df = sketch_df.select(
        "slot", "n_values", F.posexplode("estimates").alias("level", "estimate")
    )
    per_mille = F.lit(list(per_milles))[F.col("level")].alias("per_mille")
    return with_slot_names(
        estimates_df.select("slot", per_mille, "n_values", "estimate"), features
    )
