"""Descriptive statistics of many columns, by group.

Aggregates over ``value`` expect the long format produced by :mod:`riskmart.operators.cells`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators.cells import as_doubles, melt, slot_name
from riskmart.operators.frames import (
    broadcast_if_small,
    materialize_by_size,
    union_by_name,
)


def is_non_constant(value: Column | str = "value") -> Column:
    """Return an aggregate that checks for at least two distinct values. Rounding makes variance unreliable for this."""
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def skewness(value: Column | str = "value") -> Column:
    """Return an aggregate for population skewness, which is null for constant values."""
    return F.when(is_non_constant(value), F.skewness(value))


def count_min_max_aggregates() -> list[Column]:
    """Return aggregates for the non-null count, minimum and maximum."""
    return [
        F.count("value").alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def moments() -> list[Column]:
    """Return aggregates for the non-null and null counts, minimum, maximum, mean and sample standard deviation."""
    return [
        *count_min_max_aggregates(),
        (F.count("*") - F.count("value")).alias("n_missing"),
        F.when(is_non_constant(), F.avg("value"))
        .otherwise(F.min("value"))
        .alias("mean"),
        F.when(is_non_constant(), F.stddev_samp("value"))
        .when(F.count("value") > 1, 0.0)
        .alias("std"),
    ]


def label_correlation() -> Column:
    """Return the Pearson correlation with ``label`` over non-null values, or null if either is constant on those rows."""
    label = F.when(F.isnotnull("value"), F.col("label"))
    correlation = F.try_divide(
        F.covar_pop("value", label), F.stddev_pop("value") * F.stddev_pop(label)
    )
    return F.when(is_non_constant("value") & is_non_constant(label), correlation)


def rank_by_missing_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rank the features by null count in descending order."""
    # Negate the counts so that a single ascending sort also breaks ties by feature name.
    entries_sql = ", ".join(
        f"struct(count(`{name}`) - count(*) AS negated, '{name}' AS feature)"
        for name in features
    )
    counts_df = df.agg(
        F.count("*").alias("n_rows"),
        F.expr(f"sort_array(array({entries_sql}))").alias("entries"),
    )
    return counts_df.select(
        "n_rows", F.posexplode("entries").alias("position", "entry")
    ).select(
        "entry.feature",
        (-F.col("entry.negated")).alias("n_missing"),
        F.try_divide(-F.col("entry.negated"), "n_rows").alias("missing_share"),
        (F.col("position") + 1).alias("ordinal"),
    )


def has_null(columns: Sequence[str]) -> Column:
    """Check whether a row has a null in any of the columns."""
    return F.expr(
        f"array_contains(array({', '.join(f'`{column}` IS NULL' for column in columns)}), true)"
    )


def count_duplicate_rows(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Count duplicates per group as total rows minus distinct rows, treating nulls as equal."""
    counts_df = df.groupBy(key, *columns).count()
    return counts_df.groupBy(key).agg(
        F.sum(F.col("count") - 1).alias("n_duplicate_rows")
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Hash the columns of each row to produce the ``row_hash`` that :func:`fingerprint` requires."""
    return F.expr(f"xxhash64({', '.join(f'`{column}`' for column in columns)})")


def fingerprint() -> Column:
    """Return an aggregate hash of the (``row_hash``, ``value``) pairs, which is the same for identical columns."""
    # Adding zero normalizes -0.0 to 0.0. Duplicate rows cancel out in the XOR, but not in the sum of 16-bit hashes.
    value_hash_sql = "xxhash64(row_hash, value + 0D)"
    return F.expr(
        f"xxhash64(bit_xor({value_hash_sql}), sum(shiftright({value_hash_sql}, 48)))"
    )


def duplicate_columns(
    df: DataFrame,
    columns: Sequence[str],
    key: str,
    fingerprints_df: DataFrame | None = None,
) -> DataFrame:
    """Find the column pairs in each group that are both null or numerically equal in every row.

    The first scan computes each column's :func:`fingerprint`, unless ``fingerprints_df`` is given. The second rules out
    hash collisions by comparing each column row by row with the first one that shares its fingerprint. Mismatched columns
    are then compared with each other. Pairs are built from column names, so their number is bounded by the schema.
    """
    if fingerprints_df is None:
        long_df = melt(
            df.withColumn("row_hash", row_hash(columns)), columns, [key, "row_hash"]
        )
        fingerprints_df = long_df.groupBy(key, "slot").agg(
            fingerprint().alias("fingerprint")
        )
    buckets_df = fingerprints_df.groupBy(key, "fingerprint").agg(
        F.sort_array(F.collect_list("slot")).alias("slots")
    )
    candidates_df = materialize_by_size(
        buckets_df.filter("size(slots) > 1").select(key, "slots")
    )
    match_dfs = []
    while not match_dfs or not candidates_df.isEmpty():
        compared_df = _compare_with_first_column(df, columns, key, candidates_df)
        match_dfs.append(
            compared_df.select(key, F.array_except("slots", "differing").alias("slots"))
        )
        candidates_df = compared_df.select(
            key, F.array_intersect("slots", "differing").alias("slots")
        ).filter("size(slots) > 1")
    pairs_df = (
        union_by_name(match_dfs)
        .select(key, "slots", F.explode("slots").alias("a"))
        .withColumn("b", F.explode("slots"))
    )
    named_pairs_df = pairs_df.select(
        key,
        slot_name(columns, "a").alias("feature_a"),
        slot_name(columns, "b").alias("feature_b"),
    )
    return named_pairs_df.filter("feature_a < feature_b")


def _compare_with_first_column(
    df: DataFrame, columns: Sequence[str], key: str, candidates_df: DataFrame
) -> DataFrame:
    """Return each ``slots`` list with ``differing``, the group's slots that do not match the first in their own list."""
    # Replace non-candidate columns with NULL so that they are pruned from the scan.
    candidate_slots = {
        slot
        for (slot,) in candidates_df.select(F.explode("slots")).distinct().collect()
    }
    pruned_df = df.selectExpr(
        key,
        *(
            f"`{c}`" if slot in candidate_slots else f"NULL AS `{c}`"
            for slot, c in enumerate(columns)
        ),
    )
    slot_lists_df = broadcast_if_small(
        candidates_df.groupBy(key).agg(F.collect_list("slots").alias("lists"))
    )
    mismatches_sql = "flatten(transform(lists, slots -> filter(slots, slot -> NOT cells[slot] <=> cells[slots[0]])))"
    mismatches_df = (
        pruned_df.select(key, as_doubles(columns).alias("cells"))
        .join(slot_lists_df, key)
        .select(key, F.explode_outer(F.expr(mismatches_sql)).alias("slot"))
        .groupBy(key)
        .agg(F.collect_set("slot").alias("differing"))
    )
    return materialize_by_size(
        mismatches_df.join(slot_lists_df, key).select(
            key, F.explode("lists").alias("slots"), "differing"
        )
    )
