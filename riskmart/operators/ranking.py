"""Distributed running totals and random row numbering that never process a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskmart.operators.frames import create_small_df
from riskmart.session import materialize

# Up to this row count, range partitioning costs more than a single window per group.
ONE_RANGE_ROWS = 100_000


def add_running_totals(
    counts_df: DataFrame, keys: Sequence[str], order: str, measures: Sequence[str]
) -> DataFrame:
    """Add the exclusive running sum ``<measure>_before`` and the total ``<measure>_total`` per group of ``keys``.

    ``counts_df`` should already be aggregated by ``keys`` and ``order``, so that a very frequent
    value does not cause data skew.
    """
    counts_df = materialize(counts_df)
    if counts_df.count() > ONE_RANGE_ROWS:
        return _running_totals_by_range(counts_df, keys, order, measures)
    group_window = Window.partitionBy(*keys).orderBy(order)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for measure in measures:
        totals[f"{measure}_before"] = F.sum(measure).over(running_window) - F.col(
            measure
        )
        totals[f"{measure}_total"] = F.sum(measure).over(full_window)
    return counts_df.withColumns(totals)


def _running_totals_by_range(
    counts_df: DataFrame, keys: Sequence[str], order: str, measures: Sequence[str]
) -> DataFrame:
    """Compute running totals independently within evenly sized range partitions.

    Each partition starts with an offset row per group, holding the group's sum over the preceding partitions.
    """
    # Range bounds are sampled, so checkpoint to give both consumers below, and any retry, the same partitions.
    partitioned_df = materialize(
        counts_df.repartitionByRange(*keys, order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    partition_sums_df = partitioned_df.groupBy(*keys, "_range").agg(
        *(F.sum(measure).alias(measure) for measure in measures)
    )
    offsets_df = partition_sums_df.select(
        *keys,
        "_range",
        F.lit(True).alias("_opening"),
        *(
            F.coalesce(F.sum(measure).over(preceding_window), F.lit(0)).alias(measure)
            for measure in measures
        ),
        *(
            F.sum(measure).over(group_window).alias(f"{measure}_total")
            for measure in measures
        ),
    )

    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(F.desc("_opening"), order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {}
    for measure in measures:
        totals[f"{measure}_before"] = F.sum(measure).over(running_window) - F.col(
            measure
        )
        totals[f"{measure}_total"] = F.max(f"{measure}_total").over(running_window)
    combined_df = partitioned_df.withColumn("_opening", F.lit(False)).unionByName(
        offsets_df, allowMissingColumns=True
    )
    return (
        combined_df.withColumns(totals)
        .filter(~F.col("_opening"))
        .select(*counts_df.columns, *totals)
    )


def assign_random_positions(
    df: DataFrame, seed: int, strata: Sequence[str] = ()
) -> tuple[DataFrame, int]:
    """Number the rows from 0, ordered by stratum and then in a seeded random order.

    Returns the DataFrame with a ``position`` column, and its row count. Taking every k-th position gives
    a stratified sample of exact size. Rows are ordered by their hash, so the result does not
    depend on how the input is ordered or partitioned.
    """
    hashed_df = df.selectExpr(
        "*", f"xxhash64({seed}, *) AS _draw", "spark_partition_id() AS _source"
    )
    # Duplicate rows share a hash. They are interchangeable, so the source partition ID can spread them across ranges.
    sorted_df = hashed_df.repartitionByRange(
        *strata, "_draw", "_source"
    ).sortWithinPartitions(*strata, "_draw")
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed_df = materialize(sorted_df.drop("_draw", "_source").withColumns(id_columns))

    # IDs are consecutive within a partition, so one offset per partition makes them globally consecutive.
    offsets, n_rows = [], 0
    for partition_id, first_id, partition_size in sorted(
        indexed_df.groupBy("_range").agg(F.min("_id"), F.count("*")).collect()
    ):
        offsets.append((partition_id, n_rows - first_id))
        n_rows += partition_size
    joined_df = indexed_df.join(
        F.broadcast(
            create_small_df(df.sparkSession, offsets, "_range int, _shift bigint")
        ),
        "_range",
    )
    return (
        joined_df.withColumn("position", F.col("_id") + F.col("_shift")).drop(
            *id_columns, "_shift"
        ),
        n_rows,
    )
