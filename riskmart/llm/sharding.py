"""Range-partition a corpus into sorted shards of equal byte size by histogram sort (Kalé and Krishnan, 1993).

``repartitionByRange`` samples rows, so it balances only row counts, and only approximately. Here each round computes
exact byte and row counts below a set of probe keys, and the next round refines the histogram around each splitter that
is still too far from its target. The rounds read only keys and sizes; the documents are shuffled once, at the end.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType

from riskmart.llm.expressions import constant_array, null_to_empty
from riskmart.llm.frames import pack, unpack
from riskmart.operators.frames import create_small_df
from riskmart.session import materialize

RECORD_OVERHEAD = 8
# Approximate total number of probes per round, with a minimum of 16 per unresolved splitter.
PROBES = 4096
# Caps the number of splitters held on the driver. Beyond this, task size grows instead of task count.
MOST_TASKS = 50_000
# Sort keys consist of hexadecimal digits and of separators that sort before them.
_NULL = "-"
_VALUE = "0"
_END = "."
_AFTER_ALL = "~"


@dataclass(frozen=True, order=True)
class Splitter:
    """A range boundary in sort key order, with the exact row and byte counts below it."""

    rows_below: int
    bytes_below: int
    key: str


@dataclass(frozen=True)
class _Interval:
    """A histogram bucket between two adjacent probes; ``last`` is its maximum key."""

    start: Splitter
    end: Splitter
    last: str


@dataclass(frozen=True)
class _ShardLayout:
    """The start of each shard and task range, and the duplicate keys that prevented a balanced split."""

    shard_starts: list[Splitter]
    range_starts: list[Splitter]
    tied: set[str]


def _sort_key(df: DataFrame, columns: Sequence[Column]) -> Column:
    """Encode integer, string or binary columns as a single order-preserving string key, nulls first."""
    parts = []
    for column, field in zip(columns, df.select(*columns).schema):
        if isinstance(field.dataType, IntegralType):
            digits = F.lpad(F.hex(column.cast("long").bitwiseXOR(-(1 << 63))), 16, "0")
        elif isinstance(field.dataType, StringType | BinaryType):
            digits = F.hex(column)
        else:
            raise TypeError(
                f"cannot shard by a key of type {field.dataType.simpleString()}"
            )
        parts.append(
            F.coalesce(F.concat(F.lit(_VALUE), digits, F.lit(_END)), F.lit(_NULL))
        )
    return F.concat(*parts)


def _build_prefix_histogram(
    sizes: DataFrame, starts: Sequence[Splitter], prefix_len: int, depth: int
) -> list[_Interval]:
    """Split intervals whose keys share ``prefix_len`` leading characters into one per prefix of length ``depth``."""
    running_totals = {start.key[:prefix_len]: start for start in starts}
    prefixes = F.broadcast(
        create_small_df(sizes.sparkSession, zip(running_totals), "prefix string")
    )
    matched = sizes.withColumn("prefix", F.substring("key", 1, prefix_len)).join(
        prefixes, "prefix", "left_semi"
    )
    buckets = matched.groupBy(F.substring("key", 1, depth)).agg(
        F.min("key"), F.max("key"), F.count("*"), F.sum("size")
    )
    intervals = []
    for _, min_key, max_key, n_rows, n_bytes in sorted(buckets.collect()):
        prev = running_totals[min_key[:prefix_len]]
        end = running_totals[min_key[:prefix_len]] = Splitter(
            prev.rows_below + n_rows, prev.bytes_below + n_bytes, max_key + _END
        )
        intervals.append(
            _Interval(
                Splitter(prev.rows_below, prev.bytes_below, min_key), end, max_key
            )
        )
    return intervals


def _find_splitters(
    sizes: DataFrame,
    full_range: _Interval,
    targets: Sequence[float],
    tolerance_bytes: float,
) -> tuple[list[Splitter], set[str]]:
    """Find a splitter within ``tolerance_bytes`` of each target byte offset, falling back to the nearest key.

    Also returns the duplicate keys that caused a target to be missed.
    """
    splitters = []
    tied_keys = set()
    intervals = [full_range]
    while targets:
        to_refine, unresolved = {}, []
        for target in targets:
            bucket = intervals[
                bisect_right(
                    intervals, target, key=lambda interval: interval.start.bytes_below
                )
                - 1
            ]
            error, nearest = min(
                (abs(edge.bytes_below - target), edge)
                for edge in (bucket.start, bucket.end)
            )
            if error <= tolerance_bytes or bucket.start.key == bucket.last:
                splitters.append(nearest)
                if (
                    error > tolerance_bytes
                    and bucket.end.rows_below - bucket.start.rows_below > 1
                ):
                    tied_keys.add(bucket.last)
            else:
                to_refine[bucket.start] = len(
                    commonprefix([bucket.start.key, bucket.last])
                )
                unresolved.append(target)
        targets = unresolved
        if to_refine:
            prefix_len = min(to_refine.values())
            extra_digits = max(1, int(math.log2(PROBES / len(to_refine))) // 4)
            intervals = _build_prefix_histogram(
                sizes, list(to_refine), prefix_len, prefix_len + extra_digits
            )
    return sorted(splitters), tied_keys


def _plan_shard_layout(
    sizes: DataFrame, n_shards: int, tolerance: float, task_bytes: int
) -> _ShardLayout:
    sentinel = Splitter(0, 0, _AFTER_ALL)
    [full_range] = _build_prefix_histogram(sizes, [sentinel], 0, 0) or [
        _Interval(sentinel, sentinel, _AFTER_ALL)
    ]
    n_bytes = full_range.end.bytes_below
    n_ranges = n_shards * max(1, min(n_bytes // task_bytes, MOST_TASKS) // n_shards)
    shard_targets = [n_bytes * i / n_shards for i in range(n_shards)]
    task_targets = [
        n_bytes * i / n_ranges for i in range(n_ranges) if i * n_shards % n_ranges
    ]
    shard_starts, shard_ties = _find_splitters(
        sizes, full_range, shard_targets, tolerance * n_bytes / n_shards
    )
    task_starts, task_ties = _find_splitters(
        sizes, full_range, task_targets, n_bytes / n_ranges / 4
    )
    return _ShardLayout(
        shard_starts, sorted({*shard_starts, *task_starts}), shard_ties | task_ties
    )


def _break_key_ties(
    packed: DataFrame, sizes: DataFrame, tied_keys: set[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the documents and their sizes, with a unique id appended to each occurrence of ``tied_keys``.

    The ids are nondeterministic for identical rows, so those rows are materialized to give later tasks the same ids.
    """
    is_tied = F.col("key").isin(sorted(tied_keys))
    numbered = packed.filter(is_tied).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    unique_key = F.concat("key", _sort_key(numbered, [F.col("serial")]))
    rekeyed = materialize(numbered.withColumn("key", unique_key).drop("serial"))
    return packed.filter(~is_tied).union(rekeyed), sizes.filter(~is_tied).union(
        rekeyed.select(sizes.columns)
    )


def _find_range_index(key: Column, splitters: Sequence[Splitter]) -> Column:
    """Binary search for the index of the last splitter that is less than or equal to the key."""
    keys = constant_array([splitter.key for splitter in splitters], "string")
    steps = F.lit(
        [1 << level for level in reversed(range(len(splitters).bit_length()))]
    )
    return F.aggregate(
        steps,
        F.lit(0),
        lambda i, step: F.when(F.get(keys, i + step) <= key, i + step).otherwise(i),
    )


def _get_advisory_partition_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.fullmatch(r"(\d+)([kmgt]?)b?", setting.strip().lower()).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t"].index(unit)


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    order: Sequence[Column] | None = None,
    tolerance: float = 0.002,
    task_bytes: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sort the documents into shards of nearly equal byte size, adding ``size``, ``shard`` and ``slot``.

    A document's size is the UTF-8 length of its text (0 if null) plus ``RECORD_OVERHEAD``. Shards are sorted by
    ``order``, by default a hash of the text, which randomizes the order and keeps identical texts adjacent. Nulls sort
    first. Ties are broken by id, then by text hash, then arbitrarily, so a skewed key or heavily duplicated row is
    split across shards. ``slot`` is the zero-based position within a shard.

    Each boundary is within ``tolerance`` times the mean shard size of its target offset, or at the nearest document
    boundary if a document is too large to allow that. With very few documents, some shards are empty. A large shard is
    sorted by several tasks of about ``task_bytes`` each (by default the session's advisory partition size), which does
    not affect the result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    doc_id = F.col(id_column)
    text_hash = F.xxhash64(text_column)
    key = _sort_key(
        documents, [*order, doc_id, text_hash] if order else [text_hash, doc_id]
    )
    packed = pack(
        documents,
        key=key,
        size=F.octet_length(null_to_empty(text_column)).cast("long") + RECORD_OVERHEAD,
    )
    sizes = materialize(packed.select("key", "size"))

    task_bytes = task_bytes or _get_advisory_partition_bytes(documents.sparkSession)
    layout = _plan_shard_layout(sizes, n_shards, tolerance, task_bytes)
    if layout.tied:
        packed, sizes = _break_key_ties(packed, sizes, layout.tied)
        layout = _plan_shard_layout(sizes, n_shards, tolerance, task_bytes)
    shard_starts = layout.shard_starts
    splitters = layout.range_starts

    # The histogram gives each range's row offset, so slots can be assigned without a window over the whole shard.
    shard_ids = [
        bisect_right(shard_starts, s.rows_below, key=lambda start: start.rows_below) - 1
        for s in splitters
    ]
    slot_offsets = [
        s.rows_below - shard_starts[shard].rows_below
        for s, shard in zip(splitters, shard_ids)
    ]
    range_id = F.col("range")
    partitioned = packed.withColumn(
        "range", _find_range_index(F.col("key"), splitters)
    ).repartitionById(len(splitters), range_id)
    rank = F.row_number().over(Window.partitionBy(range_id).orderBy("key"))
    slot = constant_array(slot_offsets, "bigint")[range_id] + rank - 1
    return unpack(
        partitioned, "size", shard=constant_array(shard_ids, "int")[range_id], slot=slot
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
