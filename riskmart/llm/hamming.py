"""Link all 64-bit fingerprints within a small Hamming distance, exactly and without enumerating all pairs.

Fingerprints are bucketed by their Golay keys. The key space is small, so a large corpus or a large cluster of
near-duplicates produces oversized buckets. These are split using the pigeonhole principle: if a bucket's varying bits
are divided into ``max_distance + 1`` blocks, two fingerprints within that distance must match on at least one block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskmart.llm import golay
from riskmart.llm.frames import lookup
from riskmart.llm.workers import prepare_workers
from riskmart.operators.frames import union_by_name
from riskmart.session import materialize


def _assign_bucket_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        keys = golay.fuzzy_keys(fingerprints, max_distance)
        rows, cols = np.nonzero(keys >= 0)
        yield pa.record_batch(
            {"bucket": keys[rows, cols], "fingerprint": fingerprints[rows]}
        )


def _split_bits_round_robin(varying_bits: np.ndarray, n_blocks: int) -> np.ndarray:
    """Distribute each mask's set bits round-robin across a row of ``n_blocks`` masks."""
    masks = np.zeros((len(varying_bits), n_blocks), np.int64)
    i = 0
    while varying_bits.any():
        lowest_bit = varying_bits & -varying_bits
        masks[:, i % n_blocks] |= lowest_bit
        varying_bits, i = varying_bits ^ lowest_bit, i + 1
    return masks


def _split_oversized_buckets(
    entries: DataFrame, n_blocks: int, max_bucket_rows: int
) -> DataFrame:
    """Split buckets until none exceeds ``max_bucket_rows``. Each iteration reduces the number of varying bits."""

    @F.arrow_udf("array<bigint>")
    def build_masks(varying_bits: pa.Array) -> pa.Array:
        return pa.array(
            _split_bits_round_robin(varying_bits.to_numpy(), n_blocks).tolist(),
            pa.list_(pa.int64()),
        )

    varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
    completed = []
    while True:
        bucket_stats = entries.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = materialize(bucket_stats.filter(F.col("size") > max_bucket_rows))
        if not oversized.count():
            return union_by_name([*completed, entries])
        masks = materialize(
            oversized.select("bucket", "size", build_masks("varying").alias("masks"))
        )
        with_masks = materialize(
            lookup(entries, masks, "bucket", "size", spread="fingerprint")
        )
        completed.append(with_masks.filter(F.isnull("masks")).drop("masks"))
        sub_bucket = F.xxhash64(
            "bucket", "mask", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        entries = with_masks.withColumn("mask", F.explode("masks")).select(
            sub_bucket.alias("bucket"), "fingerprint"
        )


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge node pairs in place in a union-find forest with full path compression."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _find_spanning_edges(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Verify candidate pairs in complete, sorted buckets and return spanning edges, at most one per fingerprint."""
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    _, starts, bucket_ids = np.unique(buckets, return_index=True, return_inverse=True)
    varying_bits = np.bitwise_or.reduceat(
        fingerprints, starts
    ) ^ np.bitwise_and.reduceat(fingerprints, starts)
    roots = np.arange(len(nodes))
    for masks in _split_bits_round_robin(varying_bits, max_distance + 1).T:
        block = fingerprints & masks[bucket_ids]
        order = np.lexsort((block, bucket_ids))
        block = block[order]
        bits = fingerprints[order].view(np.uint64)
        sorted_ids = node_ids[order]
        same_as_next = np.append(
            (bucket_ids[1:] == bucket_ids[:-1]) & (block[1:] == block[:-1]), False
        )
        indices, offset = np.flatnonzero(same_as_next), 1
        while len(indices):
            matches = indices[
                np.bitwise_count(bits[indices] ^ bits[indices + offset]) <= max_distance
            ]
            _union_trees(roots, sorted_ids[matches], sorted_ids[matches + offset])
            indices = indices[same_as_next[indices + offset]]
            offset = offset + 1
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})


def _verify_partition(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges for a partition sorted by bucket, buffering only one batch and one incomplete bucket."""
    buffer = np.empty((2, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [buffer, [batch["bucket"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_buckets, buffer = np.hsplit(
            buffer, [np.searchsorted(buffer[0], buffer[0, -1])]
        )
        if complete_buckets.size:
            yield _find_spanning_edges(*complete_buckets, max_distance)
    if buffer.size:
        yield _find_spanning_edges(*buffer, max_distance)


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_bucket_rows: int
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all ``fingerprint`` pairs within ``max_distance``."""
    if not 0 <= max_distance <= golay.MAX_DISTANCE:
        raise ValueError(
            f"Golay keys find all pairs only up to a distance of {golay.MAX_DISTANCE} bits"
        )
    if max_bucket_rows < 2**max_distance:
        raise ValueError(
            f"{2**max_distance} fingerprints can all be close, so no smaller bucket size can be reached"
        )
    prepare_workers(distinct_fingerprints.sparkSession)
    assign_keys = partial(_assign_bucket_keys, max_distance=max_distance)
    entries = distinct_fingerprints.select("fingerprint").mapInArrow(
        assign_keys, "bucket bigint, fingerprint bigint"
    )
    partitioned = (
        _split_oversized_buckets(entries, max_distance + 1, max_bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    return partitioned.mapInArrow(
        partial(_verify_partition, max_distance=max_distance), "a bigint, b bigint"
    )
