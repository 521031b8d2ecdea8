"""Training rows as blocks of binned features, the format that executors cache for tree training."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskmart.shipping import ship_library

# As in Spark ML: a feature has at most 32 bins, with edges computed from a sample of at least 10,000 rows.
BINS = 32
EDGE_SAMPLE_ROWS = 10_000
BLOCK_ROWS = 2**16
ROWS_PER_TASK = 50_000
_BLOCKS_PER_TASK = 16


class RowSelection(NamedTuple):
    """Selects rows whose position modulo ``modulus`` is in ``remainders``. Defaults to all rows."""

    modulus: int = 1
    remainders: Sequence[int] = (0,)

    def covers(self, positions: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.modulus, bool)
        mask[list(self.remainders)] = True
        return mask.take(positions % self.modulus)


class Block(NamedTuple):
    """A batch of rows, indexed by the last axis of each array. ``codes`` holds their packed bin indices."""

    positions: np.ndarray
    labels: np.ndarray
    codes: np.ndarray

    def take(self, indices: np.ndarray) -> Block:
        return Block(*(array.take(indices, axis=-1) for array in self))

    def records(self) -> np.ndarray:
        """Serialize to row-major bytes, so that selecting a row is a single copy."""
        positions = self.positions.view(np.uint8).reshape(-1, 8)
        return np.ascontiguousarray(
            np.column_stack([positions, self.labels.view(np.uint8), self.codes.T])
        )

    @staticmethod
    def from_records(buffer: bytes, n_columns: int) -> Block:
        dtype = [
            ("position", np.int64),
            ("label", np.int8),
            ("codes", np.uint8, (n_columns,)),
        ]
        records = np.frombuffer(buffer, dtype)
        return Block(*(records[name].T.copy() for name in records.dtype.names))

    @staticmethod
    def joined(blocks: Iterable[Block]) -> Block:
        return Block(*(np.concatenate(arrays, axis=-1) for arrays in zip(*blocks)))


class Bins:
    """Bin edges per feature. Features with few bins, such as flags, are packed into one mixed-radix code."""

    def __init__(self, edges: Sequence[np.ndarray]):
        self.edges, self.digits = edges, []
        column, stride = 0, 1
        for n_bins in (len(feature_edges) + 1 for feature_edges in edges):
            if stride * n_bins > BINS:
                column, stride = column + 1, 1
            self.digits.append((column, stride, n_bins))
            stride *= n_bins
        self.n_columns = column + 1

    def of(self, vectors: pa.Array) -> np.ndarray:
        """Return the vectors' bin indices, shaped (feature, row). A value on an edge falls in the lower bin."""
        values = vectors.flatten().to_numpy().reshape(-1, len(self.edges))
        return np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, values.T)
            ],
            np.uint8,
        )

    def pack(self, bin_indices: np.ndarray) -> np.ndarray:
        codes = np.zeros((self.n_columns, bin_indices.shape[1]), np.uint8)
        for (column, stride, _), feature_bins in zip(self.digits, bin_indices):
            codes[column] += feature_bins * stride
        return codes

    def unpack_input(self, codes: np.ndarray, slot: int) -> np.ndarray:
        column, stride, n_bins = self.digits[slot]
        quotient = codes[column] // stride if stride > 1 else codes[column]
        is_most_significant = (
            slot + 1 == len(self.digits) or self.digits[slot + 1][0] > column
        )
        return (
            quotient if is_most_significant else quotient - quotient // n_bins * n_bins
        )

    def unpack(self, codes: np.ndarray) -> np.ndarray:
        return np.array(
            [self.unpack_input(codes, slot) for slot in range(len(self.digits))]
        )


class LazyBins:
    """A lazy view of ``bins.unpack(codes)`` for tree traversal, since a shallow tree reads only a few features."""

    def __init__(self, bins: Bins, codes: np.ndarray):
        self.shape = len(bins.digits), codes.shape[1]
        self.ravel = cache(lambda: bins.unpack(codes).ravel())
        self._input = cache(lambda slot: bins.unpack_input(codes, slot))

    def __getitem__(self, slot: int) -> np.ndarray:
        return self._input(int(slot))


class BinnedDataset(NamedTuple):
    """A training set stored as persisted blocks. The owner is responsible for unpersisting them."""

    bins: Bins
    blocks: RDD[Block]

    def gathered(self) -> BinnedDataset:
        """Coalesce partitions to amortize task startup and histogram transfer over several blocks."""
        n_partitions = self.blocks.getNumPartitions()
        n_tasks = max(
            self.blocks.context.defaultParallelism, n_partitions // _BLOCKS_PER_TASK
        )
        return (
            self._replace(blocks=self.blocks.coalesce(n_tasks))
            if n_tasks < n_partitions
            else self
        )

    def selected(self, *selections: RowSelection) -> RDD[Block]:
        """Return the rows that match any of the selections."""

        def filter_block(block: Block) -> Block:
            return block.take(
                np.flatnonzero(
                    np.any([sel.covers(block.positions) for sel in selections], axis=0)
                )
            )

        return self.blocks.map(filter_block).filter(
            lambda block: len(block.positions) > 0
        )


def _compute_bin_edges(drawn: Sequence[float]) -> np.ndarray:
    """Return midpoints between adjacent distinct values: all if they fit, else those giving equal-frequency bins."""
    values, counts = np.unique(drawn, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < BINS:
        return midpoints
    rank_errors = np.abs(
        np.cumsum(counts)[:-1, None] - np.arange(1, BINS) * len(drawn) / BINS
    )
    return midpoints[np.unique(rank_errors.argmin(axis=0))]


def bin_rows(df: DataFrame, n_rows: int) -> BinnedDataset:
    """Bin every row. Expects the columns ``features``, ``label`` and ``position`` (the index in a random order)."""
    ship_library(df.sparkSession)
    arrays_df = df.select(
        "position",
        F.col("label").cast("byte"),
        vector_to_array("features").alias("features"),
    )
    sample_df = arrays_df.filter(
        F.col("position") % max(1, n_rows // EDGE_SAMPLE_ROWS) == 0
    )
    values_df = (
        sample_df.select(F.posexplode("features"))
        .groupBy("pos")
        .agg(F.collect_list("col"))
    )
    edges = values_df.rdd.mapValues(_compute_bin_edges).collectAsMap()
    bins = Bins([edges[slot] for slot in range(len(edges))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays = (
                batch[0].to_numpy(),
                batch[1].to_numpy(),
                bins.pack(bins.of(batch[2])),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], names=Block._fields
            )

    def decode(batch: Row) -> Block:
        positions, labels, codes = map(
            np.frombuffer, batch, (np.int64, np.int8, np.uint8)
        )
        return Block(positions, labels, codes.reshape(bins.n_columns, -1))

    def build_blocks(batches: Iterator[Row]) -> Iterator[Block]:
        if decoded := list(map(decode, batches)):
            merged = Block.joined(decoded)
            size = len(merged.positions)
            yield from map(
                merged.take,
                np.array_split(np.arange(size), math.ceil(size / BLOCK_ROWS)),
            )

    n_tasks = max(2, math.ceil(n_rows / ROWS_PER_TASK))
    encoded_df = arrays_df.coalesce(n_tasks).mapInArrow(
        encode, "positions binary, labels binary, codes binary"
    )
    blocks = encoded_df.rdd.mapPartitions(build_blocks).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    blocks.count()
    return BinnedDataset(bins, blocks)
