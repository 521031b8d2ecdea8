"""Merge-on-read Parquet tables whose upsert cost depends on batch size rather than table size."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskmart.operators.frames import create_small_df
from riskmart.sources.storage import Storage


class _BatchRange(NamedTuple):
    """A range of consecutive batch IDs stored in one directory; ``end`` is exclusive."""

    start: int
    end: int

    def __str__(self) -> str:
        return f"batches-{self.start}-{self.end}"


@dataclass(frozen=True)
class BatchedTable:
    """A table that writes each batch to its own directory and merges rows by key on read using ``combine``.

    ``combine`` must be associative; without it all rows are kept. Whenever ``fan_in`` directories contain the same
    number of batches, they are compacted into one, so read and write amplification both grow logarithmically with the
    number of batches. A directory is visible only once its completion marker is written and is immutable after that, so
    readers never see partial batches and a writer can safely stop at any point. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition: str | None = None
    fan_in: int = 8

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark)

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current rows, optionally only for the given partition values. A missing table reads as empty."""
        return self._rows_of(self._current(), partitions)

    def holds(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed. Only the latest can be replayed; earlier IDs raise."""
        next_id = self._next_id()
        if batch_id < next_id - 1:
            raise ValueError(
                f"{self.path} has {next_id} batches, so batch {batch_id} is from another stream"
            )
        return batch_id < next_id

    def add(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write a batch, by default with the next ID, and compact as needed. Idempotent for a given ``batch_id``."""
        batch_id = self._next_id() if batch_id is None else batch_id
        if not self.holds(batch_id):
            self._write(
                self.combine(df) if self.combine else df,
                _BatchRange(batch_id, batch_id + 1),
            )
        while len(latest_ranges := self._current()[-self.fan_in :]) == self.fan_in:
            if (
                len(
                    {
                        batch_range.end - batch_range.start
                        for batch_range in latest_ranges
                    }
                )
                > 1
            ):
                break
            self._write(
                self._rows_of(latest_ranges),
                _BatchRange(latest_ranges[0].start, latest_ranges[-1].end),
            )

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction. They are safe to delete once earlier readers have finished."""
        return [
            f"{self.path}/{batch_range}"
            for batch_range in sorted(set(self._complete()) - set(self._current()))
        ]

    def _complete(self) -> list[_BatchRange]:
        markers = self._storage.names(f"{self.path}/_complete", "batches-*")
        return [_BatchRange(*map(int, marker.split("-")[1:])) for marker in markers]

    def _current(self) -> list[_BatchRange]:
        active_ranges = []
        for batch_range in sorted(self._complete(), key=lambda r: (r.start, -r.end)):
            if not active_ranges or batch_range.start >= active_ranges[-1].end:
                active_ranges.append(batch_range)
        return active_ranges

    def _next_id(self) -> int:
        return max((batch_range.end for batch_range in self._complete()), default=0)

    def _rows_of(
        self, batch_ranges: list[_BatchRange], partitions: Iterable | None = None
    ) -> DataFrame:
        paths = [f"{self.path}/{batch_range}" for batch_range in batch_ranges]
        if partitions is not None:
            partition_paths = (
                f"{path}/part={value}" for value in partitions for path in paths
            )
            paths = list(filter(self._storage.exists, partition_paths))
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )
        return (
            self.combine(df).selectExpr(*self.schema.names)
            if self.combine and len(batch_ranges) > 1
            else df
        )

    def _write(self, df: DataFrame, batch_range: _BatchRange) -> None:
        df = df.selectExpr(*self.schema.names)
        writer = df.write
        if self.partition:
            writer = (
                df.withColumn("part", F.col(self.partition))
                .hint("rebalance", "part")
                .write.partitionBy("part")
            )
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            f"{self.path}/{batch_range}"
        )
        self._storage.write_text(f"{self.path}/_complete/{batch_range}")
