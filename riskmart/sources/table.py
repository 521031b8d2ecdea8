"""Partitioned Parquet tables with idempotent writes."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from riskmart.operators.frames import create_small_df
from riskmart.sources.storage import Storage


@dataclass(frozen=True)
class Table:
    """A Parquet table with an explicit schema, partitioned by month by default.

    Concurrent writes to the same partition are not supported. ``max_rows_per_file`` limits the
    number of rows in each output file; 0 means no limit.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partitions: tuple[str, ...] = ("snapshot_date",)
    max_rows_per_file: int = 0

    @cached_property
    def _storage(self) -> Storage:
        return Storage(self.spark)

    def exists(self) -> bool:
        return self._storage.exists(self.path)

    def read(self) -> DataFrame:
        """Read the table, raising an error if it does not exist."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return (
            self.read()
            if self.exists()
            else create_small_df(self.spark, [], self.schema)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._writer(df, "static", clustered=False).parquet(self.path)

    def replace_partitions(
        self,
        df: DataFrame,
        expected_partitions: Iterable[tuple] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and leave the others unchanged.

        ``expected_partitions`` lists partitions, as tuples of partition values, whose existing rows
        are cleared even if ``df`` has no rows for them. Set ``clustered`` to skip the shuffle when
        ``df`` comes from a table with the same partitioning.
        """
        existing_partitions = [
            values
            for values in expected_partitions
            if self._storage.exists(self._folder(values))
        ]
        stale_partitions = (
            set(existing_partitions) - set(self._partitions_of(df))
            if existing_partitions
            else ()
        )
        self._writer(df, "dynamic", clustered).parquet(self.path)
        for values in stale_partitions:
            empty_df = create_small_df(self.spark, [], self.schema).drop(
                *self.partitions
            )
            empty_df.write.mode("overwrite").parquet(self._folder(values))

    def _folder(self, values: tuple) -> str:
        return "/".join(
            [
                self.path,
                *(f"{name}={value}" for name, value in zip(self.partitions, values)),
            ]
        )

    def _partitions_of(self, df: DataFrame) -> list[tuple]:
        return [tuple(row) for row in df.select(*self.partitions).distinct().collect()]

    def _writer(
        self, df: DataFrame, overwrite_mode: str, clustered: bool
    ) -> DataFrameWriter:
        df = df.selectExpr(*self.schema.names)
        if self.partitions and not clustered:
            # Unlike repartition, rebalance splits skewed partitions across tasks and coalesces small ones.
            df = df.hint("rebalance", *self.partitions)
        writer = df.write.mode("overwrite").partitionBy(*self.partitions)
        return writer.options(
            partitionOverwriteMode=overwrite_mode,
            maxRecordsPerFile=self.max_rows_per_file,
        )
