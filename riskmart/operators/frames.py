"""Shared helpers for creating, materializing, broadcasting and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskmart.session import materialize

# Summary tables up to this many rows are kept on the driver and broadcast to the executors.
SMALL_ROWS = 50_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of config or summary rows through Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def materialize_in_memory(df: DataFrame) -> DataFrame:
    """Materialize an aggregate in driver memory. Its row count must be bounded by the schema, e.g. a few per column."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def materialize_by_size(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of unknown size: in driver memory if it is small, otherwise in shared storage."""
    if df.isLocal():
        return df
    stored_df = materialize(df)
    head = stored_df.limit(SMALL_ROWS + 1).toArrow()
    return (
        df.sparkSession.createDataFrame(head, df.schema)
        if head.num_rows <= SMALL_ROWS
        else stored_df
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize an aggregate and add a broadcast hint if it is small; a larger one is left to a shuffle join."""
    materialized_df = materialize_by_size(df)
    return (
        F.broadcast(materialized_df) if materialized_df.isLocal() else materialized_df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_source(dfs: Mapping[str, DataFrame], name: str = "dataset") -> DataFrame:
    """Union DataFrames like :func:`union_by_name`, prepending a column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(source).alias(name), "*") for source, df in dfs.items()
    )
