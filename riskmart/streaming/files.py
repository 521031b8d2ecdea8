"""Streaming file sources and checkpointed stream writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from riskmart.sources.extracts import SOURCE_SCHEMAS
from riskmart.sources.mart import Mart
from riskmart.sources.storage import Storage


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source Parquet table as a stream with its declared schema, processing each new file once."""
    path = f"{folder}/{name}.parquet"
    if Storage(spark).is_file(path):
        # The file source requires a directory or a glob, not a single file path.
        path = f"{folder}/{{{name}.parquet}}"
    # By default, Spark ignores files more than a week older than the newest file.
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name]).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def build_checkpointed_writer(
    df: DataFrame, mart: Mart, name: str, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that stores its checkpoint in the mart.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If it is ``None``, the query processes
    all available data and then stops, which suits scheduled runs.
    """
    writer = df.writeStream.option(
        "checkpointLocation", f"{mart.root}/stream_progress/{name}"
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
