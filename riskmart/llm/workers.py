"""Set up the cluster's Python workers for the operators that run on them."""

from __future__ import annotations

from pyspark.sql import SparkSession

from riskmart.shipping import ship_library

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library's source to all current and future executors, and limit the Arrow batch size.

    The limit is a session config, set only if not already configured. With Spark's default, the copies made while
    transferring one batch of documents to Python use hundreds of megabytes of off-heap memory.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, "2m")
    ship_library(spark)
