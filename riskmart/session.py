"""Spark session setup, the shared checkpoint directory, and helpers for running independent jobs in parallel."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that must be applied at session startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Training tree models shuffles JVM objects and allocates a full block for each of its many small broadcasts.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    "spark.kryoserializer.buffer.max": "1g",
    "spark.broadcast.blockSize": "1m",
    # Capturing a call site for every column expression makes query planning several times slower on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings that can be changed at runtime. They affect performance only, never results.
PLANNING_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition is within this size, to avoid sorting the large side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile larger methods, and whole-stage codegen over 85 columns easily exceeds this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    app_name: str = "riskmart", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's settings. Master, memory and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return apply_planning_defaults(builder.getOrCreate())


def apply_planning_defaults(spark: SparkSession) -> SparkSession:
    """Apply any planning settings that are not already set and return the session."""
    for key, value in PLANNING_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder. A cluster never does, since a
    folder on one machine is lost with that machine.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="riskmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/riskmart-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def parallel_map(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Apply ``func``, which submits Spark jobs, to items concurrently and return the results in input order.

    Raises the first failure and cancels any items that have not started by then.
    """
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps with :func:`parallel_map` and return their results in order."""
    return parallel_map(spark, lambda step: step(), steps)


def run_once(step: Callable[[], Result]) -> Callable[[], Result]:
    """Return a thread-safe, memoized ``step``: the first call runs it and concurrent callers wait for its result."""
    lock, cached_step = Lock(), cache(step)

    def wrapper() -> Result:
        with lock:
            return cached_step()

    return wrapper
