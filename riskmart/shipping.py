"""Distribute the library's code to a cluster's Python workers."""

from __future__ import annotations

import gc
import io
import zipfile
from functools import cache
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from riskmart.session import new_scratch_path
from riskmart.sources.storage import Storage

_PACKAGE_DIR = Path(__file__).resolve().parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Zip the library's source files and ship them to all current and future executors, once per SparkContext."""
    with _lock:
        if spark.sparkContext in _shipped_contexts:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(
            Storage(spark).write_bytes(
                f"{new_scratch_path(spark)}.zip", buffer.getvalue()
            )
        )
        _shipped_contexts.add(spark.sparkContext)


@cache
def settle_worker() -> None:
    """Exclude this worker process's imported modules from garbage collection. Call from within a task.

    PySpark runs the garbage collector after every task, and scanning all imports takes longer than a short task itself.
    """
    gc.collect()
    gc.freeze()
