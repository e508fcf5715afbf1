"""SparkSession configuration and helpers for running Spark actions concurrently."""

from __future__ import annotations

import contextvars
import functools
import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

S = TypeVar("S")
T = TypeVar("T")

# These settings tune partitioning and memory use; they never affect results.
SCALE_SETTINGS = {
    # Optimize skewed joins even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skew detection uses compressed size, and rows that share a key compress very well, so use a
    # lower skew factor than the default.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep sketches for a few thousand groups in memory before falling back to sort aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Rows may contain long strings, so cap the Arrow batches buffered by Python workers and the JVM.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Streaming state retains every request sequence number, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

MAX_CONCURRENT_ACTIONS = 8
# Sorting or grouping this many narrow rows takes about 100 MB of memory.
ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit `master` when running under spark-submit."""
    builder = (
        SparkSession.builder.appName("almoner")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_scale_settings(spark)
    return spark


def apply_scale_settings(spark: SparkSession) -> None:
    """Apply `SCALE_SETTINGS` without overriding values already set on the session."""
    for key, value in SCALE_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that uses all cores and limits each task to about `ROWS_PER_TASK` rows.

    Spark sizes tasks by compressed bytes, which is a poor proxy for the memory narrow rows need.
    """
    return max(spark.sparkContext.defaultParallelism, math.ceil(rows / ROWS_PER_TASK))


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent actions concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return [future.result() for future in futures]


def concurrent_map(
    spark: SparkSession, action: Callable[[S], T], items: Iterable[S]
) -> list[T]:
    """Apply `action` to each item using `run_concurrently`."""
    return run_concurrently(spark, *(functools.partial(action, item) for item in items))
