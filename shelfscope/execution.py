"""Helpers for partition sizing and concurrent job submission. None of them affect results."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Spark's file splits are at least 4 MB; expensive per-row work justifies much smaller tasks.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
# Narrow rows take over ten times their on-disk size during a sort.
STORED_BYTES_PER_SORT = 8 * 2**20
_MAX_SORT_PARTITIONS = 2**14


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. For a scan, it is the on-disk size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_for_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition an input that would leave most cores idle during expensive per-row work."""
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        rows.repartition(num_partitions, key)
        if num_partitions > 2 * (1 + size_bytes // _MIN_SPLIT_BYTES)
        else rows
    )


def repartition_for_window(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a large input before a window over ``key``, so each task sorts a fixed amount.

    If the estimate exceeds `_MAX_SORT_PARTITIONS` partitions, as for a source of unknown size,
    partitioning is left to the session's settings.
    """
    num_partitions = -(-estimate_size_bytes(rows) // STORED_BYTES_PER_SORT)
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_partitions, key)
        if num_cores < num_partitions <= _MAX_SORT_PARTITIONS
        else rows
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, so that a small one does not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        thread_targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in thread_targets]
    return [future.result() for future in futures]
