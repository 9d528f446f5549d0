"""Scratch directories and intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.storage import StoragePath

_staged_folders: ContextVar[list[str] | None] = ContextVar(
    "staged_folders", default=None
)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """The path of a new, unused folder under ``spark.checkpoint.dir``."""
    return f"{_get_checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new scratch directory path and delete the directory on exit."""
    folder = new_scratch_path(spark, label)
    try:
        yield folder
    finally:
        StoragePath(spark, folder).delete()


def stage(rows: DataFrame, label: str, **options: str) -> DataFrame:
    """Materialize ``rows`` on shared storage and read them back, keeping the files for later use.

    This truncates the lineage, survives executor loss and gives Spark accurate size statistics.
    ``options`` are passed to the Parquet writer.
    """
    return _written(rows, new_scratch_path(rows.sparkSession, label), **options)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data staged in the block on exit. Its DataFrames must not be used afterwards."""
    folders: list[str] = []
    token = _staged_folders.set(folders)
    try:
        yield
    finally:
        _staged_folders.reset(token)
        for folder in folders:
            StoragePath(spark, folder).delete()


@contextmanager
def staged(rows: DataFrame, label: str, **options: str) -> Iterator[DataFrame]:
    """Stage ``rows`` for reuse across actions in the block, and delete the files on exit."""
    with temporary_folder(rows.sparkSession, label) as folder:
        yield _written(rows, folder, **options)


def observe_counts(rows: DataFrame, *metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach an observation that collects a ``rows`` count and ``metrics`` during the write."""
    observation = Observation()
    return rows.observe(observation, F.count("*").alias("rows"), *metrics), observation


class IterationCheckpointer:
    """Checkpoints an iterative computation to shared storage, keeping only the latest state."""

    def __init__(self, label: str):
        self._label = label
        self._latest: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state and delete the previous checkpoint."""
        folder = new_scratch_path(rows.sparkSession, self._label)
        checkpoint_df = _written(rows, folder)
        if self._latest:
            StoragePath(rows.sparkSession, self._latest).delete()
        self._latest = folder
        return checkpoint_df


def _written(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    if (folders := _staged_folders.get()) is not None:
        folders.append(folder)
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfscope-"))
    return sc.getCheckpointDir()
