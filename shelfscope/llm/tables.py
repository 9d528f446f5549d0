"""Read corpus tables stored in a directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``pages``, ``benchmark`` or ``labels``, including any extra columns."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")
