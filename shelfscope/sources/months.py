"""Helpers for partitioning daily data by month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.storage import StoragePath

MONTH_COLUMN = "obs_month"


def with_month(df: DataFrame) -> DataFrame:
    """Add the month partition column as a ``yyyyMM`` integer."""
    return df.withColumn(MONTH_COLUMN, F.year("date_id") * 100 + F.month("date_id"))


def get_month_partitions(dates: Sequence[dt.date]) -> list[int]:
    """Return the sorted, distinct month partitions for the given dates."""
    return sorted({to_month_partition(date) for date in dates})


def to_month_partition(date: dt.date) -> int:
    return date.year * 100 + date.month


def list_month_partitions(spark: SparkSession, path: str) -> list[int]:
    """List the month partitions under ``path`` in ascending order."""
    dir_names = StoragePath(spark, f"{path}/{MONTH_COLUMN}=*").matching_names()
    return sorted(int(name.partition("=")[2]) for name in dir_names)
