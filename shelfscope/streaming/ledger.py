"""Exact deduplication across micro-batches, with no limit on how late rows can arrive."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.operators.series import build_date_filter
from shelfscope.sources.months import MONTH_COLUMN, get_month_partitions, with_month
from shelfscope.sources.tables import create_append_writer, create_empty_df
from shelfscope.storage import StoragePath


class DeduplicationStore:
    """Stores the first row per key, partitioned by month so a batch lists only the ones needed."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._path = path
        self._keys = list(keys)
        self._schema = StructType.fromDDL(
            f"{schema}, {MONTH_COLUMN} int, batch_id bigint"
        )

    def admit(
        self, batch_id: int, df: DataFrame, dates: Sequence[dt.date]
    ) -> DataFrame:
        """Insert and return the rows of ``df`` whose keys were not seen in an earlier batch.

        ``df`` must have one row per key and contain only the given ``dates``. Retries are
        idempotent: a retried batch inserts only what is still missing and returns the same rows.
        """
        new_rows_df = df.join(self.read_days(dates), self._keys, "left_anti")
        inserts_df = with_month(new_rows_df).withColumn("batch_id", F.lit(batch_id))
        writer = create_append_writer(inserts_df.select(*self._schema.names))
        writer.partitionBy(MONTH_COLUMN, "batch_id").parquet(self._path)
        return (
            self.read_days(dates).filter(F.col("batch_id") == batch_id).drop("batch_id")
        )

    def read_days(self, dates: Sequence[dt.date]) -> DataFrame:
        """Return the stored rows for the given dates, with the ``batch_id`` that inserted each."""
        partition_paths = (
            f"{self._path}/{MONTH_COLUMN}={month}"
            for month in get_month_partitions(dates)
        )
        existing_paths = [
            path for path in partition_paths if StoragePath(self._spark, path).exists()
        ]
        if not existing_paths:
            return create_empty_df(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        return reader.parquet(*existing_paths).filter(build_date_filter(dates))
