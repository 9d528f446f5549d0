"""Helpers for Parquet tables stored as ``<name>.parquet`` under a common directory."""

from __future__ import annotations

import secrets

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfscope.schemas import Table
from shelfscope.storage import StoragePath


def table_path(location: str, table: Table) -> str:
    """Return the path of ``table`` under ``location``; it may be a file or a directory."""
    return f"{str(location).rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(location, table))


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def build_empty_parquet(table: Table) -> bytes:
    """Return the bytes of a Parquet file with the table's schema and no rows."""
    buffer = pa.BufferOutputStream()
    pq.ParquetWriter(
        buffer, to_arrow_schema(table.schema), store_decimal_as_integer=True
    ).close()
    return buffer.getvalue().to_pybytes()


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not StoragePath(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer with its own application attempt ID.

    Without a distinct ID, the commit would also publish any pending files that a killed job left
    in the output directory, duplicating their rows.
    """
    attempt_id = 1 + secrets.randbelow(2**30)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )


def append_missing_rows(df: DataFrame, path: str, keys: list[str]) -> DataFrame:
    """Append rows whose ``keys`` are not in the Parquet table at ``path``, and return the table."""
    spark = df.sparkSession
    new_rows_df = df.join(read_or_empty(spark, path, df.schema), keys, "left_anti")
    create_append_writer(new_rows_df.select(*df.columns)).parquet(path)
    return read_or_empty(spark, path, df.schema)
