"""Read and write CSV that is compatible with standard readers and round-trips text unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.operators.ranking import with_file_positions

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable, so cap each file at a size that one task can handle.
_ROWS_PER_FILE = 250_000


def write_csv(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``folder/name`` with CSV part files, each with a header.

    If ``df`` is sorted, its order is preserved across the files by part number.
    """
    writer = df.write.mode("overwrite").options(
        maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS
    )
    writer.csv(f"{folder}/{name}")


def read_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read `write_csv` output. Empty fields become '' in string columns and null otherwise."""
    return _scan_csv(spark, folder, name, schema).fillna("")


def read_numbered_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Like `read_csv`, but add each row's 1-based ``position`` in write order."""
    df = _scan_csv(spark, folder, name, schema).withColumn(
        "_read", F.monotonically_increasing_id()
    )
    row_index = (
        F.row_number().over(Window.partitionBy("_metadata.file_name").orderBy("_read"))
        - 1
    )
    return with_file_positions(df, row_index).drop("_read").fillna("")


def _scan_csv(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    reader = spark.read.schema(schema).options(
        multiLine=True, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    )
    return reader.csv(f"{folder}/{name}")
