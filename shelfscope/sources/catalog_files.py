"""Parse catalog CSV files using each file's own header, and validate every record.

Spark's CSV reader applies one column order to all files and does not report why a record is
malformed, so the files are read as lines and split with column expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.execution import repartition_for_parallelism
from shelfscope.functions.dates import try_iso_date
from shelfscope.functions.parsing import csv_fields, try_parse_money
from shelfscope.operators.joins import lookup_join, materialize_lookup
from shelfscope.operators.ranking import get_first_per_key
from shelfscope.schemas import CATALOG, CATALOG_LINES, CATALOG_ROWS
from shelfscope.sources.csv_records import read_records
from shelfscope.storage import StoragePath


def read_catalog_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read ``seq``, ``file_name`` and ``line`` from CSV files or a ``.parquet`` table of lines.

    Files are ordered by path, and each ``line`` is a complete CSV record.
    """
    if not StoragePath(spark, location).matching_names():
        raise FileNotFoundError(f"no catalog at {location}")
    if location.rstrip("/").endswith(".parquet"):
        return spark.read.schema(CATALOG_LINES.schema).parquet(location)
    return read_records(spark, location)


def validate_lines(lines_df: DataFrame) -> DataFrame:
    """Add the typed catalog columns to each record, and a ``reason`` if it fails validation.

    Empty lines and valid headers are dropped. If a header is missing a column, only that header is
    returned for its file. For duplicate column names, the last occurrence is used.
    """
    lines_df = lines_df.filter(F.col("line") != "")
    header_names = F.col("names")
    headers_df = (
        get_first_per_key(lines_df, ["file_name"])
        .select(
            "file_name",
            F.col("seq").alias("header_seq"),
            csv_fields("line").alias("names"),
        )
        .withColumn(
            "complete",
            F.size(F.array_except(F.lit(CATALOG.columns), header_names)) == 0,
        )
    )
    column_indexes = (
        F.size(header_names) - F.array_position(F.reverse(header_names), c)
        for c in CATALOG.columns
    )
    headers_df = headers_df.withColumn(
        "places", F.array(*column_indexes).cast("array<int>")
    )
    raw_fields = {
        name: F.get("fields", F.col("places")[i])
        for i, name in enumerate(CATALOG.columns)
    }
    price = try_parse_money(raw_fields["list_price"])
    first_seen = try_iso_date(raw_fields["first_seen"])
    reason = (
        F.when(~F.col("complete"), "missing_column")
        .when(F.size("fields") != F.size(header_names), "field_count")
        .when((raw_fields["list_price"] != "") & price.isNull(), "bad_price")
        .when(first_seen.isNull(), "bad_date")
    )
    # The explode blocks predicate pushdown, which would split the line again for each filter.
    return (
        lookup_join(
            repartition_for_parallelism(lines_df, "seq"),
            materialize_lookup(headers_df),
            "file_name",
        )
        .filter(F.col("complete") != (F.col("seq") == F.col("header_seq")))
        .withColumn("fields", F.explode(F.array(csv_fields("line"))))
        .withColumns(
            {
                **raw_fields,
                "list_price": price,
                "first_seen": first_seen,
                "reason": reason,
            }
        )
        .select(*CATALOG_LINES.columns, "reason", *CATALOG.columns)
    )


def filter_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return the lines that `validate_lines` marked as invalid."""
    return validated_df.filter(F.col("reason").isNotNull()).select(
        *CATALOG_LINES.columns, "reason"
    )


def refused_files(validated_df: DataFrame) -> DataFrame:
    """Return each invalid file with its error count (``faults``) and first error ``reason``."""
    return (
        validated_df.filter(F.col("reason").isNotNull())
        .groupBy("file_name")
        .agg(F.count("*").alias("faults"), F.min_by("reason", "seq").alias("reason"))
    )


def filter_accepted_rows(
    validated_df: DataFrame, rejected_files_df: DataFrame
) -> DataFrame:
    """Return the catalog rows of all files not listed in ``rejected_files_df``."""
    accepted_df = lookup_join(
        validated_df,
        materialize_lookup(rejected_files_df.select("file_name")),
        "file_name",
        "left_anti",
    )
    return accepted_df.select(*CATALOG_ROWS.columns)
