"""Queries over each data source, taking a SparkSession and the source directory.

The ``sql`` directory contains equivalent DuckDB queries that the tests compare against.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.schemas import CATALOG_LINES, FACTS
from shelfscope.sources import catalog_files
from shelfscope.sources.responses import GENERIC, RETAILER, read_provider_readings
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse

_READING_COLUMNS = ("seq", "sku", "date_id", "price", "in_stock", "on_sale")


def stored_facts(spark: SparkSession, location: str) -> DataFrame:
    """Read the fact table with its declared schema."""
    return Warehouse(spark, location).read(FACTS)


def catalog_records(spark: SparkSession, location: str) -> DataFrame:
    """Return typed rows from the raw catalog files that have no invalid lines."""
    validated_df = catalog_files.validate_lines(
        read_table(spark, location, CATALOG_LINES)
    )
    return catalog_files.filter_accepted_rows(
        validated_df, catalog_files.refused_files(validated_df)
    )


def catalog_faults(spark: SparkSession, location: str) -> DataFrame:
    """Return every raw catalog line that fails validation, with the reason."""
    lines_df = read_table(spark, location, CATALOG_LINES)
    return catalog_files.filter_invalid_lines(catalog_files.validate_lines(lines_df))


def retailer_payloads(spark: SparkSession, location: str) -> DataFrame:
    """Return the first product of each valid retailer response, preserving nulls."""
    offers_df = RETAILER.read(spark, location).withColumn(
        "offer", RETAILER.offer(F.col("payload"))
    )
    return (
        offers_df.dropna(subset="offer")
        .select("seq", "sku", "date_id", "offer.*")
        .distinct()
    )


def generic_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return the generic provider's responses, normalized to the loader's schema."""
    return (
        GENERIC.readings(GENERIC.read(spark, location))
        .select(*_READING_COLUMNS)
        .distinct()
    )


def provider_readings(spark: SparkSession, location: str) -> DataFrame:
    """Return both price providers' responses, normalized to the loader's schema."""
    return (
        read_provider_readings(spark, location)
        .select("source", *_READING_COLUMNS)
        .distinct()
    )
