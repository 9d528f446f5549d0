"""Set up the warehouse and load its dimension tables.

Loads are idempotent: they insert only missing rows and write parent tables before child tables.
A rerun completes an interrupted load and is otherwise a no-op.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.execution import run_concurrently
from shelfscope.functions.dates import calendar_attributes
from shelfscope.operators import dimensions
from shelfscope.reports.overview import row_counts
from shelfscope.schemas import BRANDS, CATEGORIES, DATES, PRODUCTS, Table
from shelfscope.scratch import observe_counts, stage, staged
from shelfscope.sources import catalog_files
from shelfscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maximum number of rejected files or runs to log individually. The job result lists all of them.
MAX_LOGGED_FAILURES = 20


@dataclass(frozen=True)
class CatalogLoadResult:
    """Row counts of the three catalog dimensions, and the max product key before the load."""

    row_counts: dict[str, int]
    products_above: int


@dataclass(frozen=True)
class SetupResult:
    """Row counts of the three catalog dimensions, and the rejected files."""

    row_counts: dict[str, int]
    refused_files: DataFrame


def set_up_warehouse(
    spark: SparkSession, catalog_path: str, location: str
) -> SetupResult:
    """Create the warehouse at ``location`` if needed and load the catalog CSV files into it.

    Any invalid line rejects its entire file. A missing catalog raises `FileNotFoundError`.
    """
    lines_df = catalog_files.read_catalog_lines(spark, catalog_path)
    with staged(
        catalog_files.validate_lines(lines_df).drop("line"), "records"
    ) as validated_df:
        rejected_df, metrics = observe_counts(catalog_files.refused_files(validated_df))
        rejected_df = stage(rejected_df, "refused-files")
        if metrics.get["rows"]:
            log.warning("refused %d files", metrics.get["rows"])
            for rejected_file in rejected_df.orderBy("file_name").take(
                MAX_LOGGED_FAILURES
            ):
                log.warning(
                    "refused %s: %d faulty lines, the first with %s", *rejected_file
                )
        warehouse = Warehouse(spark, location)
        warehouse.create()
        load_result = load_catalog(
            warehouse, catalog_files.filter_accepted_rows(validated_df, rejected_df)
        )
    return SetupResult(load_result.row_counts, rejected_df)


def load_catalog(warehouse: Warehouse, catalog_df: DataFrame) -> CatalogLoadResult:
    """Insert new brands, category pairs and products from typed catalog rows."""
    run_concurrently(
        warehouse.spark,
        lambda: load_brands(warehouse, catalog_df),
        lambda: load_categories(warehouse, catalog_df),
    )
    previous_max_key = load_products(warehouse, catalog_df)
    dimension_counts = dict(row_counts(warehouse.star()).collect())
    log.info("dimension rows: %s", dimension_counts)
    return CatalogLoadResult(dimension_counts, previous_max_key)


def load_brands(warehouse: Warehouse, catalog_df: DataFrame) -> int:
    """Insert new brands and return the previous max surrogate key."""
    return _append_dimension_rows(
        warehouse, BRANDS, dimensions.unseen_brands(catalog_df, warehouse.read(BRANDS))
    )


def load_categories(warehouse: Warehouse, catalog_df: DataFrame) -> int:
    """Insert new category pairs and return the previous max surrogate key."""
    new_categories_df = dimensions.unseen_categories(
        catalog_df, warehouse.read(CATEGORIES)
    )
    return _append_dimension_rows(warehouse, CATEGORIES, new_categories_df)


def load_products(warehouse: Warehouse, catalog_df: DataFrame) -> int:
    """Insert new SKUs as active products and return the previous max surrogate key.

    Their brands and category pairs must already be loaded.
    """
    new_products_df = dimensions.unseen_products(catalog_df, warehouse.read(PRODUCTS))
    keyed_df = dimensions.with_dimension_keys(
        new_products_df, warehouse.read(BRANDS), warehouse.read(CATEGORIES)
    )
    return _append_dimension_rows(
        warehouse, PRODUCTS, keyed_df.withColumn("is_active", F.lit(True))
    )


def load_dates(warehouse: Warehouse, dates: Iterable[dt.date]) -> list[dt.date]:
    """Insert the dates missing from the date dimension and return them."""
    existing_dates = {
        row.date_id for row in warehouse.read(DATES).select(DATES.key).collect()
    }
    missing_dates = sorted(set(dates) - existing_dates)
    if missing_dates:
        dates_df = warehouse.spark.createDataFrame(
            pa.table({"date_id": missing_dates})
        ).coalesce(1)
        warehouse.append(
            DATES, dates_df.withColumns(calendar_attributes(F.col("date_id")))
        )
    return missing_dates


def _append_dimension_rows(warehouse: Warehouse, table: Table, df: DataFrame) -> int:
    df, metrics = observe_counts(df)
    with ExitStack() as stack:
        staged_df, previous_max_key = run_concurrently(
            warehouse.spark,
            lambda: stack.enter_context(staged(df, table.name)),
            lambda: warehouse.highest_key(table),
        )
        if metrics.get["rows"]:
            warehouse.append(
                table,
                dimensions.with_surrogate_keys(staged_df, table, previous_max_key),
            )
    return previous_max_key
