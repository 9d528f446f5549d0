"""Query functions that run each streaming job against a warehouse and its archived feeds.

Each function replays the feeds under ``location`` through the job in a scratch directory, including
a stop and restart, and returns the job's result table. The ``sql`` directory contains equivalent
DuckDB queries for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.schemas import FACTS
from shelfscope.scratch import new_scratch_path, temporary_folder
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.alerts import PriceDropAlerts, RestockEvents
from shelfscope.streaming.dashboards import BrandStockouts, CurrentPrices, DailyTrend
from shelfscope.streaming.job import StreamJob
from shelfscope.streaming.loader import SnapshotLoader
from shelfscope.streaming.monitors import FeedHealth, SourceMismatches
from shelfscope.streaming.replay import replay


def streamed_facts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the feed into a clone of the warehouse and return the inserted facts."""
    warehouse = Warehouse(spark, location).clone()
    previous_max_key = warehouse.highest_key(FACTS)
    _run_replay(SnapshotLoader(warehouse, _new_output_path(spark)), location)
    return warehouse.facts_above(previous_max_key).drop(FACTS.key, "run_id")


def daily_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the feed's daily reading count, average price and on-sale percentage."""
    return _run_replay(
        DailyTrend(Warehouse(spark, location), _new_output_path(spark)), location
    )


def brand_stockouts(spark: SparkSession, location: str) -> DataFrame:
    """Return the stockout rate per brand over a sliding seven-day window."""
    return _run_replay(
        BrandStockouts(Warehouse(spark, location), _new_output_path(spark)), location
    )


def current_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest price and stock status for each SKU in the feed."""
    return _run_replay(
        CurrentPrices(Warehouse(spark, location), _new_output_path(spark)), location
    )


def price_drop_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Return an alert for each fresh price at least 10% below the SKU's previous price."""
    return _run_replay(
        PriceDropAlerts(Warehouse(spark, location), _new_output_path(spark)), location
    )


def restock_events(spark: SparkSession, location: str) -> DataFrame:
    """Return each stockout that has ended, with its duration."""
    return _run_replay(
        RestockEvents(Warehouse(spark, location), _new_output_path(spark)), location
    )


def feed_health(spark: SparkSession, location: str) -> DataFrame:
    """Count the retailer's timeouts, HTTP errors, malformed bodies and missing prices per hour."""
    return _run_replay(FeedHealth(spark, _new_output_path(spark)), location)


def source_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Return the SKUs and dates for which providers reported different prices within six hours."""
    return _run_replay(SourceMismatches(spark, _new_output_path(spark)), location)


def _new_output_path(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")


def _run_replay(job: StreamJob, archive_path: str) -> DataFrame:
    with temporary_folder(job.spark, "landing") as landing_path:
        replay(job, archive_path, landing_path)
    return job.result()
