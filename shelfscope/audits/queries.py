"""Audit entry points, each taking a session and a directory with a warehouse and landed input.

The ``sql`` directory has DuckDB equivalents of the non-approximate audits as test references.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscope.audits import constraints, feeds, history
from shelfscope.schemas import OBSERVATIONS
from shelfscope.sources.responses import PRICE_PROVIDERS, read_provider_readings
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import read_star


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    """Count the violations of each not-null, unique and foreign-key constraint in the warehouse."""
    return constraints.constraint_violations(read_star(spark, location))


def snapshot_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report daily coverage, showing which days are missing or incomplete and need a backfill."""
    return history.compute_snapshot_coverage(read_star(spark, location))


def history_gaps(spark: SparkSession, location: str) -> DataFrame:
    """List each product's missing days and how many of them the feed can backfill."""
    return history.find_history_gaps(
        read_star(spark, location), _read_observations(spark, location)
    )


def price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Return stored prices below half or above twice their product's median."""
    return history.price_outliers(read_star(spark, location))


def batch_validation(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the load and count each landed run's rows by outcome."""
    return feeds.validate_batches(
        read_star(spark, location), _read_observations(spark, location)
    )


def replay_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return product-days where the feed has a price that conflicts with the retained one."""
    return feeds.find_replay_conflicts(
        read_star(spark, location), _read_observations(spark, location)
    )


def suspect_prices(spark: SparkSession, location: str) -> DataFrame:
    """Return landed prices below half or above twice the last stored price before that day."""
    return feeds.find_price_outliers(
        read_star(spark, location), _read_observations(spark, location)
    )


def source_agreement(spark: SparkSession, location: str) -> DataFrame:
    """Compare the two price providers for each day."""
    return feeds.compare_sources(read_provider_readings(spark, location))


def sku_aliases(spark: SparkSession, location: str) -> DataFrame:
    """Return the feed's unknown SKUs that are formatting variants of a stored SKU."""
    return feeds.find_sku_aliases(
        read_star(spark, location), _read_observations(spark, location)
    )


def refetch_list(spark: SparkSession, location: str) -> DataFrame:
    """Return product-days where every request failed and the history still has no fact."""
    responses = {
        provider: provider.read(spark, location)
        for provider in PRICE_PROVIDERS.values()
    }
    return feeds.build_refetch_list(read_star(spark, location), responses)


def heavy_skus(spark: SparkSession, location: str) -> DataFrame:
    """Return the heavy-hitter SKUs that each make up at least 0.1% of the feed."""
    return feeds.find_heavy_hitter_skus(_read_observations(spark, location))


def _read_observations(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, OBSERVATIONS)
