"""Run the end-to-end pipeline: setup, load and export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfscope.plans.dimensions import CatalogLoadResult, load_catalog
from shelfscope.plans.exports import DashboardSummary, export_dashboard
from shelfscope.plans.facts import LoadReport
from shelfscope.plans.ingest import ingest_observations
from shelfscope.schemas import CATALOG_ROWS, OBSERVATIONS
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Results of the catalog load, the fact load and the dashboard export."""

    catalog: CatalogLoadResult
    load: LoadReport
    dashboard: DashboardSummary


def refresh_all(
    spark: SparkSession, landing_dir: str, location: str, output_dir: str
) -> RefreshResult:
    """Create or update the warehouse at ``location`` from ``landing_dir``, then export it."""
    catalog_df = read_table(spark, landing_dir, CATALOG_ROWS)
    observations_df = read_table(spark, landing_dir, OBSERVATIONS)
    warehouse = Warehouse(spark, location)
    warehouse.create()
    return RefreshResult(
        load_catalog(warehouse, catalog_df),
        ingest_observations(warehouse, observations_df),
        export_dashboard(spark, location, output_dir),
    )
