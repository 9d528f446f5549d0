"""Build the catalog CSV from search responses in the landing zone."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import parse_date
from shelfscope.operators import search
from shelfscope.schemas import CATALOG
from shelfscope.scratch import staged
from shelfscope.sources.csv_files import write_csv
from shelfscope.sources.responses import SEARCH, read_search_pages

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CatalogBuildResult:
    """Counts of products written and of failed responses by reason."""

    products: int
    failed_responses: dict[str, int]


def build_catalog(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    per_term: int = search.HITS_PER_TERM,
    run_date: dt.date | str | None = None,
) -> CatalogBuildResult:
    """Write each search term's highest-priced hits to ``output_dir/catalog``, deduplicated by SKU.

    ``first_seen`` is set to ``run_date``, which defaults to today. Hits without a price are
    dropped. Failed responses are counted and skipped.
    """
    first_seen = parse_date(run_date or dt.date.today())
    with SEARCH.kept(read_search_pages(spark, landing_dir)) as (
        pages_df,
        failure_counts,
    ):
        hits_df = search.filter_priced_hits(
            search.dearest_hits(search.extract_search_hits(pages_df), per_term)
        )
        listings_df = search.with_catalog_columns(search.get_first_hit_per_sku(hits_df))
        catalog_df = listings_df.withColumn("first_seen", F.lit(first_seen))
        return CatalogBuildResult(write_catalog(catalog_df, output_dir), failure_counts)


def write_catalog(catalog_df: DataFrame, output_dir: str) -> int:
    """Overwrite ``output_dir/catalog`` unless the input is empty, and return the row count."""
    with staged(catalog_df.select(*CATALOG.columns), "catalog") as staged_df:
        row_count = staged_df.count()
        if row_count:
            write_csv(staged_df, output_dir, CATALOG.name)
    log.info("wrote %d products to the catalog", row_count)
    return row_count
