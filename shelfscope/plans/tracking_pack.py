"""Publish the business reports, findings summary and dashboard files for a tracking window."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from shelfscope.execution import run_concurrently
from shelfscope.functions.dates import parse_date
from shelfscope.operators.star import StarSchema
from shelfscope.plans.exports import DashboardSummary, export_star
from shelfscope.reports import (
    availability,
    findings,
    movers,
    overview,
    promotions,
    trends,
)
from shelfscope.sources.csv_files import read_numbered_csv, write_csv

log = logging.getLogger(__name__)

PACK_REPORTS = {
    "q1_latest_snapshot": overview.latest_snapshot,
    "q2_price_movers": movers.price_movers,
    "q3_category_pricing": promotions.category_pricing,
    "q4_brand_stockout": availability.brand_stockouts,
    "q5_daily_trend": trends.daily_trend,
    "findings_summary": findings.findings_summary,
}


@dataclass(frozen=True)
class TrackingPack:
    """The dashboard summary and the `PACK_REPORTS` as written, with a 1-based ``position``."""

    summary: DashboardSummary
    reports: dict[str, DataFrame]


def publish_tracking_pack(
    star: StarSchema,
    output_dir: str,
    first: dt.date | str | None = None,
    last: dt.date | str | None = None,
) -> TrackingPack:
    """Overwrite the `PACK_REPORTS` and dashboard CSVs using the facts in a date range.

    Both bounds are inclusive and optional. An invalid date or a reversed range raises `ValueError`
    before anything is written. A range with no facts produces header-only files.
    """
    filtered_star = star.within(
        *(bound if bound is None else parse_date(bound) for bound in (first, last))
    )
    spark = filtered_star.facts.sparkSession

    def publish_report(name: str) -> DataFrame:
        report_df = PACK_REPORTS[name](filtered_star)
        write_csv(report_df, output_dir, name)
        return read_numbered_csv(spark, output_dir, name, report_df.schema)

    report_tasks = (partial(publish_report, name) for name in PACK_REPORTS)
    summary, *report_dfs = run_concurrently(
        spark, lambda: export_star(filtered_star, output_dir), *report_tasks
    )
    log.info(
        "published the window from %s to %s", first or "the start", last or "the end"
    )
    return TrackingPack(summary, dict(zip(PACK_REPORTS, report_dfs)))
