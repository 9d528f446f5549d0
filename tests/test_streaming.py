"""Tests that streaming results are unaffected by batching, restarts, retries and redelivery."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from shelfscope.plans.dimensions import load_catalog
from shelfscope.schemas import CATALOG_ROWS, FACTS, OBSERVATIONS
from shelfscope.sources.tables import read_table, table_path
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming import queries
from shelfscope.streaming.alerts import PriceDropAlerts, RestockEvents
from shelfscope.streaming.dashboards import BrandStockouts, CurrentPrices, DailyTrend
from shelfscope.streaming.loader import SnapshotLoader
from shelfscope.streaming.monitors import FeedHealth, SourceMismatches
from tests.awkward import generate_edge_case_tables
from tests.support import (
    day,
    listing,
    make_observation,
    product,
    rows,
    make_dimensions,
    write_rows,
)

JOBS = {
    SnapshotLoader: queries.streamed_facts,
    DailyTrend: queries.daily_trend,
    BrandStockouts: queries.brand_stockouts,
    CurrentPrices: queries.current_prices,
    PriceDropAlerts: queries.price_drop_alerts,
    RestockEvents: queries.restock_events,
    FeedHealth: queries.feed_health,
    SourceMismatches: queries.source_mismatches,
}


def write_landing_file(landing_dir: Path, feed, records: list[tuple]) -> Path:
    """Write a feed file with a later modification time than the previously written files."""
    feed_dir = Path(table_path(str(landing_dir), feed))
    file_index = len(list(feed_dir.glob("*")))
    path = feed_dir / f"{file_index}.parquet"
    write_rows(path, feed, records)
    os.utime(path, (path.stat().st_mtime + file_index,) * 2)
    return path


def split_into_thirds(feed, arrival_col: str) -> list[list[tuple]]:
    records = generate_edge_case_tables()[feed.name]
    col_index = feed.columns.index(arrival_col)
    arrivals = sorted({row[col_index] for row in records})
    batch_by_arrival = {
        value: 3 * rank // len(arrivals) for rank, value in enumerate(arrivals)
    }
    return [
        [row for row in records if batch_by_arrival[row[col_index]] == batch]
        for batch in range(3)
    ]


def test_alerts_only_on_in_order_price_drops_of_at_least_ten_percent(
    spark, tables, tmp_path
):
    job = PriceDropAlerts(
        Warehouse(spark, tables(**make_dimensions(product(1)))),
        str(tmp_path / "output"),
    )
    day_prices = [(5, 100), (5, 1), (3, 1), (9, 90), (10, 81.01)]
    observations = [
        make_observation(seq, 1, "k1", *day_price)
        for seq, day_price in enumerate(day_prices)
    ]
    for batch in (observations[:2], observations[2:]):
        write_landing_file(tmp_path, OBSERVATIONS, batch)
        job.catch_up(str(tmp_path))
    assert rows(job.result()) == [("k1", day(9), 90, day(5), 100)]


def test_late_arriving_file_with_old_mtime_is_processed(spark, tables, tmp_path):
    job = CurrentPrices(
        Warehouse(spark, tables(**make_dimensions(product(1)))),
        str(tmp_path / "output"),
    )
    write_landing_file(tmp_path, OBSERVATIONS, [make_observation(1, 1, "k1", 1, 5)])
    job.catch_up(str(tmp_path))
    os.utime(
        write_landing_file(
            tmp_path, OBSERVATIONS, [make_observation(2, 2, "k1", 2, 6)]
        ),
        (10**9, 10**9),
    )
    job.catch_up(str(tmp_path))
    assert rows(job.result().select("price")) == [(6,)]


def test_running_stream_picks_up_newly_loaded_products(spark, tables, tmp_path):
    location = tables(catalog_rows=[listing(1, "late")])
    warehouse = Warehouse(spark, location).clone()
    job = CurrentPrices(warehouse, str(tmp_path / "output"))
    write_landing_file(tmp_path, OBSERVATIONS, [make_observation(1, 1, "late", 2, 5)])
    write_landing_file(
        tmp_path / "next", OBSERVATIONS, [make_observation(2, 2, "late", 1, 6)]
    )

    query = job.start(str(tmp_path), interval="200 milliseconds")
    try:
        query.processAllAvailable()
        load_catalog(warehouse, read_table(spark, location, CATALOG_ROWS))
        (tmp_path / "next").rename(
            Path(table_path(str(tmp_path), OBSERVATIONS)) / "next"
        )
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(job.result()) == [("late", day(1), 6, True, False)]
