"""Tests that loads, reports and streams access only the months, days and SKUs they need."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from shelfscope.audits.feeds import validate_batches
from shelfscope.plans.tracking_pack import publish_tracking_pack
from shelfscope.reports import overview
from shelfscope.schemas import FACTS, OBSERVATIONS
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse, read_star
from shelfscope.streaming.alerts import PriceDropAlerts
from shelfscope.streaming.dashboards import CurrentPrices, DailyTrend
from shelfscope.streaming.loader import SnapshotLoader
from tests.support import (
    make_timestamp,
    configured,
    day,
    make_fact,
    create_monthly_warehouse,
    make_observation,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)
from tests.test_streaming import write_landing_file

DIMENSION_ROWS = make_dimensions(*map(product, range(1, 41)))


def corrupt_partitions(base_dir: str | Path, *months: int) -> None:
    for month in months:
        files = list(Path(base_dir).glob(f"*/obs_month={month}/**/*.parquet"))
        assert files
        for file in files:
            file.write_text("made unreadable for the test")


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written across its plan."""

    def sum_shuffle_records(node) -> int:
        name, metrics = node.nodeName(), node.metrics()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_shuffle_records(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        written = (
            metrics.apply("shuffleRecordsWritten").value() if name == "Exchange" else 0
        )
        child_seqs = (node.children(), node.subqueries())
        return written + sum(
            sum_shuffle_records(seq.apply(i))
            for seq in child_seqs
            for i in range(seq.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def warehouse(spark, tables) -> Warehouse:
    """Create a warehouse with March to May facts and a pending ingest run for a later May date."""
    observations = [make_observation(key, 1, f"k{key}", 71, 7) for key in range(1, 41)]
    landing_dir = tables(
        **DIMENSION_ROWS,
        ingest_runs=[(1, day(71), "feed", make_timestamp(71))],
        observations=observations,
    )
    return create_monthly_warehouse(
        spark, landing_dir, [make_fact(1, n, n) for n in (1, 40, 70)]
    )


def test_recent_date_queries_prune_older_partitions(spark, warehouse, tmp_path):
    corrupt_partitions(warehouse.location, 202403, 202404)
    star = warehouse.star()
    observations_df = read_table(spark, Path(warehouse.location).parent, OBSERVATIONS)
    assert rows(overview.latest_snapshot(star).select("date_id")) == [(day(70),)]
    assert rows(validate_batches(star, observations_df).select("insertable")) == [(40,)]
    assert (
        publish_tracking_pack(
            star, str(tmp_path), first="2024-05-01"
        ).summary.observations
        == 1
    )


def test_end_dates_skip_months_with_only_orphan_facts(spark, tables):
    history = [
        make_fact(99, 1, 5),
        make_fact(1, 40, 5),
        make_fact(1, 41, 5),
        make_fact(99, 42, 5),
        make_fact(99, 70, 5),
    ]
    star = create_monthly_warehouse(spark, tables(**DIMENSION_ROWS), history).star()
    assert star.end_dates() == [day(40), day(41)] and star.latest_date() == day(70)
    assert star.within(last=day(69)).latest_date() == day(42)
    assert star.within(first=day(42)).end_dates() == []


@pytest.mark.parametrize(
    "report",
    [overview.history_profile],
)
def test_shuffle_size_scales_with_dimensions_not_facts(spark, sample, report):
    star = read_star(spark, sample)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            0
            < count_shuffled_rows(report(star))
            < 8 * star.products.count()
            < star.facts.count() / 8
        )


@pytest.mark.parametrize(
    ("kind", "table"),
    [(CurrentPrices, "current_prices"), (PriceDropAlerts, "last_readings")],
)
def test_single_sku_batch_rewrites_one_bucket(spark, tables, tmp_path, kind, table):
    job = kind(Warehouse(spark, tables(**DIMENSION_ROWS)), str(tmp_path / "output"))
    file_sets = []
    for day_number, keys in enumerate([range(1, 41), [7], [7], [7]], 1):
        batch = [
            make_observation(99 * day_number + key, 1, f"k{key}", day_number, 5)
            for key in keys
        ]
        write_landing_file(tmp_path, OBSERVATIONS, batch)
        job.catch_up(str(tmp_path))
        file_sets.append(set(tmp_path.glob(f"output/{table}/*/*/*.parquet")))
    assert file_sets[0] < file_sets[1] and len(file_sets[1] - file_sets[0]) == 1
    assert len(file_sets[0] - file_sets[3]) == 1 and len(file_sets[3]) == len(
        file_sets[1]
    )


def test_daily_trend_reads_only_state_partitions_for_batch_months(
    spark, tables, tmp_path
):
    job = DailyTrend(
        Warehouse(spark, tables(**DIMENSION_ROWS)), str(tmp_path / "output")
    )
    for day_number in (1, 40):
        write_landing_file(
            tmp_path,
            OBSERVATIONS,
            [make_observation(day_number, 1, "k1", day_number, 5)],
        )
        job.catch_up(str(tmp_path))
        corrupt_partitions(tmp_path / "output", 202403)
    assert sorted_rows(job.result().select("date_id")) == [(day(1),), (day(40),)]


def test_micro_batches_clean_up_scratch_dirs(spark, tables, tmp_path):
    warehouse = Warehouse(spark, tables(**DIMENSION_ROWS)).clone(
        str(tmp_path / "warehouse")
    )
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(scratch_dir.iterdir())
    day_numbers = range(1, 21)
    for day_number in day_numbers:
        write_landing_file(
            tmp_path,
            OBSERVATIONS,
            [make_observation(day_number, day_number, "k1", day_number, 5)],
        )
    SnapshotLoader(warehouse, str(tmp_path / "output")).catch_up(
        str(tmp_path), files_per_batch=1
    )
    assert sorted_rows(warehouse.read(FACTS).select(FACTS.key)) == [
        (key,) for key in day_numbers
    ]
    assert set(scratch_dir.iterdir()) == entries_before
