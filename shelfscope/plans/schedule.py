"""Backfill the daily ingest job and report each day's outcome and exit code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.runs import DAY_BY_DAY, LOADED
from shelfscope.plans.ingest import ingest_runs
from shelfscope.plans.quarantine import read_quarantine
from shelfscope.sources.warehouse import Warehouse


def backfill_daily_ingest(
    warehouse: Warehouse, landing_dir: str, source_mode: str, quarantine_dir: str
) -> DataFrame:
    """Backfill every day from the source mode's first run to its last in a single load.

    Equivalent to calling `ingest_day` for each day. Returns one row per day with counts of ``runs``
    and ``refused_runs``, rows ``inserted`` and ``skipped``, and ``failed_skus`` with a quarantined
    response, plus the ``exit_code`` of the ``ingest`` command: 1 if the day has no runs or any
    rejected run.
    """
    runs_df = ingest_runs(
        warehouse, landing_dir, source_mode, None, quarantine_dir, DAY_BY_DAY
    ).runs
    daily_totals_df = runs_df.groupBy("run_date").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") != LOADED).alias("refused_runs"),
        F.sum("inserted").alias("inserted"),
        F.sum("skipped").alias("skipped"),
    )
    daily_failures_df = (
        read_quarantine(warehouse.spark, quarantine_dir)
        .filter(F.col("source") == source_mode)
        .select("run_id", "request")
        .distinct()
        .join(runs_df.select("run_id", "run_date"), "run_id")
        .groupBy("run_date")
        .agg(F.count_distinct("request").alias("failed_skus"))
    )
    date_range_df = runs_df.agg(
        F.sequence(F.min("run_date"), F.max("run_date")).alias("days")
    )
    is_failed = (F.col("runs") == 0) | (F.col("refused_runs") > 0)
    return (
        date_range_df.select(F.explode("days").alias("run_date"))
        .join(daily_totals_df, "run_date", "left")
        .join(daily_failures_df, "run_date", "left")
        .fillna(0)
        .withColumn("exit_code", is_failed.cast("int"))
    )
