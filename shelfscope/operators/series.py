"""Window specs and helpers for per-product time series.

A product has at most one fact per day, so window sizes are bounded by the number of dates.
Consecutive operations reuse a single shuffle by product.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def date_window() -> WindowSpec:
    """Return a window partitioned by product and ordered by date."""
    return Window.partitionBy("product_id").orderBy("date_id")


def day_number_window() -> WindowSpec:
    """Return a `date_window` equivalent that shares its sort with `trailing_days_window`."""
    return Window.partitionBy("product_id").orderBy(F.unix_date("date_id"))


def trailing_days_window(max_days_back: int, min_days_back: int = 0) -> WindowSpec:
    """Return a per-product window from ``max_days_back`` to ``min_days_back`` calendar days back."""
    return day_number_window().rangeBetween(-max_days_back, -min_days_back)


def stretch_window() -> WindowSpec:
    """Return a window over each product's `stretches`, ordered by start date."""
    return Window.partitionBy("product_id").orderBy("start_date")


def stretches(
    facts_df: DataFrame, state_cols: Sequence[str], *aggs: Column
) -> DataFrame:
    """Return one row per run of a product's consecutive facts with equal ``state_cols``.

    This is a gaps-and-islands grouping, in which missing days do not end a run. The output has the
    state columns, ``start_date``, ``end_date``, ``observations`` and any additional ``aggs``.
    """
    state_changed = F.lit(False)
    for name in state_cols:
        state_changed |= ~F.col(name).eqNullSafe(F.lag(name).over(date_window()))
    running_window = date_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        facts_df.withColumn("start_date", F.when(state_changed, F.col("date_id")))
        .withColumn("start_date", F.max("start_date").over(running_window))
        .groupBy("product_id", "start_date", *state_cols)
        .agg(
            F.max("date_id").alias("end_date"),
            F.count("*").alias("observations"),
            *aggs,
        )
    )


def first_last_price_aggs() -> list[Column]:
    """Return aggregates for a group's earliest (``first_price``) and latest (``last_price``) price."""
    return [
        F.min_by("price", "date_id").alias("first_price"),
        F.max_by("price", "date_id").alias("last_price"),
    ]


def latest_date(facts_df: DataFrame) -> Column:
    """Return the latest date in ``facts_df`` as a scalar subquery."""
    return facts_df.agg(F.max("date_id")).scalar()


def collect_distinct_dates(df: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct dates for scan pruning. The list has at most one entry per day."""
    return sorted(row.date_id for row in df.select("date_id").distinct().collect())


def build_date_filter(dates: Sequence[dt.date]) -> Column:
    """Build a ``date_id`` predicate that Spark can push down to a Parquet scan."""
    literals = ", ".join(f"DATE '{date.isoformat()}'" for date in dates)
    return F.expr(f"date_id IN ({literals})") if dates else F.lit(False)


def between(start_date: dt.date, end_date: dt.date) -> Column:
    """Like `build_date_filter`, for the inclusive range ``start_date`` to ``end_date``."""
    return F.expr(
        f"date_id BETWEEN DATE '{start_date.isoformat()}' AND DATE '{end_date.isoformat()}'"
    )
