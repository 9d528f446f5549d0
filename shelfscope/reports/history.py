"""Reshape the daily price history into validity intervals or a forward-filled series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.series import date_window, stretch_window, stretches
from shelfscope.operators.star import StarSchema

_STATE_COLUMNS = ("price", "in_stock", "on_sale")


def build_validity_intervals(star: StarSchema) -> DataFrame:
    """Collapse each product's consecutive unchanged states into SCD Type 2 intervals.

    ``valid_to`` is exclusive, and null for the current interval.
    """
    return stretches(star.facts, _STATE_COLUMNS).select(
        "product_id",
        F.col("start_date").alias("valid_from"),
        F.lead("start_date").over(stretch_window()).alias("valid_to"),
        *_STATE_COLUMNS,
        "observations",
    )


def forward_fill_days(star: StarSchema) -> DataFrame:
    """Forward-fill each product to one row per day from its first to its last observation."""
    days_until_next = F.datediff(F.lead("date_id").over(date_window()), "date_id")
    return (
        star.facts.withColumn("days_missed", F.greatest(days_until_next - 1, F.lit(0)))
        .withColumn("days_carried", F.explode(F.sequence(F.lit(0), "days_missed")))
        .withColumn("date_id", F.date_add("date_id", "days_carried"))
        .select("product_id", "date_id", *_STATE_COLUMNS, "days_carried")
    )
