"""Checks for gaps and price outliers in the stored history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents
from shelfscope.operators.readings import SKU_DAY_KEY
from shelfscope.operators.series import latest_date
from shelfscope.operators.star import StarSchema


def compute_snapshot_coverage(star: StarSchema) -> DataFrame:
    """Count the expected, observed and missing products for every calendar day of the history.

    A product is expected from its first fact to its last. A running sum of daily +1/-1 deltas
    avoids cross joining products with days; the only unpartitioned window has one row per day.
    """

    def build_delta(date: Column, delta: int) -> Column:
        return F.struct(date.alias("date_id"), F.lit(delta).alias("change"))

    start_delta = build_delta(F.min("date_id"), 1)
    end_delta = build_delta(F.date_add(F.max("date_id"), 1), -1)
    deltas_df = star.facts.groupBy("product_id").agg(
        F.array(start_delta, end_delta).alias("changes")
    )
    observed_df = star.facts.select("date_id", F.lit(1).alias("observed"))
    date_window = Window.orderBy("date_id")
    dates_until_next = F.sequence(
        "date_id", F.date_sub(F.lead("date_id").over(date_window), 1)
    )
    return (
        observed_df.unionByName(
            deltas_df.select(F.inline("changes")), allowMissingColumns=True
        )
        .groupBy("date_id")
        .agg(F.count("observed").alias("observed"), F.sum("change").alias("change"))
        .withColumns(
            {"expected": F.sum("change").over(date_window), "days": dates_until_next}
        )
        .select(
            F.posexplode("days").alias("days_later", "date_id"), "expected", "observed"
        )
        .withColumn(
            "observed", F.when(F.col("days_later") == 0, F.col("observed")).otherwise(0)
        )
        .withColumn("missing", F.col("expected") - F.col("observed"))
        .join(
            star.dates.select("date_id", F.lit(True).alias("has_date_row")),
            "date_id",
            "left",
        )
        .fillna({"has_date_row": False})
        .drop("days_later")
    )


def find_history_gaps(star: StarSchema, observations: DataFrame) -> DataFrame:
    """Return each date gap between two facts and how many of its days the feed can backfill.

    Stored and feed dates are unioned into one timeline per product to avoid a range join.
    """
    feed_df = (
        observations.filter(F.col("price").isNotNull())
        .filter(F.col("date_id") < latest_date(star.facts))
        .select(*SKU_DAY_KEY)
        .distinct()
        .join(star.products, "sku")
        .select("product_id", "date_id", F.lit(False).alias("stored"))
    )
    stored_df = star.facts.select("product_id", "date_id", F.lit(True).alias("stored"))
    product_window = Window.partitionBy("product_id").orderBy(
        "date_id", F.desc("stored")
    )
    running_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    gaps_df = (
        stored_df.union(feed_df)
        .withColumn(
            "last_stored",
            F.max(F.when(F.col("stored"), F.col("date_id"))).over(running_window),
        )
        .withColumn(
            "fillable",
            F.count_if(F.col("date_id") > F.col("last_stored")).over(running_window),
        )
        .filter("stored")
        .select(
            "product_id",
            F.date_add(F.lag("date_id").over(product_window), 1).alias("gap_start"),
            F.date_sub("date_id", 1).alias("gap_end"),
            (F.col("fillable") - F.lag("fillable").over(product_window)).alias(
                "fillable_days"
            ),
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") > 0)
    )
    return star.with_product(gaps_df).select(
        "sku", "gap_start", "gap_end", "gap_days", "fillable_days"
    )


def price_outliers(star: StarSchema, factor: int = 2) -> DataFrame:
    """Return the facts priced more than ``factor`` times above or below their product's median."""
    median_cents = F.median(cents()).over(Window.partitionBy("product_id"))
    outliers_df = star.facts.withColumn("median", median_cents).filter(
        (F.col("median") > 0) & deviates_by_factor(factor, cents(), F.col("median"))
    )
    return star.with_product(outliers_df).select(
        "sku",
        "date_id",
        "price",
        "on_sale",
        (F.col("median") / 100).alias("median_price"),
    )


def deviates_by_factor(factor: int, price: Column, baseline: Column) -> Column:
    """Return whether ``price`` is more than ``factor`` times higher or lower than ``baseline``."""
    return (price * factor < baseline) | (price > baseline * factor)
