"""Pre-load checks on landed readings.

A frequently polled SKU can heavily skew a feed. Readings are therefore aggregated by SKU and day
before any join or window, and individual rows are retrieved with a skew-resistant lookup join.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.audits.history import deviates_by_factor
from shelfscope.functions.text import fold_ascii
from shelfscope.operators.joins import lookup_join, materialize_lookup
from shelfscope.operators.readings import PRODUCT_DAY_KEY, SKU_DAY_KEY
from shelfscope.operators.series import collect_distinct_dates, latest_date
from shelfscope.operators.star import StarSchema
from shelfscope.scratch import stage
from shelfscope.sources.responses import GENERIC, RETAILER, USABLE, PriceProvider

_SKETCH_MERGE_PARTITIONS = 256


def validate_batches(star: StarSchema, observations: DataFrame) -> DataFrame:
    """Dry-run the load, counting each run's rows by outcome as if that run were loaded next."""
    is_known = F.col("known")
    stored_df = _read_facts_for_observed_dates(star, observations).select(
        *PRODUCT_DAY_KEY, F.lit(1).alias("stored")
    )
    priced_count = F.col("priced")
    is_new = F.col("stored").isNull()
    is_insertable = is_known & is_new & (priced_count > 0)

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    # Use a hash as the join key for unknown SKUs, as null keys would all be shuffled to one task.
    join_key = F.coalesce("product_id", F.xxhash64("sku"))
    return (
        observations.groupBy("run_id", *SKU_DAY_KEY)
        .agg(F.count("*").alias("n_rows"), F.count("price").alias("priced"))
        .join(star.products.select("sku", "product_id"), "sku", "left")
        .withColumns({"known": F.col("product_id").isNotNull(), "product_id": join_key})
        .join(stored_df, PRODUCT_DAY_KEY, "left")
        .groupBy("run_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            sum_if(~is_known, F.col("n_rows")).alias("unknown_sku"),
            sum_if(is_known, F.col("n_rows") - priced_count).alias("null_price"),
            sum_if(is_known & ~is_new, priced_count).alias("already_stored"),
            sum_if(is_insertable, priced_count - 1).alias("duplicates"),
            F.count_if(is_insertable).alias("insertable"),
        )
        .withColumn("refused", F.col("null_price") > 0)
    )


def find_replay_conflicts(star: StarSchema, observations: DataFrame) -> DataFrame:
    """Return the product-days where first-write-wins discards a conflicting price in the feed."""
    priced_df = observations.filter(F.col("price").isNotNull()).select(
        "seq", *SKU_DAY_KEY, "price"
    )
    stored_df = _read_facts_for_observed_dates(star, observations).select(
        *PRODUCT_DAY_KEY, "price"
    )
    kept_price = F.col("kept_price")
    conflicts_df = (
        _aggregate_price_ranges(priced_df, star.products)
        .join(stored_df, PRODUCT_DAY_KEY, "left")
        .withColumn("kept_price", F.coalesce("price", "first"))
        .filter((F.col("lowest") != kept_price) | (F.col("highest") != kept_price))
        .select(
            *SKU_DAY_KEY, kept_price, F.col("price").isNotNull().alias("was_stored")
        )
    )
    return (
        lookup_join(priced_df, materialize_lookup(conflicts_df), SKU_DAY_KEY)
        .filter(F.col("price") != kept_price)
        .groupBy(*conflicts_df.columns)
        .agg(
            F.count_distinct("seq").alias("conflicts"),
            F.min("price").alias("min_other_price"),
            F.max("price").alias("max_other_price"),
        )
    )


def find_price_outliers(
    star: StarSchema, observations: DataFrame, factor: int = 2
) -> DataFrame:
    """Return readings more than ``factor`` times above or below the product's prior positive price.

    The as-of join sorts facts and feed dates into one timeline per product. All dates after the
    end of the history share the same reference price, so they are clamped to one lookup date.
    """
    as_of_date = F.least("date_id", F.date_add(latest_date(star.facts), 1))
    priced_df = observations.filter(F.col("price").isNotNull()).select(
        "seq",
        "sku",
        as_of_date.alias("date_id"),
        F.col("date_id").alias("own_date"),
        "price",
    )
    reference_df = star.facts.filter(F.col("price") > 0).select(
        *PRODUCT_DAY_KEY,
        F.col("date_id").alias("reference_date"),
        F.col("price").alias("reference_price"),
    )
    # Feed rows sort before the same day's fact, so only earlier facts can be their reference.
    as_of_window = (
        Window.partitionBy("product_id")
        .orderBy("date_id", F.asc_nulls_first("reference_date"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ffill_columns = ("reference_date", "reference_price")

    def is_outlier(price_column: str) -> Column:
        return deviates_by_factor(factor, F.col(price_column), F.col("reference_price"))

    outlier_days_df = (
        reference_df.unionByName(
            _aggregate_price_ranges(priced_df, star.products), allowMissingColumns=True
        )
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(as_of_window)
                for name in ffill_columns
            }
        )
        .filter(is_outlier("lowest") | is_outlier("highest"))
        .select(*SKU_DAY_KEY, *ffill_columns)
    )
    outliers_df = lookup_join(
        priced_df, materialize_lookup(outlier_days_df), SKU_DAY_KEY
    ).filter(is_outlier("price"))
    original_date = F.col("own_date").alias("date_id")
    return outliers_df.select(
        "seq", "sku", original_date, "price", *ffill_columns
    ).distinct()


def compare_sources(readings: DataFrame) -> DataFrame:
    """Compare the providers' first priced readings on coverage, price and stock for each day."""

    def first_from_source(source: str, column_name: str) -> Column:
        return F.min_by(column_name, F.when(F.col("source") == source, F.col("seq")))

    retailer_price = F.col("retailer")
    api_price = F.col("api")
    return (
        readings.filter(F.col("price").isNotNull())
        .groupBy(*SKU_DAY_KEY)
        .agg(
            first_from_source(RETAILER.name, "price").alias("retailer"),
            first_from_source(GENERIC.name, "price").alias("api"),
            (
                first_from_source(RETAILER.name, "in_stock")
                != first_from_source(GENERIC.name, "in_stock")
            ).alias("stock"),
        )
        .groupBy("date_id")
        .agg(
            F.count_if(api_price.isNull()).alias("retailer_only"),
            F.count_if(retailer_price.isNull()).alias("api_only"),
            F.count_if(retailer_price.isNotNull() & api_price.isNotNull()).alias(
                "in_both"
            ),
            F.count_if(retailer_price != api_price).alias("price_differs"),
            F.count_if("stock").alias("stock_differs"),
            F.max(F.abs(retailer_price - api_price)).alias("max_price_gap"),
        )
    )


def find_sku_aliases(star: StarSchema, observations: DataFrame) -> DataFrame:
    """Return the unknown SKUs that match exactly one stored SKU after normalization.

    Matching ignores surrounding spaces, case and leading zeros. Loads skip the ``readings`` of
    these SKUs, so each row is a variant worth fixing at the source.
    """
    normalized_sku = F.regexp_replace(fold_ascii("sku"), r"\A0+", "").alias("plain")
    unambiguous_df = (
        star.products.groupBy(normalized_sku)
        .agg(F.min("sku").alias("stored_sku"), F.count("*").alias("products"))
        .filter((F.col("products") == 1) & (F.col("plain") != ""))
    )
    return (
        observations.groupBy("sku")
        .agg(F.count("*").alias("readings"), F.max("date_id").alias("last_date"))
        .join(star.products, "sku", "left_anti")
        .select("*", normalized_sku)
        .join(unambiguous_df, "plain")
        .select("sku", "stored_sku", "readings", "last_date")
    )


def build_refetch_list(
    star: StarSchema, responses: Mapping[PriceProvider, DataFrame]
) -> DataFrame:
    """Return the requested product-days that have no price from any provider and no stored fact.

    ``responses`` holds each provider's parsed responses. Every row has the number of ``attempts``
    and the outcome of the last one.
    """
    attempt_dfs = (
        parsed_df.select(
            F.lit(provider.name), "seq", *SKU_DAY_KEY, "fetched_at", provider.outcome()
        )
        for provider, parsed_df in responses.items()
    )
    failed_df = (
        reduce(DataFrame.union, attempt_dfs)
        .distinct()
        .groupBy(*SKU_DAY_KEY)
        .agg(
            F.count("*").alias("attempts"),
            F.max(F.struct("fetched_at", "outcome"))["outcome"].alias("last_outcome"),
            F.bool_or(F.col("outcome") == USABLE).alias("answered"),
        )
        .filter("NOT answered")
        .join(star.products, "sku")
        .select("product_id", *SKU_DAY_KEY, "attempts", "last_outcome")
        .transform(stage, "unanswered")
    )
    stored_df = _read_facts_for_observed_dates(star, failed_df)
    return failed_df.join(stored_df, PRODUCT_DAY_KEY, "left_anti").select(
        *failed_df.columns[1:]
    )


def find_heavy_hitter_skus(
    observations: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the SKUs that make up at least ``min_share`` of a feed, without shuffling by SKU.

    Each task builds one frequent-items sketch, and the sketches are merged in two steps. The count
    error is at most 0.27 times ``min_share`` of all rows, so no SKU below half of ``min_share`` is
    reported.
    """
    max_items_tracked = F.lit(math.ceil(10 / min_share))
    top_k = F.lit(math.ceil(2 / min_share))
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("sku"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items = F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    # Spark cannot merge zero sketches; grouping by a constant gives an empty feed no groups.
    return (
        observations.filter(F.col("sku").isNotNull())
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy(F.lit("feed"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(F.inline(frequent_items).alias("sku", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") >= F.col("total_rows") * (0.8 * min_share))
    )


def _aggregate_price_ranges(priced_df: DataFrame, products: DataFrame) -> DataFrame:
    ranges_df = priced_df.groupBy(*SKU_DAY_KEY).agg(
        F.min_by("price", "seq").alias("first"),
        F.min("price").alias("lowest"),
        F.max("price").alias("highest"),
    )
    return ranges_df.join(products.select("sku", "product_id"), "sku")


def _read_facts_for_observed_dates(
    star: StarSchema, observations: DataFrame
) -> DataFrame:
    return star.facts_on(collect_distinct_dates(observations))
