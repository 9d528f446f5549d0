"""Jobs that keep the product dimension in sync with the observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import null_to_false
from shelfscope.operators.joins import lookup_join, materialize_lookup
from shelfscope.operators.series import latest_date
from shelfscope.plans.dimensions import load_catalog
from shelfscope.plans.facts import merge_readings
from shelfscope.schemas import FACTS, PRODUCTS
from shelfscope.scratch import stage
from shelfscope.sources.warehouse import Warehouse
from shelfscope.storage import StoragePath


def recover_unknown_skus(
    warehouse: Warehouse, catalog: DataFrame, observations: DataFrame
) -> DataFrame:
    """Insert the catalog's new SKUs, then backfill the readings skipped while they were unknown.

    Returns each new SKU with a summary of its recovered facts. A checkpoint in the warehouse holds
    the previous max product key until the job completes, so a restart still backfills products
    that were already inserted.
    """
    checkpoint = StoragePath(warehouse.spark, f"{warehouse.location}/_recovering_above")
    saved_key = checkpoint.read_text()
    previous_max_key = int(saved_key) if saved_key else warehouse.highest_key(PRODUCTS)
    checkpoint.write_text(str(previous_max_key))

    load_catalog(warehouse, catalog)
    is_new = F.col("product_id") > previous_max_key
    new_products_df = warehouse.read(PRODUCTS).filter(is_new)
    new_skus_df = materialize_lookup(new_products_df.select("sku"))
    merge_readings(
        warehouse, lookup_join(observations, new_skus_df, "sku", "left_semi")
    )
    checkpoint.write_text("")

    recovered_df = (
        warehouse.read(FACTS)
        .filter(is_new)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("recovered"),
            F.min("date_id").alias("first_date"),
            F.max("date_id").alias("last_date"),
            F.max_by("price", "date_id").alias("last_price"),
        )
    )
    return (
        new_products_df.join(recovered_df, "product_id", "left")
        .fillna({"recovered": 0})
        .select(
            "sku", "product_name", "recovered", "first_date", "last_date", "last_price"
        )
    )


def update_activity(warehouse: Warehouse, days: int = 30) -> DataFrame:
    """Set ``is_active`` to whether a product was observed in the last ``days`` days of history.

    Returns each SKU with its ``last_seen`` date and its previous and updated flag.
    """
    warehouse.finish_replace(PRODUCTS)
    facts_df = warehouse.read(FACTS)
    last_seen_df = facts_df.groupBy("product_id").agg(
        F.max("date_id").alias("last_seen")
    )
    is_recent = null_to_false(F.datediff(latest_date(facts_df), "last_seen") < days)
    products_df = (
        warehouse.read(PRODUCTS)
        .join(last_seen_df, "product_id", "left")
        .withColumns({"was_active": F.col("is_active"), "is_active": is_recent})
    )
    products_df = stage(products_df, "activity")
    if not products_df.filter("was_active != is_active").isEmpty():
        warehouse.replace(PRODUCTS, products_df)
    return products_df.select("sku", "last_seen", "was_active", "is_active")
