"""Maintain a copy of the facts and products, bucketed by product, to avoid large report shuffles.

Nearly every report groups or windows the facts by product and then joins the product dimension.
With the bucketed copy, each new fact is shuffled once on write instead of once per report.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfscope.operators.star import StarSchema
from shelfscope.schemas import FACTS, PRODUCTS, Table
from shelfscope.sources.tables import table_path
from shelfscope.sources.warehouse import Warehouse
from shelfscope.storage import StoragePath


def build_bucketed_star(
    warehouse: Warehouse, output_dir: str, num_buckets: int
) -> StarSchema:
    """Refresh the bucketed copy in ``output_dir`` and return a star schema that reads from it.

    Reports run one task per bucket, so set ``num_buckets`` to keep each within a few gigabytes.
    """
    spark = warehouse.spark
    base_dir = f"{output_dir}/{num_buckets}-buckets"
    facts_table, products_table = (
        _register_bucketed_table(spark, base_dir, table, num_buckets)
        for table in (FACTS, PRODUCTS)
    )

    # The high-water mark advances only after a complete append. The anti-join prevents duplicates
    # when an interrupted append is retried.
    checkpoint = StoragePath(spark, f"{base_dir}/_copied_up_to")
    high_water_mark = checkpoint.read_text()
    is_new = F.col(FACTS.key) > int(high_water_mark) if high_water_mark else F.lit(True)
    max_key = warehouse.highest_key(FACTS)
    copied_df = spark.table(facts_table).filter(is_new)
    missing_df = (
        warehouse.read(FACTS).filter(is_new).join(copied_df, FACTS.key, "left_anti")
    )
    missing_df.repartition(num_buckets, "product_id").write.insertInto(facts_table)
    checkpoint.write_text(str(max_key))

    products_df = warehouse.read(PRODUCTS).repartition(num_buckets, "product_id")
    products_df.write.insertInto(products_table, overwrite=True)
    return warehouse.star().replacing(
        {FACTS: spark.table(facts_table), PRODUCTS: spark.table(products_table)}
    )


def _register_bucketed_table(
    spark: SparkSession, base_dir: str, table: Table, num_buckets: int
) -> str:
    """Register the table and return its name. Spark reads bucket specs only from its catalog."""
    table_name = f"{table.name}_{hashlib.sha256(base_dir.encode()).hexdigest()[:12]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({table.schema.toDDL()}) USING parquet
        CLUSTERED BY (product_id) INTO {num_buckets:d} BUCKETS LOCATION {{path}}""",
        path=StoragePath(spark, table_path(base_dir, table)).absolute(),
    )
    spark.catalog.refreshTable(table_name)
    return table_name
