"""Incrementally maintain a materialized volatility report.

Each row stores its product's count, sum and sum of squared deviations, which can be merged without
rescanning old facts. The table records the max processed fact key as a high-water mark, making
refreshes idempotent. Only the hash buckets of products with new facts are rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents
from shelfscope.reports.totals import mean_price, denoise_std
from shelfscope.schemas import FACTS
from shelfscope.scratch import observe_counts, staged
from shelfscope.sources.result_tables import SkuBucketedTable
from shelfscope.sources.warehouse import Warehouse

_REPORT_COLUMNS = ("sku", "observations", "mean", "std", "min", "max")
_SCHEMA = (
    "sku string, observations bigint, mean double, std double, min double, max double, "
    "change string, price_cents bigint, squared_deviations double, changed_in bigint"
)


def refresh_volatility(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Upsert products with new facts into the report table in ``output_dir`` and return it.

    The first call builds the table. ``change`` marks each row as inserted, updated or unchanged
    by the latest call.
    """
    table = SkuBucketedTable(
        warehouse.spark, f"{output_dir}/volatility_report", _SCHEMA
    )
    version = table.next_version()
    high_water_mark = table.progress()
    facts_df = (
        warehouse.read(FACTS)
        if high_water_mark is None
        else warehouse.facts_above(high_water_mark)
    )
    moments_df = _compute_moments(facts_df)
    added_df, metrics = observe_counts(
        warehouse.star().with_product(moments_df).select("sku", *moments_df.columns),
        F.collect_set(table.bucket()).alias("buckets"),
        F.max("highest_key").alias("highest_key"),
    )
    with staged(added_df, "moments") as added_df:
        merged_df = _merge_moments(
            table.read_before(version, metrics.get["buckets"]), added_df
        )
        high_water_mark = (
            metrics.get["highest_key"] if metrics.get["rows"] else high_water_mark
        )
        table.write(
            version,
            merged_df.withColumn("changed_in", F.lit(version).cast("long")),
            high_water_mark,
        )
    change_type = F.when(F.col("changed_in") == version, F.col("change")).otherwise(
        "unchanged"
    )
    return table.read().select(*_REPORT_COLUMNS, change_type.alias("change"))


def _compute_moments(facts_df: DataFrame) -> DataFrame:
    return facts_df.groupBy("product_id").agg(
        F.count("*").alias("observations"),
        F.sum(cents()).alias("price_cents"),
        (F.var_pop(cents()) * F.count("*")).alias("squared_deviations"),
        F.min("price").cast("double").alias("min"),
        F.max("price").cast("double").alias("max"),
        F.max(FACTS.key).alias("highest_key"),
    )


def _merge_moments(stored_df: DataFrame, added_df: DataFrame) -> DataFrame:
    """Merge two sets of moments with the pairwise formula of Chan, Golub and LeVeque."""

    def get_column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"stored.{name}"), F.col(f"added.{name}")

    def sum_column_pair(name: str) -> Column:
        return sum(F.zeroifnull(column) for column in get_column_pair(name))

    (stored_n, added_n), (stored_sum, added_sum) = get_column_pair(
        "observations"
    ), get_column_pair("price_cents")
    mean_delta = added_sum / added_n - stored_sum / stored_n
    between_group_ss = F.zeroifnull(
        mean_delta * mean_delta * stored_n * added_n / (stored_n + added_n)
    )
    change_type = F.when(stored_n.isNull(), "inserted").when(
        added_n.isNull(), "unchanged"
    )
    merged_df = (
        stored_df.alias("stored")
        .join(added_df.alias("added"), "sku", "full")
        .select(
            "sku",
            change_type.otherwise("updated").alias("change"),
            sum_column_pair("observations").alias("observations"),
            sum_column_pair("price_cents").alias("price_cents"),
            (sum_column_pair("squared_deviations") + between_group_ss).alias(
                "squared_deviations"
            ),
            F.least(*get_column_pair("min")).alias("min"),
            F.greatest(*get_column_pair("max")).alias("max"),
        )
    )
    std = F.sqrt(F.try_divide("squared_deviations", F.col("observations") - 1)) / 100
    return merged_df.withColumns({"mean": mean_price(), "std": denoise_std(std)})
