"""Dashboard tables that are updated incrementally from the landing feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.readings import PRODUCT_DAY_KEY, get_first_priced_readings
from shelfscope.operators.series import collect_distinct_dates
from shelfscope.reports.totals import (
    TOTAL_COLUMNS,
    fact_total_aggs,
    stockout_percent,
    rollup_total_aggs,
)
from shelfscope.reports.trends import daily_figures
from shelfscope.schemas import BRANDS, PRODUCTS
from shelfscope.scratch import observe_counts, staged
from shelfscope.sources.result_tables import VersionedTable, SkuBucketedTable
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.job import ObservationJob
from shelfscope.streaming.ledger import DeduplicationStore

_VALUES_DDL = "date_id date, price decimal(10,2), in_stock boolean, on_sale boolean"
_TOTALS_DDL = ", ".join(f"{name} bigint" for name in TOTAL_COLUMNS)


class _FirstReadingsJob(ObservationJob):
    """Deduplicates across batches, keeping the first priced reading per product and day."""

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        schema = f"product_id bigint, {_VALUES_DDL}"
        self._counted = DeduplicationStore(
            self.spark, f"{output}/counted_readings", schema, PRODUCT_DAY_KEY
        )

    def _new_readings(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        deduped_df = get_first_priced_readings(batch_df, self.warehouse.read(PRODUCTS))
        return self._counted.admit(
            batch_id, deduped_df, collect_distinct_dates(batch_df)
        )


class DailyTrend(_FirstReadingsJob):
    """Daily reading count, average price and on-sale percentage. Late data updates its own date."""

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        schema = f"date_id date, {_TOTALS_DDL}, avg_price double, pct_on_sale double"
        self._trend = VersionedTable(self.spark, f"{output}/daily_trend", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        increment_df = (
            self._new_readings(batch_df, batch_id)
            .groupBy("date_id")
            .agg(*fact_total_aggs())
        )
        previous_df = self._trend.read_before(batch_id).select(*increment_df.columns)
        totals_df = (
            previous_df.union(increment_df).groupBy("date_id").agg(*rollup_total_aggs())
        )
        self._trend.write(batch_id, totals_df.select("*", *daily_figures()))

    def result(self) -> DataFrame:
        return self._trend.read().select(
            "date_id", "observations", "avg_price", "pct_on_sale"
        )


class BrandStockouts(_FirstReadingsJob):
    """Stockout rate per brand over a sliding window of ``days`` days."""

    def __init__(self, warehouse: Warehouse, output: str, days: int = 7):
        super().__init__(warehouse, output)
        schema = f"brand_name string, period_end date, {_TOTALS_DDL}, stockout_rate_pct double"
        self._rates = VersionedTable(self.spark, f"{output}/brand_stockouts", schema)
        self._days = days

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        period_ends = F.sequence("date_id", F.date_add("date_id", self._days - 1))
        products_df = self.warehouse.read(PRODUCTS)
        brands_df = self.warehouse.read(BRANDS)
        readings_df = self._new_readings(batch_df, batch_id).join(
            products_df, "product_id"
        )
        increment_df = (
            readings_df.groupBy("brand_id", "date_id")
            .agg(*fact_total_aggs())
            .join(brands_df, "brand_id")
            .select(
                "brand_name", F.explode(period_ends).alias("period_end"), *TOTAL_COLUMNS
            )
        )
        previous_df = self._rates.read_before(batch_id).select(*increment_df.columns)
        totals_df = (
            previous_df.union(increment_df)
            .groupBy("brand_name", "period_end")
            .agg(*rollup_total_aggs())
        )
        self._rates.write(
            batch_id, totals_df.withColumn("stockout_rate_pct", stockout_percent())
        )

    def result(self) -> DataFrame:
        return self._rates.read().drop("price_cents", "on_sale_count")


class CurrentPrices(ObservationJob):
    """Upserts one row per SKU: the first priced reading of its most recent date."""

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        schema = f"sku string, {_VALUES_DDL}"
        self._prices = SkuBucketedTable(self.spark, f"{output}/current_prices", schema)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def get_latest_per_sku(df: DataFrame) -> DataFrame:
            """Return the latest row per SKU, breaking date ties in favor of the stored row."""
            precedence = F.unix_date("date_id") * 2 + F.col("stored")
            value_cols = ("date_id", "price", "in_stock", "on_sale", "stored")
            return df.groupBy("sku").agg(
                *(F.max_by(c, precedence).alias(c) for c in value_cols)
            )

        deduped_df = get_first_priced_readings(
            batch_df, self.warehouse.read(PRODUCTS)
        ).withColumn("stored", F.lit(0))
        updates_df, metrics = observe_counts(
            get_latest_per_sku(deduped_df),
            F.collect_set(self._prices.bucket()).alias("buckets"),
        )
        with staged(updates_df, "offered") as updates_df:
            existing_df = self._prices.read_before(batch_id, metrics.get["buckets"])
            self._prices.write(
                batch_id,
                get_latest_per_sku(
                    existing_df.withColumn("stored", F.lit(1)).union(updates_df)
                ),
            )

    def result(self) -> DataFrame:
        return self._prices.read()
