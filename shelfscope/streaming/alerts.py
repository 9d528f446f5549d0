"""Streaming jobs that detect events in each SKU's sequence of fresh readings.

A reading is fresh if its date is later than that of every previously received reading for the same
SKU, so same-day duplicates and backfills never trigger events.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscope.execution import run_concurrently
from shelfscope.operators.ranking import get_first_per_key
from shelfscope.operators.readings import SKU_DAY_KEY, fill_null_flags
from shelfscope.schemas import PRODUCTS
from shelfscope.scratch import observe_counts, staged
from shelfscope.sources.result_tables import AppendOnlyTable, SkuBucketedTable
from shelfscope.sources.warehouse import Warehouse
from shelfscope.streaming.job import ObservationJob


def _arrival_window() -> WindowSpec:
    """Return a per-SKU window in arrival order. The state row has a null ``seq``, so it's first."""
    return Window.partitionBy("sku").orderBy(F.asc_nulls_first("seq"))


class _FreshReadingsJob(ObservationJob):
    """Stores each SKU's last fresh reading as state and appends each batch's events to a table."""

    memory_schema: str
    event_schema: str

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse, output)
        self._memory = SkuBucketedTable(
            self.spark, f"{output}/last_readings", self.memory_schema
        )
        self._events = AppendOnlyTable(
            self.spark, f"{output}/events", self.event_schema
        )

    @abstractmethod
    def _annotate(self, fresh_df: DataFrame) -> DataFrame:
        """Add the columns required by the state and event schemas, plus ``is_event``."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Only a day's first reading can be fresh, which limits a SKU's window to one row per day.
        deduped_df = get_first_per_key(batch_df, SKU_DAY_KEY).join(
            self.warehouse.read(PRODUCTS), "sku", "semi"
        )
        deduped_df, metrics = observe_counts(
            deduped_df, F.collect_set(self._memory.bucket()).alias("buckets")
        )
        with staged(deduped_df, "firsts") as deduped_df:
            state_df = self._memory.read_before(batch_id, metrics.get["buckets"])
            self._advance(
                deduped_df.unionByName(state_df, allowMissingColumns=True), batch_id
            )

    def _advance(self, readings_df: DataFrame, batch_id: int) -> None:
        preceding_window = _arrival_window().rowsBetween(Window.unboundedPreceding, -1)
        fresh_df = (
            readings_df.withColumn(
                "stale", F.col("date_id") <= F.max("date_id").over(preceding_window)
            )
            .filter(~F.col("stale").eqNullSafe(True))
            .withColumn("is_last", F.lead("date_id").over(_arrival_window()).isNull())
        )
        with staged(
            self._annotate(fresh_df).filter("is_event OR is_last"), "fresh"
        ) as annotated_df:
            run_concurrently(
                self.spark,
                lambda: self._events.write(batch_id, annotated_df.filter("is_event")),
                lambda: self._memory.write(batch_id, annotated_df.filter("is_last")),
            )

    def result(self) -> DataFrame:
        return self._events.read().drop("batch_id")


class PriceDropAlerts(_FreshReadingsJob):
    """Alerts when a fresh positive price is at least ``drop_pct``% below the previous one."""

    memory_schema = "sku string, date_id date, price decimal(10,2)"
    event_schema = f"{memory_schema}, previous_date date, previous_price decimal(10,2)"

    def __init__(self, warehouse: Warehouse, output: str, drop_pct: int = 10):
        super().__init__(warehouse, output)
        self._drop_pct = drop_pct

    def prepare(self, observations_df: DataFrame) -> DataFrame:
        return observations_df.filter(F.col("price") > 0).select(
            "seq", *SKU_DAY_KEY, "price"
        )

    def _annotate(self, fresh_df: DataFrame) -> DataFrame:
        is_price_drop = F.col("price") * 100 <= F.col("previous_price") * (
            100 - self._drop_pct
        )
        return fresh_df.withColumns(
            {
                "previous_date": F.lag("date_id").over(_arrival_window()),
                "previous_price": F.lag("price").over(_arrival_window()),
            }
        ).withColumn("is_event", is_price_drop)


class RestockEvents(_FreshReadingsJob):
    """Emits one event per stockout, when a fresh reading shows the product back in stock."""

    memory_schema = "sku string, date_id date, in_stock boolean, out_since date"
    event_schema = "sku string, out_since date, restocked_on date, days_out int"

    def prepare(self, observations_df: DataFrame) -> DataFrame:
        return fill_null_flags(observations_df).select("seq", *SKU_DAY_KEY, "in_stock")

    def _annotate(self, fresh_df: DataFrame) -> DataFrame:
        in_stock = F.col("in_stock")
        was_in_stock = F.col("was_in_stock")
        stockout_start = F.when(
            was_in_stock & ~in_stock, F.coalesce("out_since", "date_id")
        )
        running_window = _arrival_window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            fresh_df.withColumn(
                "was_in_stock", F.lag(in_stock, default=True).over(_arrival_window())
            )
            .withColumn("out_since", F.max(stockout_start).over(running_window))
            .withColumns(
                {
                    "restocked_on": F.col("date_id"),
                    "days_out": F.datediff("date_id", "out_since"),
                    "is_event": in_stock & ~was_in_stock,
                }
            )
        )
