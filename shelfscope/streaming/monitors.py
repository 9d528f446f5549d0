"""Streaming data quality checks on provider responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import utc_hour
from shelfscope.operators.ranking import get_first_per_key
from shelfscope.operators.readings import SKU_DAY_KEY
from shelfscope.operators.series import collect_distinct_dates
from shelfscope.sources.responses import GENERIC, OUTCOMES, RETAILER
from shelfscope.sources.result_tables import AppendOnlyTable, VersionedTable
from shelfscope.streaming.job import StreamJob
from shelfscope.streaming.ledger import DeduplicationStore


class FeedHealth(StreamJob):
    """Counts the retailer's responses per UTC hour, broken down by outcome."""

    feeds = (RETAILER.table,)

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        response_schema = (
            "seq bigint, date_id date, hour_start timestamp, outcome string"
        )
        counts_ddl = ", ".join(f"{name} bigint" for name in ("responses", *OUTCOMES))
        self._counted = DeduplicationStore(
            spark, f"{output}/counted_responses", response_schema, ["seq"]
        )
        self._hours = VersionedTable(
            spark, f"{output}/hours", f"hour_start timestamp, {counts_ddl}"
        )

    def prepare(self, responses_df: DataFrame) -> DataFrame:
        return responses_df.drop("run_id", "sku")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_start = utc_hour("fetched_at").alias("hour_start")
        classified_df = RETAILER.parse(batch_df).select(
            "seq", "date_id", hour_start, RETAILER.outcome()
        )
        new_responses_df = self._counted.admit(
            batch_id, classified_df.distinct(), collect_distinct_dates(batch_df)
        )
        increment_df = new_responses_df.groupBy("hour_start").agg(
            F.count("*").alias("responses"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        )
        sum_aggs = (F.sum(name).alias(name) for name in ("responses", *OUTCOMES))
        totals_df = (
            self._hours.read_before(batch_id)
            .union(increment_df)
            .groupBy("hour_start")
            .agg(*sum_aggs)
        )
        self._hours.write(batch_id, totals_df)

    def result(self) -> DataFrame:
        return self._hours.read()


class SourceMismatches(StreamJob):
    """Finds the SKUs and dates for which the two providers' first prices differ.

    Only responses fetched at most ``hours`` apart are compared. Responses are retained in the
    deduplication store, so they are matched no matter how far one feed lags behind the other.
    """

    feeds = (RETAILER.table, GENERIC.table)

    def __init__(self, spark: SparkSession, output: str, hours: int = 6):
        super().__init__(spark, output)
        sku_day_ddl = "sku string, date_id date"
        price_type = "decimal(10,2)"
        response_schema = (
            f"source string, {sku_day_ddl}, price {price_type}, fetched_at timestamp"
        )
        mismatch_schema = (
            f"{sku_day_ddl}, retailer_price {price_type}, api_price {price_type}"
        )
        self._kept = DeduplicationStore(
            spark, f"{output}/kept_responses", response_schema, ["source", *SKU_DAY_KEY]
        )
        self._mismatches = AppendOnlyTable(
            spark, f"{output}/mismatches", mismatch_schema
        )
        self._max_micros = hours * 3600 * 10**6

    def prepare(self, retailer_df: DataFrame, generic_df: DataFrame) -> DataFrame:
        tagged_df = retailer_df.withColumn("source", F.lit(RETAILER.name))
        return tagged_df.union(generic_df.withColumn("source", F.lit(GENERIC.name)))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        def source_price_agg(source: str) -> Column:
            return F.max(F.when(F.col("source") == source, F.col("price")))

        retailer_df, generic_df = (
            provider.readings(
                provider.parse(batch_df.filter(F.col("source") == provider.name))
            )
            for provider in (RETAILER, GENERIC)
        )
        priced_df = retailer_df.union(generic_df).dropna(subset="price")
        dates = collect_distinct_dates(batch_df)
        self._kept.admit(
            batch_id, get_first_per_key(priced_df, ["source", *SKU_DAY_KEY]), dates
        )
        fetched_micros = F.unix_micros("fetched_at")
        mismatches_df = (
            self._kept.read_days(dates)
            .groupBy(*SKU_DAY_KEY)
            .agg(
                source_price_agg(RETAILER.name).alias("retailer_price"),
                source_price_agg(GENERIC.name).alias("api_price"),
                (
                    F.max(fetched_micros) - F.min(fetched_micros) <= self._max_micros
                ).alias("close_in_time"),
                (F.max("batch_id") == batch_id).alias("completed_now"),
            )
            .filter("completed_now AND close_in_time AND retailer_price != api_price")
        )
        self._mismatches.write(batch_id, mismatches_df)

    def result(self) -> DataFrame:
        return self._mismatches.read().drop("batch_id")
