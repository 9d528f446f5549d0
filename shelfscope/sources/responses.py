"""Parse the price providers' landed HTTP responses against declared body schemas."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfscope.execution import repartition_for_parallelism
from shelfscope.functions.parsing import parse_json_object
from shelfscope.operators.readings import READING_COLUMNS, fill_null_flags
from shelfscope.schemas import (
    GENERIC_RESPONSES,
    PRICE_RESPONSES,
    SEARCH_RESPONSES,
    Table,
)
from shelfscope.scratch import staged
from shelfscope.sources.tables import read_table

log = logging.getLogger(__name__)

# Possible request outcomes.
FAILURE_REASONS = ("no_status", "http_error", "bad_json")
OUTCOMES = (*FAILURE_REASONS, "no_product", "no_price", "usable")
NO_STATUS, HTTP_ERROR, BAD_JSON, NO_PRODUCT, NO_PRICE, USABLE = OUTCOMES

# The only availability value from the generic provider that counts as in stock.
IN_STOCK = "InStock"


@dataclass(frozen=True)
class Provider:
    """A response source, defined by its landing table, request column and body schema."""

    name: str
    table: Table
    request: str
    body_fields: str

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read and parse the responses in the landing directory ``location``."""
        return self.parse(read_table(spark, location, self.table))

    def parse(self, responses_df: DataFrame) -> DataFrame:
        """Parse each response into a ``payload`` or a ``failure``; only failures keep the body."""
        status = F.col("status")
        payload = F.when(
            status < 400, parse_json_object(F.col("body"), self.body_fields)
        )
        failure = (
            F.when(status.isNull(), NO_STATUS)
            .when(status >= 400, HTTP_ERROR)
            .when(F.col("payload").isNull(), BAD_JSON)
        )
        # The explode blocks predicate pushdown, which would parse the body again for each filter.
        parsed_df = repartition_for_parallelism(responses_df, "seq").withColumn(
            "payload", F.explode(F.array(payload))
        )
        return parsed_df.withColumns(
            {
                "failure": failure,
                "body": F.when(F.col("payload").isNull(), F.col("body")),
            }
        )

    @contextmanager
    def kept(self, parsed_df: DataFrame) -> Iterator[tuple[DataFrame, dict[str, int]]]:
        """Stage parsed responses for reuse across actions, and count failures by reason."""
        observation = Observation()
        metrics = (
            F.count_if(F.col("failure") == reason).alias(reason)
            for reason in FAILURE_REASONS
        )
        with staged(parsed_df.observe(observation, *metrics), self.name) as parsed_df:
            failure_counts = {
                reason: count for reason, count in observation.get.items() if count
            }
            if failure_counts:
                log.warning(
                    "passed over failed %s responses: %s", self.name, failure_counts
                )
            yield parsed_df, failure_counts

    def rejects(self, parsed_df: DataFrame) -> DataFrame:
        """Return distinct failed responses and their reasons, in a schema all providers share."""
        failed_df = parsed_df.filter(F.col("failure").isNotNull())
        null_run_id = F.lit(None).cast("long")
        return failed_df.select(
            F.lit(self.name).alias("source"),
            "seq",
            F.col(self.request).alias("request"),
            "status",
            F.col("failure").alias("reason"),
            "body",
            (F.col("run_id") if "run_id" in failed_df.columns else null_run_id).alias(
                "run_id"
            ),
        ).distinct()


@dataclass(frozen=True)
class PriceProvider(Provider):
    """A provider that is queried for one SKU per request.

    ``offer`` maps a payload to a struct of ``price``, ``in_stock`` and ``on_sale``, or to null.
    """

    offer: Callable[[Column], Column]

    def readings(self, parsed_df: DataFrame) -> DataFrame:
        """Return one reading per response with an offer, keyed by the requested SKU."""
        offers_df = parsed_df.withColumn("offer", self.offer(F.col("payload")))
        offers_df = offers_df.filter(F.col("offer").isNotNull()).select("*", "offer.*")
        source = F.lit(self.name).alias("source")
        return fill_null_flags(offers_df).select(source, *READING_COLUMNS, "fetched_at")

    def outcome(self) -> Column:
        """Return a column that classifies each parsed response as one of `OUTCOMES`."""
        offer = self.offer(F.col("payload"))
        offer_outcome = F.when(offer.isNull(), NO_PRODUCT).when(
            offer["price"].isNull(), NO_PRICE
        )
        return F.coalesce("failure", offer_outcome.otherwise(USABLE)).alias("outcome")


def _extract_retailer_offer(payload: Column) -> Column:
    product = F.get(payload["products"], 0)
    offer = F.struct(
        product["salePrice"].alias("price"),
        product["onlineAvailability"].alias("in_stock"),
        product["onSale"].alias("on_sale"),
    )
    return F.when(product.isNotNull(), offer)


def _extract_generic_offer(payload: Column) -> Column:
    offer = F.struct(
        payload["price"].alias("price"),
        (payload["availability"] == IN_STOCK).alias("in_stock"),
        payload["onSale"].alias("on_sale"),
    )
    return F.when(payload.isNotNull(), offer)


# Body field names match the providers' APIs.
SEARCH = Provider(
    "search",
    SEARCH_RESPONSES,
    "term",
    """products array<struct<
        sku string, name string, salePrice decimal(10,2), regularPrice decimal(10,2),
        manufacturer string, categoryPath array<struct<name string>>
    >>""",
)

RETAILER = PriceProvider(
    "retailer",
    PRICE_RESPONSES,
    "sku",
    "products array<struct<salePrice decimal(10,2), onSale boolean, onlineAvailability boolean>>",
    _extract_retailer_offer,
)

GENERIC = PriceProvider(
    "api",
    GENERIC_RESPONSES,
    "sku",
    "price decimal(10,2), availability string, onSale boolean",
    _extract_generic_offer,
)

PRICE_PROVIDERS = {provider.name: provider for provider in (RETAILER, GENERIC)}


def read_search_pages(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read and deduplicate parsed search responses, dropping raw bodies before the shuffle."""
    return (
        SEARCH.read(spark, landing_path)
        .drop("body", "fetched_at")
        .dropDuplicates(["seq"])
    )


def read_provider_readings(spark: SparkSession, landing_path: str) -> DataFrame:
    """Return the union of readings from both price providers' landed responses."""
    retailer_df, generic_df = (
        provider.readings(provider.read(spark, landing_path))
        for provider in (RETAILER, GENERIC)
    )
    return retailer_df.union(generic_df)
