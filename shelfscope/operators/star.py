"""The five tables of the star schema and the joins between them."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.joins import fits_broadcast, lookup_join, materialize_lookup
from shelfscope.operators.series import between, build_date_filter
from shelfscope.schemas import BRANDS, CATEGORIES, DATES, FACTS, PRODUCTS, Table


class StarSchema:
    """Read interface to the fact and dimension tables, used by reports, audits and models.

    ``read_table`` loads a table from any Spark source on first access. Unless a method says
    otherwise, joins drop rows with no matching product, brand, category or date.
    """

    def __init__(self, read_table: Callable[[Table], DataFrame]):
        self.table = cache(read_table)

    @property
    def brands(self) -> DataFrame:
        return self.table(BRANDS)

    @property
    def categories(self) -> DataFrame:
        return self.table(CATEGORIES)

    @property
    def products(self) -> DataFrame:
        return self.table(PRODUCTS)

    @property
    def dates(self) -> DataFrame:
        return self.table(DATES)

    @property
    def facts(self) -> DataFrame:
        return self.table(FACTS)

    def replacing(self, overrides: Mapping[Table, DataFrame]) -> StarSchema:
        """Return a copy with some tables overridden, e.g. with the facts of a single year."""
        return StarSchema(
            lambda table: overrides[table] if table in overrides else self.table(table)
        )

    def within(
        self, first: dt.date | None = None, last: dt.date | None = None
    ) -> StarSchema:
        """Return this schema with facts filtered to an inclusive date range; None is unbounded."""
        first = first or dt.date.min
        last = last or dt.date.max
        if first > last:
            raise ValueError(f"the window begins on {first}, after its end on {last}")
        return (
            self
            if (first, last) == (dt.date.min, dt.date.max)
            else self._between(first, last)
        )

    def facts_on(self, dates: Sequence[dt.date]) -> DataFrame:
        """Return the facts for the given dates."""
        return self.facts.filter(build_date_filter(dates))

    def periods(self, newest_first: bool = False) -> Iterator[DataFrame]:
        """Yield the facts in consecutive date ranges, one per independently readable period."""
        yield self.facts

    def latest_date(self) -> dt.date | None:
        """Return the latest fact date, taken from the most recent non-empty period."""
        max_dates = (
            period_df.agg(F.max("date_id")).first()[0]
            for period_df in self.periods(True)
        )
        return next(filter(None, max_dates), None)

    def end_dates(
        self, *, brand: bool = False, category: bool = False
    ) -> list[dt.date]:
        """Return the min and max date of the facts matched by `with_product`, or [] if none match.

        Periods are scanned from each end, stopping at the first one with matching facts.
        """

        @cache
        def get_date_range(facts_df: DataFrame) -> list[dt.date]:
            date_aggs = F.min("date_id").alias("first"), F.max("date_id").alias("last")
            ranges_df = facts_df.groupBy("product_id").agg(*date_aggs)
            matched_df = self.with_product(ranges_df, brand=brand, category=category)
            return [
                date
                for date in matched_df.agg(F.min("first"), F.max("last")).first()
                if date
            ]

        earliest_range = next(filter(None, map(get_date_range, self.periods())), [])
        latest_range = next(
            filter(None, map(get_date_range, self.periods(newest_first=True))), []
        )
        return earliest_range[:1] + latest_range[1:]

    def described_facts(self, observed_df: DataFrame | None = None) -> DataFrame:
        """Return the facts matched by `described`, without dimension columns or a shuffle.

        If the dimensions are too large to broadcast, anti-join against the few unmatched products
        instead. Pass any table with one row per observed product as ``observed_df`` to avoid the
        extra fact scan needed to find them.
        """
        if all(map(fits_broadcast, (self.products, self.brands, self.categories))):
            return self.described(self.facts, "left_semi")
        observed_df = (
            self.facts.select("product_id").distinct()
            if observed_df is None
            else observed_df
        )
        unmatched_df = materialize_lookup(
            self.described(observed_df.select("product_id"), "left_anti")
        )
        return lookup_join(self.facts, unmatched_df, "product_id", "left_anti")

    def with_product(
        self, df: DataFrame, *, brand: bool = False, category: bool = False
    ) -> DataFrame:
        """Join the product dimension on ``product_id``, optionally with brand and category."""
        return df.join(self._products_with(brand, category), "product_id")

    def described(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the product, brand and category columns on ``product_id``."""
        return df.join(
            self._products_with(brand=True, category=True), "product_id", how
        )

    def with_calendar(self, df: DataFrame) -> DataFrame:
        """Join the date dimension's calendar attributes on ``date_id``."""
        return lookup_join(df, self.dates, "date_id")

    def listed_products(self) -> DataFrame:
        """Return all products with their brand and category names, null for unmatched keys."""
        with_brand_df = lookup_join(self.products, self.brands, "brand_id", "left")
        return lookup_join(with_brand_df, self.categories, "category_id", "left")

    def _between(self, first: dt.date, last: dt.date) -> StarSchema:
        return self.replacing({FACTS: self.facts.filter(between(first, last))})

    def _products_with(self, brand: bool, category: bool) -> DataFrame:
        products_df = self.products
        input_dfs = [self.products]
        if brand:
            products_df = lookup_join(products_df, self.brands, "brand_id")
            input_dfs.append(self.brands)
        if category:
            products_df = lookup_join(products_df, self.categories, "category_id")
            input_dfs.append(self.categories)
        # Spark estimates a join's size by multiplying its input sizes, but these lookups add no
        # rows, so hint the broadcast explicitly.
        if len(input_dfs) > 1 and all(map(fits_broadcast, input_dfs)):
            products_df = F.broadcast(products_df)
        return products_df
