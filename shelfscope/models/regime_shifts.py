"""Detect persistent level shifts in each product's regular price."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents, median_of_three, cents_to_decimal
from shelfscope.models.change_points import find_segment_starts
from shelfscope.operators.series import date_window
from shelfscope.operators.star import StarSchema

# Accepted probability that daily noise alone triggers a shift anywhere in one product's history.
_FALSE_ALARM_RATE = 0.02
# The median absolute difference of two independent normal values, in standard deviations.
_MEDIAN_ABS_DIFF_SCALE = 0.954
# A price this many standard deviations beyond both of its neighbours is an outlier.
_OUTLIER_THRESHOLD = 3.0
# Segments with fewer facts are dropped, regardless of the size of the price change.
_MIN_FACTS = 2
_ROUNDING_TOLERANCE = 1e-7


def detect_regime_shifts(
    star: StarSchema, min_duration: int = 7, min_shift_pct: float = 1.0
) -> DataFrame:
    """Return one row per shift with its start date, levels before and after, and percent change.

    Sale and non-positive prices are excluded, and outliers are smoothed. Each history, however
    short, is split where the change exceeds its daily noise, and a segment's level is its median
    price. A segment with fewer than ``min_duration`` facts is kept if it is an intermediate step
    between persistent segments or lies at either end of the history; transient dips and spikes
    are dropped.
    """
    levels = F.col("levels")
    before = F.col("before")
    after = F.col("after")
    adjacent_pairs = F.transform(
        levels,
        lambda segment, i: F.struct(
            F.get(levels, i - 1).alias("before"), segment.alias("after")
        ),
    )
    ratio = after["level"] / before["level"]
    min_log_shift = F.greatest(
        F.lit(math.log1p(min_shift_pct / 100) - _ROUNDING_TOLERANCE),
        F.col("limit") * F.sqrt(1 / before["facts"] + 1 / after["facts"]),
    )
    return (
        star.with_product(_build_regular_price_history(star.facts))
        .withColumn("stretches", _split_into_segments(F.col("history"), F.col("limit")))
        .withColumn(
            "levels", _drop_transient_segments(F.col("stretches"), min_duration)
        )
        .select("sku", "limit", F.inline(adjacent_pairs))
        .filter(F.abs(F.log(ratio)) >= min_log_shift)
        .select(
            "sku",
            after["date_id"].alias("shift_date"),
            cents_to_decimal(before["level"]).alias("level_before"),
            cents_to_decimal(after["level"]).alias("level_after"),
            F.round(100 * (ratio - 1), 2).alias("shift_pct"),
        )
    )


def _drop_transient_segments(segments: Column, min_duration: int) -> Column:
    """Keep anchor segments (persistent, first or last) and those priced between adjacent anchors."""
    num_segments = F.size(segments)

    def get_anchor_level(segment: Column, i: Column) -> Column:
        return F.when(
            (segment["facts"] >= min_duration) | (i == 0) | (i == num_segments - 1),
            segment["level"],
        )

    def should_keep(segment: Column, i: Column) -> Column:
        anchors = F.transform(segments, get_anchor_level)
        level = segment["level"]
        prev_anchor = F.try_element_at(
            F.array_compact(F.slice(anchors, 1, i)), F.lit(-1)
        )
        next_anchor = F.get(F.array_compact(F.slice(anchors, i + 2, num_segments)), 0)
        is_step = (level > F.least(prev_anchor, next_anchor)) & (
            level < F.greatest(prev_anchor, next_anchor)
        )
        return get_anchor_level(segment, i).isNotNull() | is_step

    return F.filter(segments, should_keep)


def _build_regular_price_history(facts_df: DataFrame) -> DataFrame:
    """Return each product's outlier-smoothed ``history`` and detection threshold, ``limit``."""
    price = F.col("cents")
    prev_price = F.col("previous")
    next_price = F.col("following")
    neighbours = F.coalesce(prev_price, next_price, price), F.coalesce(
        next_price, prev_price, price
    )
    median = median_of_three(price, *neighbours)
    noise = F.median(F.abs(F.log(price / prev_price))).over(
        Window.partitionBy("product_id")
    )
    smoothed = F.when(
        F.abs(F.log(price / median)) > _OUTLIER_THRESHOLD * F.col("noise"), median
    ).otherwise(price)
    # Correct for multiple comparisons (one per fact) and for imprecise noise estimates from few facts.
    count = F.count("*")
    fact = F.struct("date_id", smoothed.alias("cents"))
    critical_value = F.sqrt(2 * F.log(2 * count / _FALSE_ALARM_RATE)) * (1 + 8 / count)
    return (
        facts_df.filter(~F.col("on_sale") & (F.col("price") > 0))
        .select("product_id", "date_id", cents().alias("cents"))
        .withColumn("previous", F.lag(price).over(date_window()))
        .withColumn("following", F.lead(price).over(date_window()))
        .withColumn("noise", F.zeroifnull(noise) / _MEDIAN_ABS_DIFF_SCALE)
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(fact)).alias("history"),
            (F.max("noise") * critical_value + _ROUNDING_TOLERANCE).alias("limit"),
        )
    )


def _split_into_segments(history: Column, threshold: Column) -> Column:
    """Split at change points into segments: start ``date_id``, ``facts`` count, median ``level``."""

    @F.arrow_udf("array<struct<first: int, size: int>>")
    def find_spans(prices: pa.Array, thresholds: pa.Array) -> pa.Array:
        lengths = prices.value_lengths().to_numpy()
        log_prices = np.log(prices.flatten().to_numpy())
        starts = find_segment_starts(log_prices, lengths, thresholds.to_numpy())
        offsets = np.searchsorted(starts, np.cumsum([0, *lengths]))
        local_starts = starts - np.repeat(starts[offsets[:-1]], np.diff(offsets))
        fields = [
            field.astype(np.int32)
            for field in (local_starts, np.diff(starts, append=len(log_prices)))
        ]
        spans = pa.StructArray.from_arrays(fields, ["first", "size"])
        return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)

    def build_segment(span: Column) -> Column:
        prices = F.sort_array(
            F.slice(history["cents"], span["first"] + 1, span["size"])
        )
        return F.struct(
            history[span["first"]]["date_id"].alias("date_id"),
            span["size"].alias("facts"),
            prices[F.shiftright(span["size"], 1)].alias("level"),
        )

    spans = F.filter(
        find_spans(history["cents"], threshold), lambda span: span["size"] >= _MIN_FACTS
    )
    return F.transform(spans, build_segment)
