"""Forecast each product's price for the coming days.

The default forecast is the regular price: the median of the latest non-sale price as of each of the
last three days, which filters out a single outlier. An active sale is assumed to continue for a few
more days, with the duration chosen by a backtest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import median_of_three
from shelfscope.models.evaluation import EvaluationResult, evaluate, mean_abs_log_error
from shelfscope.operators.star import StarSchema


def price_forecast(star: StarSchema, days: int = 7) -> EvaluationResult:
    """Forecast the last ``days`` days from earlier history, alongside the actual prices.

    The metrics are the mean absolute log error of the forecast and of a per-product mean baseline.
    """
    latest_date = F.lit(star.facts.agg(F.max("date_id")).first()[0]).cast("date")
    facts = star.facts.filter(F.col("price") > 0)
    actual = F.col("actual_price")

    backtest = star.with_product(
        _build_forecast_inputs(facts, F.date_sub(latest_date, 2 * days), days)
    )
    errors = backtest.agg(
        *(
            mean_abs_log_error(_forecast_price(duration), actual)
            for duration in range(days + 1)
        )
    ).first()
    sale_days = min(range(days + 1), key=lambda duration: errors[duration] or 0)

    forecasts = star.with_product(
        _build_forecast_inputs(facts, F.date_sub(latest_date, days), days)
    ).select(
        "sku",
        "date_id",
        actual,
        _forecast_price(sale_days).alias("forecast_price"),
        "_mean",
    )
    return evaluate(
        "price-forecast",
        forecasts,
        error=mean_abs_log_error(F.col("forecast_price"), actual),
        baseline_error=mean_abs_log_error(F.col("_mean"), actual),
    )


def _build_forecast_inputs(facts: DataFrame, cutoff: Column, days: int) -> DataFrame:
    """Return features as of ``cutoff`` and the ``actual_price`` per product and forecast day."""
    price = F.col("price").cast("double")
    history_date = F.when(F.col("date_id") <= cutoff, F.col("date_id"))

    def regular_price_as_of(days_ago: int) -> Column:
        is_eligible = ~F.col("on_sale") & (
            F.col("date_id") <= F.date_sub(cutoff, days_ago)
        )
        return F.max_by(price, F.when(is_eligible, F.col("date_id")))

    def build_target(days_ahead: int) -> Column:
        date = F.date_add(cutoff, days_ahead)
        actual = F.max(F.when(F.col("date_id") == date, F.col("price")))
        return F.struct(date.alias("date_id"), actual.alias("actual_price"))

    regular_prices = (
        F.coalesce(regular_price_as_of(lag), regular_price_as_of(0)) for lag in range(3)
    )
    return (
        facts.filter(F.col("date_id") <= F.date_add(cutoff, days))
        .groupBy("product_id")
        .agg(
            F.max(history_date).alias("last_seen"),
            F.max_by(F.when(F.col("on_sale"), price), history_date).alias("sale_price"),
            median_of_three(*regular_prices).alias("regular_price"),
            F.avg(F.when(history_date.isNotNull(), price)).alias("_mean"),
            F.array(*(build_target(offset + 1) for offset in range(days))).alias(
                "coming"
            ),
        )
        .filter(F.col("last_seen").isNotNull())
        .select("*", F.inline("coming"))
    )


def _forecast_price(sale_days: int) -> Column:
    in_sale_window = F.datediff("date_id", "last_seen") <= sale_days
    return F.coalesce(
        F.when(in_sale_window, F.col("sale_price")), "regular_price", "sale_price"
    )
