"""Predict a day ahead which products will be out of stock."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.models.evaluation import EvaluationResult, evaluate
from shelfscope.models.logistic import band, cross_with_flag, fit_with_holdout
from shelfscope.operators.series import date_window, latest_date
from shelfscope.operators.star import StarSchema

_BRAND_BUCKETS = 256


def stockout_risk(star: StarSchema, test_days: int = 14) -> EvaluationResult:
    """Predict ``risk`` for each fact in the last ``test_days`` days, trained on earlier days.

    A fact is included only if its product also has one for the previous day. Reports mean squared
    error, with a baseline that always predicts the training stock-out rate.
    """
    base_features = {
        "was_on_sale": F.col("was_on_sale").cast("int"),
        "days_in_state": band(F.log2("days_in_state"), 0, 6),
        "change_rate": band(2 * F.log2("change_rate"), -16, 0),
        "brand": F.pmod("brand_id", F.lit(_BRAND_BUCKETS)).cast("int"),
    }
    # Going and staying out of stock have different causes, so each state gets its own coefficients.
    features = {
        name: cross_with_flag(feature, F.col("was_out"))
        for name, feature in base_features.items()
    }
    is_holdout = F.datediff(latest_date(star.facts), "date_id") < test_days
    features_df = star.with_product(_build_features(star.facts)).withColumns(
        {**features, "held_out": is_holdout}
    )
    model, test_df = fit_with_holdout(features_df, "out_of_stock", list(features))

    risk = model.probability().alias("risk")
    label = F.col("out_of_stock").cast("double")
    return evaluate(
        "stockout-risk",
        star.with_product(test_df).select("sku", "date_id", "out_of_stock", risk),
        error=F.avg((F.col("risk") - label) ** 2),
        baseline_error=F.avg((model.share - label) ** 2),
    )


def _build_features(facts_df: DataFrame) -> DataFrame:
    """Add lagged features to each fact, using only data available as of the previous day."""
    history_window = date_window().rowsBetween(Window.unboundedPreceding, -1)
    is_out = F.col("out_of_stock")
    was_out = F.col("was_out")

    def transition_rate(state: Column) -> Column:
        transitions = F.count_if(state & (is_out != was_out)).over(history_window)
        return (transitions + 0.5) / (F.count_if(state).over(history_window) + 2)

    change_rate = F.when(was_out, transition_rate(was_out)).otherwise(
        transition_rate(~was_out)
    )
    state_start_date = F.max(F.when(is_out != was_out, F.col("date_id"))).over(
        history_window
    )
    return (
        facts_df.withColumn("out_of_stock", ~F.col("in_stock"))
        .withColumn("was_out", F.lag(is_out).over(date_window()))
        .withColumns(
            {
                "days_since": F.datediff(
                    "date_id", F.lag("date_id").over(date_window())
                ),
                "was_on_sale": F.lag("on_sale").over(date_window()),
                "days_in_state": F.datediff("date_id", state_start_date),
                "change_rate": change_rate,
            }
        )
        .filter(F.col("days_since") == 1)
    )
