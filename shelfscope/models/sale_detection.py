"""Detect sales from prices alone, for providers that omit the sale flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents
from shelfscope.models.evaluation import EvaluationResult, report
from shelfscope.models.logistic import band, cross_with_flag, fit_with_holdout
from shelfscope.operators.series import date_window, latest_date
from shelfscope.operators.star import StarSchema
from shelfscope.scratch import stage

_BASELINE_WINDOW_FACTS = 28
_BAND_WIDTH, _BANDS = 0.02, 25


def sale_scores(star: StarSchema, test_days: int = 14) -> EvaluationResult:
    """Predict ``sale_score`` for each fact in the last ``test_days`` days, trained on earlier flags.

    Only facts with a positive price and list price are included. The ``auc`` metric is the
    probability that an on-sale fact scores higher than one that is not on sale.
    """
    price = F.col("cents")
    prev_price = F.col("previous")

    def bucketize_log_ratio(reference_price: Column) -> Column:
        return band(F.log(price / reference_price) / _BAND_WIDTH, -_BANDS, _BANDS)

    features = {
        "against_list": bucketize_log_ratio(cents("list_price")),
        "against_previous": bucketize_log_ratio(prev_price),
        "against_usual": cross_with_flag(
            bucketize_log_ratio(F.col("usual")), price.eqNullSafe(prev_price)
        ),
    }
    # The baseline is the rolling maximum. It must hold for two consecutive facts to exclude outliers.
    baseline = F.max(F.least(price, prev_price)).over(
        date_window().rowsBetween(-_BASELINE_WINDOW_FACTS, 0)
    )
    prices_df = (
        star.facts.filter(F.col("price") > 0)
        .withColumn("cents", cents())
        .withColumn("previous", F.lag(price).over(date_window()))
        .withColumn("usual", baseline)
        .withColumn(
            "held_out", F.datediff(latest_date(star.facts), "date_id") < test_days
        )
    )
    features_df = (
        star.with_product(prices_df)
        .filter(F.col("list_price") > 0)
        .withColumns(features)
    )
    model, test_df = fit_with_holdout(features_df, "on_sale", list(features))

    score = model.probability().alias("sale_score")
    scores_df = stage(
        star.with_product(test_df).select("sku", "date_id", "on_sale", score), "scores"
    )
    return report(
        "sale-scores",
        scores_df,
        {"auc": _area_under_curve(scores_df), "baseline_auc": 0.5},
    )


def _area_under_curve(scores_df: DataFrame) -> float | None:
    """Compute ROC AUC, counting ties as half.

    The unpartitioned window runs over distinct scores, which are few because features are bucketed.
    """
    positives, negatives = F.col("on"), F.col("off")
    counts_df = scores_df.groupBy("sale_score").agg(
        F.count_if("on_sale").cast("double").alias("on"),
        F.count_if(~F.col("on_sale")).cast("double").alias("off"),
    )
    negatives_below = (
        F.sum(negatives).over(Window.orderBy("sale_score")) - negatives / 2
    )
    concordant_df = counts_df.withColumn("wins", positives * negatives_below)
    return concordant_df.agg(
        F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives))
    ).first()[0]
