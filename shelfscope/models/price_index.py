"""Compute a daily price index by regressing log price on product and date fixed effects.

Demeaning log prices by product leaves normal equations with one unknown per date, which are solved
with matrix-free conjugate gradient. The facts are shuffled once; each iteration then reads only the
distinct sets of days on which products were observed and returns one sum per date.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.measures import cents
from shelfscope.operators.star import StarSchema
from shelfscope.scratch import staged

_RELATIVE_TOLERANCE = 1e-12
_SPARE_STEPS = 50

AveragingOperator = Callable[[np.ndarray], np.ndarray]


def compute_fixed_effects_index(star: StarSchema) -> DataFrame:
    """Return the least-squares index for each date with a positive price, starting at 100.

    The index is null for dates not connected to the first date through a chain of shared products.
    Raises `ArithmeticError` if the solver does not converge.
    """
    fact = F.struct(
        F.unix_date("date_id").alias("day"), F.log(cents()).alias("log_price")
    )
    by_product = star.facts.filter(F.col("price") > 0).groupBy("product_id")
    histories_df = by_product.agg(
        F.sort_array(F.collect_list(fact)).alias("facts"),
        F.avg(F.log(cents())).alias("mean"),
    )
    with staged(histories_df.drop("product_id"), "histories") as histories_df:
        demeaned_sum = F.sum(F.col("log_price") - F.col("mean")).alias("centred")
        by_day = histories_df.select("mean", F.inline("facts")).groupBy("day")
        daily_stats = (
            by_day.agg(F.count("*").alias("observations"), demeaned_sum)
            .toArrow()
            .sort_by("day")
        )
        days, counts, sums = (column.to_numpy() for column in daily_stats.columns)
        index, connected = np.zeros(0), np.zeros(0, bool)
        if len(days):
            day_sets_df = histories_df.groupBy(F.col("facts.day").alias("days")).count()
            with staged(day_sets_df, "days") as day_sets_df:
                averaging_op = _build_averaging_operator(day_sets_df, days)
                connected = _find_connected_dates(averaging_op, len(days))
                effects = _solve_date_effects(
                    averaging_op, counts, sums * connected, connected
                )
            index = 100 * np.exp(effects - effects[0])
    result = {
        "date_id": daily_stats["day"].cast(pa.date32()),
        "observations": counts,
        "price_index": pa.array(index, mask=~connected),
    }
    return star.facts.sparkSession.createDataFrame(pa.table(result))


def _build_averaging_operator(
    day_sets_df: DataFrame, days: np.ndarray
) -> AveragingOperator:
    """Build an operator that averages per-date values by product, then sums the means by date."""

    def apply(values: np.ndarray) -> np.ndarray:
        dense_values = np.zeros(days[-1] - days[0] + 1)
        dense_values[days - days[0]] = values
        lookup = F.split(F.lit(" ".join(map(repr, dense_values.tolist()))), " ").cast(
            "array<double>"
        )

        def add_day_value(acc: Column, day: Column) -> Column:
            return acc + lookup[day - int(days[0])]

        weight = (
            F.aggregate("days", F.lit(0.0), add_day_value)
            * F.col("count")
            / F.size("days")
        )
        exploded_df = day_sets_df.withColumn("weight", weight).withColumn(
            "day", F.explode("days")
        )
        return (
            exploded_df.groupBy("day")
            .sum("weight")
            .toArrow()
            .sort_by("day")[1]
            .to_numpy()
        )

    return apply


def _find_connected_dates(averaging_op: AveragingOperator, size: int) -> np.ndarray:
    connected = np.arange(size) == 0
    while not connected.all():
        reachable = averaging_op(connected) > 0
        if (reachable == connected).all():
            break
        connected = reachable
    return connected


def _solve_date_effects(
    averaging_op: AveragingOperator,
    counts: np.ndarray,
    sums: np.ndarray,
    connected: np.ndarray,
) -> np.ndarray:
    """Solve for the connected dates' effects, up to a constant, preconditioned by fact counts."""

    def demean(residuals: np.ndarray) -> np.ndarray:
        """Force residuals to sum to zero, since no iteration can remove rounding drift in the sum."""
        return residuals - connected * residuals[connected].mean()

    effects, residuals = np.zeros(len(sums)), demean(sums)
    direction = residuals / counts
    error = initial_error = residuals @ direction
    for _ in range(2 * len(sums) + _SPARE_STEPS):
        if error <= initial_error * _RELATIVE_TOLERANCE**2:
            return effects
        matvec = counts * direction - averaging_op(direction)
        step_size = error / (direction @ matvec)
        effects, residuals = effects + step_size * direction, demean(
            residuals - step_size * matvec
        )
        error, previous_error = residuals @ (residuals / counts), error
        direction = residuals / counts + direction * error / previous_error
    raise ArithmeticError(
        f"the index did not converge: residual {np.sqrt(error / initial_error):.1e}"
    )
