"""Expressions for monetary amounts, ratios and rounding.

Prices are summed as integer cents and divided once at the end, so a report does not depend on
row order or partitioning and floating-point error never decides a rounding tie.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.schemas import MONEY


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def cents(price: Column | str = "price") -> Column:
    """Convert a price to integer cents, which Spark sums about twice as fast as decimals."""
    return F.rint(_to_column(price).cast("double") * 100).cast("long")


def cents_to_decimal(
    amount_in_cents: Column | str, precision: int = MONEY.precision
) -> Column:
    """Convert integer cents to a decimal amount."""
    amount = _to_column(amount_in_cents).cast(f"decimal({precision},0)") * F.lit(
        Decimal("0.01")
    )
    return amount.cast(f"decimal({precision},2)")


def exact_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two integers to 18 decimal places, or null for a zero denominator.

    That is enough precision to round correctly to two places for any denominator below 10**16.
    """
    return F.try_divide(
        _to_column(numerator).cast("decimal(20,0)"),
        _to_column(denominator).cast("decimal(18,0)"),
    )


def exact_percent(part: Column | str, whole: Column | str) -> Column:
    """Return one integer as a percentage of another, for `round_half_up` or `round_half_even`."""
    return exact_ratio(_to_column(part) * 100, whole)


def round_half_up(value: Column, scale: int) -> Column:
    """Round with ties going away from zero: 6.25 becomes 6.3."""
    return F.round(value, scale).cast("double")


def round_half_even(value: Column, scale: int) -> Column:
    """Round with ties going to the even digit (banker's rounding): 6.25 becomes 6.2."""
    return F.bround(value, scale).cast("double")


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return an unrounded percentage, or null if ``whole`` is zero. Never returns negative zero."""
    return (
        F.try_divide(
            _to_column(part).cast("double") * 100, _to_column(whole).cast("double")
        )
        + 0.0
    )


def rounded_volatility(std: Column | str, mean: Column | str) -> Column:
    """Return the coefficient of variation as a percentage, rounded half-even to one decimal.

    A square root is inexact, so floating-point error is rounded off before ties are broken.
    """
    return round_half_even(F.round(percent(std, mean), 9), 1)


def median_of_three(first: Column, second: Column, third: Column) -> Column:
    """Return the row-wise median of three columns."""
    return F.greatest(F.least(first, second), F.least(F.greatest(first, second), third))


def null_to_false(flag: Column | str) -> Column:
    """Replace nulls in a boolean column with false."""
    return F.coalesce(_to_column(flag), F.lit(False))
