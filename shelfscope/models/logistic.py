"""Logistic regression on a few binned features, for any number of samples.

Spark counts the samples for each combination of bins. These counts are sufficient statistics for
the fit, and their number is bounded by the bins rather than by the size of the data.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.readings import PRODUCT_DAY_KEY
from shelfscope.scratch import stage

_MAX_NEWTON_STEPS = 50


@dataclass(frozen=True)
class LogisticModel:
    """Log-odds coefficients per feature and bin; ``share`` is the positive rate in training."""

    log_odds: dict[str, list[float]]
    intercept: float
    share: float

    def probability(self) -> Column:
        """Predict the probability from the feature columns. Bins unseen in training add zero."""
        logit = F.lit(self.intercept)
        for feature, bin_log_odds in self.log_odds.items():
            coefficients = F.from_json(F.lit(json.dumps(bin_log_odds)), "array<double>")
            logit += F.zeroifnull(F.get(coefficients, F.col(feature)))
        return 1 / (1 + F.exp(-logit))


def band(value: Column, lower: int, upper: int) -> Column:
    """Round and clamp a value to a range and return its 1-based bin index; null maps to bin 0."""
    clamped = F.greatest(F.lit(lower), F.least(F.lit(upper), F.rint(value)))
    return F.when(value.isNull(), 0).otherwise(clamped.cast("int") - lower + 1)


def cross_with_flag(bins: Column, flag: Column) -> Column:
    """Cross a binned feature with a boolean flag, giving each combination its own bin."""
    return bins * 2 + flag.cast("int")


def fit_with_holdout(
    samples: DataFrame, label: str, features: Sequence[str]
) -> tuple[LogisticModel, DataFrame]:
    """Fit on the product-days that are not ``held_out``; return the model and the holdout set.

    A single pass aggregates the training samples and keeps the held-out ones as separate rows.
    """
    holdout_keys = (
        F.when(F.col("held_out"), F.col(name)).alias(name) for name in PRODUCT_DAY_KEY
    )
    aggregated = stage(
        samples.groupBy("held_out", *holdout_keys, label, *features).count(), "cases"
    )
    train_table = (
        aggregated.filter("NOT held_out").select("count", label, *features).toArrow()
    )
    if not len(train_table):
        return LogisticModel({}, 0.0, 0.5), aggregated

    train_table = train_table.sort_by(
        [(name, "ascending") for name in (*features, label)]
    )
    counts, labels, *bins = (column.to_numpy() for column in train_table.columns)
    offsets = np.cumsum([1, *(values.max() + 1 for values in bins)])
    active_indices = np.column_stack(
        [np.zeros(len(train_table), int), *map(np.add, bins, offsets)]
    )
    intercept, *log_odds = np.split(
        _fit_newton(active_indices, labels, counts), offsets[:-1]
    )
    log_odds_by_feature = {
        feature: values.tolist() for feature, values in zip(features, log_odds)
    }
    model = LogisticModel(
        log_odds_by_feature, intercept.item(), float(np.average(labels, weights=counts))
    )
    return model, aggregated.filter("held_out")


def _fit_newton(
    active_indices: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit with Newton's method; a standard normal prior (L2) shrinks rare bins toward zero.

    ``active_indices`` holds the indices of the coefficients that apply to each aggregated row.
    """
    coefficients = np.zeros(active_indices.max() + 1)
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = 1 / (1 + np.exp(-coefficients[active_indices].sum(axis=1)))
        gradient = coefficients.copy()
        hessian = np.eye(len(coefficients))
        np.add.at(
            gradient, active_indices, (counts * (probabilities - labels))[:, None]
        )
        curvature = (counts * probabilities * (1 - probabilities))[:, None, None]
        np.add.at(
            hessian, (active_indices[:, :, None], active_indices[:, None, :]), curvature
        )
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return coefficients
