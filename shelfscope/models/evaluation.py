"""Compute and log evaluation metrics for model predictions."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfscope.scratch import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and metrics. A metric is `None` if there was no data to evaluate."""

    predictions: DataFrame
    metrics: dict[str, Any]


def evaluate(
    model_name: str, predictions: DataFrame, **metrics: Column
) -> EvaluationResult:
    """Materialize the predictions, compute the aggregate ``metrics`` in that pass and log them.

    Columns prefixed with an underscore are only used for metrics and are dropped from the output.
    """
    observation = Observation()
    observed_df = predictions.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    output_columns = [name for name in predictions.columns if not name.startswith("_")]
    return report(
        model_name,
        stage(observed_df.select(*output_columns), model_name),
        observation.get,
    )


def report(
    model_name: str, predictions: DataFrame, metrics: dict[str, Any]
) -> EvaluationResult:
    """Log precomputed metrics and return them with the predictions."""
    log.info("%s: %s", model_name, metrics)
    return EvaluationResult(predictions, metrics)


def mean_abs_log_error(predicted: Column, actual: Column) -> Column:
    """Return an aggregate for the mean absolute log error over rows with a positive ``actual``."""
    return F.avg(F.abs(F.log(predicted) - F.log(actual)))
