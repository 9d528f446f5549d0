"""Vectorized change point detection for many short series, using binary segmentation."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_segment_starts(
    values: np.ndarray, lengths: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Return the indices of the series starts and change points in concatenated series.

    Each segment is split where the means of its two parts differ most, in standard errors assuming
    unit variance. Splitting repeats while that statistic exceeds the series' ``thresholds`` entry.
    """
    starts = np.cumsum(lengths) - lengths
    indices = np.arange(len(values))
    threshold = np.repeat(thresholds, lengths)
    while True:
        sizes = np.diff(starts, append=len(values))
        centered = values - np.repeat(np.add.reduceat(values, starts) / sizes, sizes)
        left_size = indices - np.repeat(starts, sizes)
        segment_size = np.repeat(sizes, sizes)
        abs_cusum = np.abs(np.cumsum(centered) - centered) * (left_size > 0)
        statistic = abs_cusum * np.sqrt(
            segment_size / np.maximum(left_size * (segment_size - left_size), 1)
        )
        is_segment_max = statistic == np.repeat(
            np.maximum.reduceat(statistic, starts), sizes
        )
        splits = np.flatnonzero(is_segment_max & (statistic > threshold))
        if not len(splits):
            return starts
        starts = np.union1d(starts, splits)
