"""A size-bounded Bloom filter for dropping unmatched rows before a join."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.sharing import share

MOST_CELLS = 2**22
_HASH_BIT_OFFSETS = (40, 46, 52, 58)


class BloomFilter(NamedTuple):
    """A blocked Bloom filter in which each hash sets four bits of one 64-bit cell.

    Overfilling the filter only raises the false positive rate.
    """

    cells: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = reduce(
            np.bitwise_or,
            (1 << ((hashes >> offset) & 63) for offset in _HASH_BIT_OFFSETS),
        )
        return self.cells[hashes & (len(self.cells) - 1)] & masks == masks


def build_bloom_filter(hashes_df: DataFrame, count: int) -> BloomFilter:
    """Build a filter of at most 32 MB from a single column of about ``count`` 64-bit hashes."""
    cells = np.zeros(min(MOST_CELLS, 1 << count.bit_length()), np.int64)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {offset}) & 63))"
        for offset in _HASH_BIT_OFFSETS
    )
    populated_cells = (
        hashes_df.toDF("hash")
        .groupBy(F.col("hash").bitwiseAND(len(cells) - 1).alias("cell"))
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
    return BloomFilter(cells)


def build_bloom_predicate(df: DataFrame, column: str) -> Column:
    """Build a predicate matching every value of ``column`` in ``df``, with few false positives."""
    bloom_filter = build_bloom_filter(df.select(F.xxhash64(column)), df.count())
    shared_filter = share(df.sparkSession, bloom_filter)

    @F.arrow_udf("boolean")
    def may_hold(hashes: pa.Array) -> pa.Array:
        return pa.array(shared_filter.value.may_hold(hashes.to_numpy()))

    # Mark the UDF nondeterministic so the filter stays below the shuffle and the optimizer does
    # not copy it to the other side of a join.
    return may_hold.asNondeterministic()(F.xxhash64(column))
