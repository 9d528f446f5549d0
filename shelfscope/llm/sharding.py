"""Deterministically shuffle rows into equal-sized shards using only built-in Spark functions.

Rows are numbered 0..n-1, and a keyed Feistel network with cycle walking (Black and Rogaway, 2002)
maps each row number to its position in the shuffled order. Position and (shard, slot) convert to
each other arithmetically, so a new epoch needs a new seed but no renumbering.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.columns import bind, unnest_columns, nest_columns
from shelfscope.scratch import stage

_FEISTEL_ROUNDS = 8
_BUCKETS_PER_TASK = 16
_MAX_BUCKET_BITS = 20


@dataclass(frozen=True)
class Permutation:
    """A pseudo-random permutation of 0..size-1, determined by ``seed``.

    The Feistel network permutes a near-square grid just large enough to cover ``size``. Cycle
    walking reapplies it to out-of-range results, which takes at most one step per unused cell.
    """

    size: int
    seed: int = 0

    def apply(self, index: Column) -> Column:
        height, width = self._grid()

        def forward_round(value: Column, round_key: Column) -> Column:
            left = _int_div(value, width)
            right = value % width
            return (
                right * height + (left + self._noise(round_key, right, height)) % height
            )

        return self._walk(index, range(_FEISTEL_ROUNDS), forward_round)

    def invert(self, position: Column) -> Column:
        height, width = self._grid()

        def inverse_round(value: Column, round_key: Column) -> Column:
            right = _int_div(value, height)
            return (
                F.pmod(value - self._noise(round_key, right, height), height) * width
                + right
            )

        return self._walk(position, range(_FEISTEL_ROUNDS)[::-1], inverse_round)

    def _grid(self) -> tuple[int, int]:
        height = math.isqrt(self.size) + 1
        return height, max(2, -(-self.size // height))

    def _noise(self, round_key: Column, half: Column, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), round_key, half), modulus
        )

    def _walk(
        self,
        start: Column,
        round_keys: range,
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        def apply_rounds(value: Column) -> Column:
            return F.aggregate(F.lit(list(round_keys)), value, round_fn)

        def cycle_walk_step(value: Column, _: Column) -> Column:
            return F.when(value < self.size, value).otherwise(apply_rounds(value))

        walk_steps = F.array_repeat(F.lit(0), math.prod(self._grid()) - self.size)
        return bind(
            apply_rounds(start.cast("long")),
            lambda value: F.when(value < self.size, value).otherwise(
                F.aggregate(walk_steps, value, cycle_walk_step)
            ),
        )


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` (a contiguous index per shard) to every row.

    Shard sizes differ by at most one row. The result depends on the seed and the set of key
    values, not on input order or partitioning. Identical texts are distributed like any others.

    Null keys are treated as ordinary values. Rows with the same key are ordered by content hash,
    and duplicate rows each get their own slot. Empty input produces empty output. The added
    columns overwrite input columns of the same name; all other columns pass through unchanged.
    """
    numbered_df, num_rows = add_row_numbers(df, key_cols)
    return reshuffle(numbered_df, num_rows, num_shards, seed)


def reshuffle(
    numbered_df: DataFrame, num_rows: int, num_shards: int, seed: int
) -> DataFrame:
    """Compute ``shard`` and ``slot`` from ``row_number`` without a Spark shuffle.

    ``numbered_df`` may be any subset of the ``num_rows`` numbered rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    permuted_df = nest_columns(
        numbered_df, position=Permutation(num_rows, seed).apply(F.col("row_number"))
    )
    position = F.col("position")
    return unnest_columns(
        permuted_df,
        shard=(position % num_shards).cast("int"),
        slot=_int_div(position, num_shards),
    )


def row_number_at(
    shard: Column, slot: Column, num_rows: int, num_shards: int, seed: int = 0
) -> Column:
    """Return the row number that `assign_shards` maps to the given shard and slot."""
    return Permutation(num_rows, seed).invert(slot * num_shards + shard)


def add_row_numbers(df: DataFrame, key_cols: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a zero-based ``row_number`` ordered by key hash; return the result and its row count.

    A first pass over the key columns counts the rows per hash bucket, then each bucket is sorted
    independently. There are at most 2^20 buckets, which bounds the broadcast of their offsets.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = min(
        _MAX_BUCKET_BITS, (_BUCKETS_PER_TASK * num_partitions).bit_length()
    )
    key_hash = F.xxhash64(*key_cols)
    bucket = F.shiftright(key_hash, 64 - bucket_bits)
    bucket_counts = df.groupBy(bucket.alias("bucket")).count()
    bucket_offset = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets_df = stage(bucket_counts.withColumn("before", bucket_offset), "offsets")
    num_rows = offsets_df.agg(F.sum("count")).first()[0] or 0

    content_hash = F.xxhash64(F.col("row").cast("string"))
    index_in_bucket = (
        F.row_number().over(Window.partitionBy("bucket").orderBy("draw", content_hash))
        - 1
    )
    numbered_df = (
        nest_columns(df, draw=key_hash, bucket=bucket)
        .withColumn("place", index_in_bucket)
        .join(F.broadcast(offsets_df), "bucket")
    )
    return (
        unnest_columns(numbered_df, row_number=F.col("before") + F.col("place")),
        num_rows,
    )


def write_shards(
    sharded_df: DataFrame, output_path: str, rows_per_file: int = 50_000
) -> None:
    """Write Parquet partitioned as ``shard=S/part=P``, sorted by slot.

    Part P holds the P-th run of ``rows_per_file`` slots. Parts are written independently, so
    writing a large shard is parallelised across many tasks.
    """
    parts_df = sharded_df.withColumn("part", _int_div(F.col("slot"), rows_per_file))
    sorted_df = parts_df.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(output_path)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
