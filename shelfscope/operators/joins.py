"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.execution import estimate_size_bytes
from shelfscope.scratch import stage

# A table this small is not worth a shuffle, even when automatic broadcasts are disabled.
ALWAYS_BROADCAST_BYTES = 16 * 2**10
# High-cardinality columns. Deriving the salt from just one preserves column pruning for the rest.
_ID_COLUMNS = ("seq", "product_id", "sku")


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join possibly skewed ``rows`` to ``lookup_df``; ``how`` is inner, left, left_semi or left_anti.

    If the lookup passes `fits_broadcast`, it is broadcast to avoid shuffling ``rows``. Otherwise a
    salted shuffle join spreads each hot key over several tasks.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup_df):
        return rows.join(F.broadcast(lookup_df), join_keys, how)
    return _salted_join(rows, lookup_df, join_keys, how)


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize a derived lookup if its size estimate would prevent a broadcast.

    Spark estimates the size of an aggregate or filter from its input, which may be far larger than
    the result. Writing the lookup out lets `lookup_join` choose a strategy from its actual size.
    """
    return lookup_df if fits_broadcast(lookup_df) else stage(lookup_df, "lookup")


def fits_broadcast(frame: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        frame.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(frame) <= max(threshold, ALWAYS_BROADCAST_BYTES)


def _salted_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with salting, splitting each hot key into buckets of a quarter of a shuffle partition.

    Fewer than four keys per partition can exceed that size, which bounds the broadcast hot-key list.
    The salt is a hash of the row, so partitioning is deterministic across task retries. Exact
    duplicates share a salt; adaptive query execution splits any partition that they skew.
    """
    total_buckets = 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Equal values of different types hash differently, so cast both sides to the left side's types.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dict(rows.dtypes)[key]) for key in join_keys)
    )
    key_counts_df = rows.groupBy(key_hash.alias("_key_hash")).count()
    key_fraction = F.col("count") / key_counts_df.agg(F.sum("count")).scalar()
    hot_keys_df = key_counts_df.select(
        "_key_hash", F.ceil(key_fraction * total_buckets).alias("_slices")
    ).filter(F.col("_slices") > 1)

    def with_bucket_count(frame: DataFrame) -> DataFrame:
        hashed_df = frame.withColumn("_key_hash", key_hash)
        return hashed_df.join(F.broadcast(hot_keys_df), "_key_hash", "left").drop(
            "_key_hash"
        )

    id_cols = [
        name for name in _ID_COLUMNS if name in rows.columns and name not in join_keys
    ]
    row_hash = F.xxhash64(*(id_cols[:1] or rows.columns))
    num_buckets = F.coalesce("_slices", F.lit(1))
    salted_df = with_bucket_count(rows).withColumn(
        "_salt", F.pmod(row_hash, num_buckets)
    )
    replicated_df = with_bucket_count(lookup_df).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return (
        salted_df.drop("_slices")
        .join(replicated_df.drop("_slices"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )
