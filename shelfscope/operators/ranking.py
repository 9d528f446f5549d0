"""Deduplication, top-N and row numbering that avoid shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET_BITS = 12
_WINDOW_GROUP_LIMIT_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the first row per key by ``order_by``. Tied rows must be exact duplicates.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    grouped = df.groupBy(*keys)
    if len(order_by) > 1:
        deduped_df = grouped.agg(
            F.min(F.struct(*order_by, *value_cols)).alias("row")
        ).select(*keys, "row.*")
    else:
        # Per-column aggregates allow hash aggregation; a struct would force sort aggregation.
        deduped_df = grouped.agg(
            *(
                F.min_by(name, *order_by).alias(name)
                for name in (*order_by, *value_cols)
            )
        )
    return deduped_df.select(*df.columns)


def get_top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the limit in each
    task before the shuffle, so a skewed group sends only ``n`` rows per task. For larger ``n``, the
    limit is first applied within salted buckets of each group.
    """
    conf = df.sparkSession.conf
    if n > int(conf.get(_WINDOW_GROUP_LIMIT_KEY)):
        num_buckets = int(conf.get("spark.sql.shuffle.partitions"))
        salted_window = Window.partitionBy(
            *group_cols, F.pmod(F.xxhash64(*df.columns), num_buckets)
        )
        df = df.withColumn(
            rank_col, F.row_number().over(salted_window.orderBy(*order_by))
        )
        df = df.filter(F.col(rank_col) <= n).drop(rank_col)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_random_positions(
    df: DataFrame, id_cols: Sequence[str], group_cols: Sequence[str] = (), seed: int = 0
) -> DataFrame:
    """Add ``position`` (1..n within each group, in seeded random order) and ``group_size``.

    The order depends only on the seed and ``id_cols``, which must uniquely identify a row. Rows are
    sorted within 4,096 hash buckets per group and offset by the sizes of the preceding buckets.
    """
    sort_hash = F.xxhash64(F.lit(seed), *id_cols)
    bucketed_df = df.withColumn("_bucket", F.shiftright(sort_hash, 64 - _BUCKET_BITS))
    bucket_keys = [*group_cols, "_bucket"]
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            (
                F.sum("count").over(group_window.orderBy("_bucket")) - F.col("count")
            ).alias("_offset"),
            F.sum("count").over(group_window).alias("group_size"),
        )
    )
    position_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy(sort_hash, *id_cols)
    )
    return (
        bucketed_df.withColumn("position", position_in_bucket)
        .join(offsets_df, bucket_keys)
        .withColumn("position", F.col("_offset") + F.col("position"))
        .select(*df.columns, "position", "group_size")
    )


def with_file_positions(scan_df: DataFrame, row_index: Column) -> DataFrame:
    """Add ``position`` (1..n) to a file scan, ordered by file name and then ``row_index``.

    ``row_index`` is the row's 0-based index within its file. Only one offset per file is broadcast.
    """
    df = scan_df.withColumn("_file", F.col("_metadata.file_name"))
    file_offset = F.sum("count").over(Window.orderBy("_file")) - F.col("count")
    offsets_df = (
        df.groupBy("_file").count().select("_file", file_offset.alias("_offset"))
    )
    return (
        df.withColumn("position", row_index)
        .join(F.broadcast(offsets_df), "_file")
        .select(
            *scan_df.columns,
            (F.col("_offset") + F.col("position") + 1).alias("position"),
        )
    )
