"""Bottom-k sketches of word shingles (Broder, 1997), using only built-in Spark functions.

A sketch is the sorted array of the k lowest distinct shingle hashes. The sketch of a union is the
bottom k of its parts' sketches, so texts, sites and corpora are all summarised the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.llm.columns import bind, unnest_columns, nest_columns

_SHINGLES_PER_CHUNK = 4096
# Up to this rank, Spark applies a window group limit in each task before the shuffle.
_MAX_SKETCH_SIZE = 1000


@dataclass(frozen=True)
class BottomK:
    """Build and compare sketches of ``size`` hashes. Estimation error is about 1 / sqrt(size).

    A sketch with fewer than ``size`` hashes contains the entire set, so its estimates are exact.
    """

    size: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 2 <= self.size <= _MAX_SKETCH_SIZE or self.shingle_words < 1:
            raise ValueError(
                f"a sketch has 2 to {_MAX_SKETCH_SIZE} hashes of one or more words"
            )

    def sketch(self, text: Column) -> Column:
        """Compute the sketch of a full text by merging the sketches of its chunks.

        The text is lowercased and split on whitespace. A text shorter than one shingle is treated
        as a single shingle. A text that is null or has no words produces an empty sketch.
        """
        empty_sketch = F.array().cast("array<long>")

        def sketch_words(words: Column) -> Column:
            last_start = F.greatest(F.size(words) - self.shingle_words, F.lit(0))

            def hash_shingle(start: Column) -> Column:
                return F.xxhash64(
                    *(F.get(words, start + i) for i in range(self.shingle_words))
                )

            def merge_chunk(acc: Column, chunk_start: Column) -> Column:
                starts = F.sequence(
                    chunk_start,
                    F.least(chunk_start + _SHINGLES_PER_CHUNK - 1, last_start),
                )
                return self.merge(acc, F.transform(starts, hash_shingle))

            chunk_starts = F.sequence(F.lit(0), last_start, F.lit(_SHINGLES_PER_CHUNK))
            merged = F.aggregate(chunk_starts, empty_sketch, merge_chunk)
            return F.when(F.size(words) > 0, merged).otherwise(empty_sketch)

        return bind(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), sketch_words)

    def merge(self, *sketches: Column) -> Column:
        """Merge sketches into the sketch of their union."""
        return F.slice(
            F.sort_array(F.array_distinct(F.concat(*sketches))), 1, self.size
        )

    def merge_groups(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Merge the ``sketch`` column per group. Skewed groups are distributed by hash value."""
        group = F.struct(*group_cols).alias("group")
        hashes_df = df.select(group, F.explode_outer("sketch").alias("hash")).distinct()
        rank = F.row_number().over(
            Window.partitionBy("group").orderBy(F.asc_nulls_last("hash"))
        )
        bottom_k_df = hashes_df.withColumn("rank", rank).filter(
            F.col("rank") <= self.size
        )
        merged_df = bottom_k_df.groupBy("group").agg(
            F.sort_array(F.collect_list("hash")).alias("sketch")
        )
        return merged_df.select("group.*", "sketch")

    def distinct_count(self, sketch: Column) -> Column:
        """Estimate the distinct shingle count from the fraction of hash space the sketch covers."""
        fraction = (F.get(sketch, self.size - 1).cast("double") + 2.0**63) / 2.0**64
        return F.coalesce(
            F.try_divide(F.lit(self.size - 1), fraction), F.size(sketch).cast("double")
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
        ratio = self._compare(
            left, right, lambda n_common, a, b: F.try_divide(n_common, a + b - n_common)
        )
        return F.when(F.size(left) + F.size(right) == 0, 1.0).otherwise(ratio)

    def containment(self, part: Column, whole: Column) -> Column:
        """Estimate the fraction of the shingles in ``part`` that also occur in ``whole``.

        Returns 1 if ``part`` is empty, and null if ``whole`` is so much larger that no hash of
        ``part`` falls within the range its sketch covers.
        """
        ratio = self._compare(
            part, whole, lambda n_common, n_part, _: F.try_divide(n_common, n_part)
        )
        return F.when(F.size(part) == 0, 1.0).otherwise(ratio)

    def _compare(
        self, left: Column, right: Column, ratio_fn: Callable[..., Column]
    ) -> Column:
        """Apply ``ratio_fn`` to the common and per-sketch hash counts in the range both cover."""
        kth_hashes = (F.get(sketch, self.size - 1) for sketch in (left, right))

        def compute_ratio(cutoff: Column) -> Column:
            counts = [
                F.size(F.filter(side, lambda value: value <= cutoff))
                for side in (left, right)
            ]
            return bind(
                F.size(F.array_intersect(left, right)),
                lambda n_common: ratio_fn(n_common, *counts),
            )

        return bind(F.least(*kth_hashes, F.lit(2**63 - 1)), compute_ratio)


def fingerprint_documents(
    documents: DataFrame, method: BottomK = BottomK()
) -> DataFrame:
    """Add the ``sketch`` of each full ``text`` and its estimated ``n_shingles``, without a shuffle.

    Rows are processed independently, so IDs may be null or duplicated, and identical texts get
    identical sketches. Null and empty texts get an empty sketch and zero shingles. Empty input
    produces an empty result. Existing columns with the output names are replaced.
    """
    sketched_df = nest_columns(documents, sketch=method.sketch(F.col("text")))
    sketch = F.col("sketch")
    return unnest_columns(
        sketched_df, sketch=sketch, n_shingles=method.distinct_count(sketch)
    )


def to_fingerprint(sketch: Column) -> Column:
    """Serialize a sketch to a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch produced by `to_fingerprint`."""
    hex_hashes = F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0)
    return F.transform(hex_hashes, lambda value: F.conv(value, 16, -10).cast("long"))
