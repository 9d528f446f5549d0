"""Detect benchmark passages in training documents by winnowing (Schleimer et al., 2003).

The fingerprint of a window of words is its k-gram with the lowest hash. Identical windows select
the same k-gram, so joining documents and benchmark items on fingerprint finds every shared window.
Each fingerprint stores its surrounding words, and a match is extended as far as those words agree.
The texts are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.batches import (
    counts_to_offsets,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from shelfscope.llm.bloom import BloomFilter, build_bloom_filter
from shelfscope.llm.columns import (
    spans_to_positions,
    document_key,
    select_keyed_texts,
    positions_to_spans,
    unnest_columns,
    nest_columns,
    make_span,
)
from shelfscope.llm.sharing import share
from shelfscope.llm.words import (
    NOT_ALPHANUMERIC,
    Words,
    hash_ngrams,
    salted_hash,
    split_words,
)
from shelfscope.scratch import stage

_FINGERPRINT_SCHEMA = "fingerprint long, window int, start int, end int, before array<long>, after array<long>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Find where each document matches ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. An item shorter than ``window`` matches only
    if it occurs in full. Words are runs of ASCII letters, digits and non-ASCII characters, with
    A to Z lowercased. ``gram`` controls how many fingerprints are kept and never affects the result.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``spans`` (merged,
    zero-based, end-exclusive word ranges) and the sorted, distinct ``item_ids``.

    Null and empty texts have no words, in either input. Each document row produces one output row,
    even if its ID is null or duplicated. An item with a null ID still matches but is omitted from
    ``item_ids``. An empty benchmark matches nothing, empty ``documents`` produce an empty result,
    and extra columns are ignored.
    """
    scanned_df, matches_df = _scan_and_match(documents, benchmark, window, gram)
    positions = F.coalesce("positions", F.array())
    return scanned_df.join(matches_df, "key", "left").select(
        "doc_id",
        "n_words",
        F.size(positions).cast("long").alias("n_hit"),
        positions_to_spans(positions).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = 10, gram: int = 6
) -> DataFrame:
    """Drop documents in which `find_contamination` finds a match, preserving all columns."""
    _, matches_df = _scan_and_match(documents, benchmark, window, gram)
    # Materialize the keys so that Spark knows their size and can broadcast them if they are small.
    contaminated_keys = stage(matches_df.select("key"), "contaminated")
    return unnest_columns(
        nest_columns(documents, key=document_key()).join(
            contaminated_keys, "key", "left_anti"
        )
    )


def winnow(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of each n-gram with the minimum hash in some window of a text.

    N-grams are ``gram`` words long and windows are ``window`` words long.
    """
    ngram_hashes = hash_ngrams(words.hashes, gram)
    text_indices = offsets_to_parent_indices(words.bounds)
    n_windows = max(len(text_indices) - window + 1, 0)
    shifts = range(window - gram + 1)
    min_hashes = ngram_hashes[:n_windows].copy()
    for shift in shifts[1:]:
        np.minimum(min_hashes, ngram_hashes[shift : shift + n_windows], out=min_hashes)
    in_same_text = text_indices[:n_windows] == text_indices[window - 1 :]
    selected = np.zeros(len(ngram_hashes), bool)
    for shift in shifts:
        selected[shift : shift + n_windows] |= in_same_text & (
            ngram_hashes[shift : shift + n_windows] == min_hashes
        )
    positions = np.flatnonzero(selected)
    return positions, ngram_hashes[positions]


def _scan_and_match(
    documents: DataFrame, benchmark: DataFrame, window: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the scanned documents and their benchmark matches.

    The first DataFrame has one row per input row. The second has the ``positions`` and ``item_ids``
    for each ``key`` with at least one match.
    """
    if not 1 <= gram <= window:
        raise ValueError("gram must lie between 1 and window")
    item_fingerprints = stage(
        _fingerprint_benchmark(benchmark, window, gram), "item-marks"
    )
    count, window_sizes = item_fingerprints.agg(
        F.count("*"), F.collect_set("window")
    ).first()
    bloom_filter = build_bloom_filter(item_fingerprints.select("fingerprint"), count)
    scanned_df = stage(
        _fingerprint_documents(documents, window_sizes or [window], gram, bloom_filter),
        "document-marks",
    )

    # Both join sides are read directly from storage, so AQE can split skewed fingerprints.
    doc_fingerprints = scanned_df.select("key", F.inline("marks"))
    candidates_df = doc_fingerprints.alias("own").join(
        item_fingerprints.alias("item"), ["fingerprint", "window"]
    )
    start = F.col("start") - _count_matching_words("before")
    end = F.col("end") + _count_matching_words("after")
    matches_df = (
        candidates_df.filter(end - start >= F.col("window"))
        .groupBy("key")
        .agg(
            spans_to_positions(F.collect_set(make_span(start, end))).alias("positions"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return scanned_df.drop("marks"), matches_df


def _count_matching_words(side: str) -> Column:
    """Count the matching words on one side of a shared fingerprint, up to the first mismatch."""
    is_equal = F.zip_with(
        f"own.{side}",
        f"item.{side}",
        lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
    )
    return (F.array_position(F.array_append(is_equal, False), False) - 1).cast("int")


def _fingerprint_benchmark(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Compute each item's distinct fingerprints, capping the window at the item's length."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            window_sizes = np.minimum(np.diff(_tokenize_batch(batch).bounds), window)
            for window_size in np.unique(window_sizes[window_sizes > 0]).tolist():
                items = batch.filter(window_sizes == window_size)
                text_indices, fingerprints = _extract_fingerprints(
                    _tokenize_batch(items), window_size, gram
                )
                yield fingerprints.append_column(
                    "item_id", items["item_id"].take(text_indices)
                )

    items_df = benchmark.select("item_id", F.col("text").cast("string").alias("text"))
    fingerprints_df = items_df.mapInArrow(
        fingerprint_batches, f"{_FINGERPRINT_SCHEMA}, item_id {items_df.dtypes[0][1]}"
    )
    return fingerprints_df.drop("start", "end").distinct()


def _fingerprint_documents(
    documents: DataFrame, window_sizes: list[int], gram: int, bloom_filter: BloomFilter
) -> DataFrame:
    """Compute each document's word count and the fingerprints that pass the benchmark's filter."""
    shared_filter = share(documents.sparkSession, bloom_filter)

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            words = _tokenize_batch(batch)
            extracted = [
                _extract_fingerprints(words, window, gram, shared_filter.value)
                for window in window_sizes
            ]
            text_indices = np.concatenate([indices for indices, _ in extracted])
            fingerprints = pa.concat_batches(
                [records for _, records in extracted]
            ).take(np.argsort(text_indices))
            offsets = counts_to_offsets(np.bincount(text_indices, minlength=len(batch)))
            with_counts = batch.drop_columns("text").append_column(
                "n_words", pa.array(np.diff(words.bounds))
            )
            yield with_counts.append_column(
                "marks", to_list_array(offsets, fingerprints.to_struct_array())
            )

    texts_df = select_keyed_texts(documents)
    schema = f"{texts_df.drop('text').schema.toDDL()}, n_words long, marks array<struct<{_FINGERPRINT_SCHEMA}>>"
    return texts_df.mapInArrow(fingerprint_batches, schema)


def _tokenize_batch(batch: pa.RecordBatch) -> Words:
    return split_words(pc.ascii_lower(batch["text"]), NOT_ALPHANUMERIC)


def _extract_fingerprints(
    words: Words, window: int, gram: int, bloom_filter: BloomFilter | None = None
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Return the text index and a record for each fingerprint.

    A record holds the fingerprint's position and enough context to cover any window containing it.
    """
    gram = min(gram, window)
    positions, hashes = winnow(words, window, gram)
    fingerprints = salted_hash(hashes, window).view(np.int64)
    if bloom_filter is not None:
        is_candidate = bloom_filter.may_hold(fingerprints)
        positions = positions[is_candidate]
        fingerprints = fingerprints[is_candidate]
    text_indices = np.searchsorted(words.bounds, positions, "right") - 1
    starts = positions - words.bounds[text_indices]

    def extract_context(
        first_positions: np.ndarray, n_available: np.ndarray, step: int
    ) -> pa.ListArray:
        counts = np.minimum(n_available, window - gram)
        word_indices = np.repeat(first_positions, counts) + step * concat_ranges(
            0, counts
        )
        return to_list_array(
            counts_to_offsets(counts), words.hashes[word_indices].view(np.int64)
        )

    columns = {
        "fingerprint": fingerprints,
        "window": np.full(len(starts), window, np.int32),
        "start": starts.astype(np.int32),
        "end": (starts + gram).astype(np.int32),
        "before": extract_context(positions - 1, starts, -1),
        "after": extract_context(
            positions + gram, words.bounds[text_indices + 1] - positions - gram, 1
        ),
    }
    return text_indices, pa.record_batch(columns)
