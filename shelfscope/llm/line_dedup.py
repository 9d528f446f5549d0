"""Deduplicate runs of lines across a corpus, using only built-in Spark functions.

Every sliding window of consecutive lines is hashed, and one aggregation finds the first occurrence
of each in the corpus. Each document is joined with the indices of its first occurrences, so all its
other windows are duplicates. The window hash is never a join key, and partial aggregation reduces a
very frequent window to one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.columns import (
    bind,
    prevent_inlining,
    spans_to_positions,
    document_key,
    positions_to_spans,
    unnest_columns,
    make_span,
    nest_columns_except_text,
)

_TRIM_CHARS = " \t\r"


def remove_repeated_lines(documents: DataFrame, window: int = 3) -> DataFrame:
    """Remove from ``text`` all but the first occurrence of any ``window`` consecutive lines.

    Keeps every row and adds ``n_lines`` (the original line count), ``n_removed`` (the number of
    lines removed) and ``removed_spans`` (their merged, zero-based, end-exclusive ranges).
    Occurrences are ordered by ``doc_id``, then by position in the text. Lines are compared after
    trimming spaces, tabs and carriage returns. Windows skip blank lines, which are removed only
    when they lie inside a duplicate window.

    A null text stays null and has no lines; a text with fewer than ``window`` non-blank lines is
    unchanged. Null ids sort last, and texts that share an id are ordered by their hash. Rows with
    the same id and text are one document and get the same result. Empty input gives empty output.
    The result columns overwrite input columns of the same name, and all other columns pass through.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    lines, removed = F.col("lines"), F.col("removed")
    duplicate_spans = _find_duplicate_spans(lines, F.col("firsts"), window)
    rows = nest_columns_except_text(documents, key=document_key())
    annotated = (
        rows.join(_find_first_occurrences(documents, window), "key", "left")
        .withColumn("lines", prevent_inlining(_split_lines(F.col("text"))))
        .withColumn("removed", prevent_inlining(spans_to_positions(duplicate_spans)))
    )
    retained_indices = F.array_except(_index_range(F.size(lines)), removed)
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: lines[i]), "\n"
    )
    return unnest_columns(
        annotated,
        text=F.when(F.size(removed) > 0, deduplicated_text).otherwise(F.col("text")),
        n_lines=F.size(lines).cast("long"),
        n_removed=F.size(removed).cast("long"),
        removed_spans=positions_to_spans(removed),
    )


def _find_first_occurrences(documents: DataFrame, window: int) -> DataFrame:
    """Return ``firsts`` per document ``key``: the indices of its windows that are first occurrences."""
    hashes = _hash_windows(_split_lines(F.col("text")), window)
    keyed_texts = documents.select(document_key().alias("key"), "text")
    windows = keyed_texts.select("key", F.posexplode(hashes).alias("number", "hash"))
    first_occurrences = windows.groupBy("hash.high", "hash.low").agg(
        F.min(F.struct("key", "number")).alias("first")
    )
    return first_occurrences.groupBy("first.key").agg(
        F.collect_list("first.number").alias("firsts")
    )


def _hash_windows(lines: Column, window: int) -> Column:
    """Hash each window of non-blank lines to 128 bits, as 64 would collide in a large corpus."""

    def hash_all_windows(line_hashes: Column) -> Column:
        def hash_window(start: Column) -> Column:
            window_lines = [line_hashes[start + shift] for shift in range(window)]
            high = F.xxhash64(*window_lines)
            low = F.xxhash64(F.lit(1), *window_lines)
            return F.struct(high.alias("high"), low.alias("low"))

        return F.transform(_index_range(F.size(line_hashes) - window + 1), hash_window)

    non_blank_lines = F.filter(F.transform(lines, _trim_line), lambda line: line != "")
    return bind(
        F.transform(non_blank_lines, lambda line: F.xxhash64(line)), hash_all_windows
    )


def _find_duplicate_spans(lines: Column, first_indices: Column, window: int) -> Column:
    """Return the span of lines covered by each window that is not in ``first_indices``."""

    def build_spans(non_blank_indices: Column) -> Column:
        duplicates = F.array_except(
            _index_range(F.size(non_blank_indices) - window + 1),
            F.coalesce(first_indices, F.array()),
        )
        return F.transform(
            duplicates,
            lambda i: make_span(
                non_blank_indices[i], non_blank_indices[i + window - 1] + 1
            ),
        )

    return bind(
        F.filter(_index_range(F.size(lines)), lambda i: _trim_line(lines[i]) != ""),
        build_spans,
    )


def _split_lines(text: Column) -> Column:
    return F.coalesce(F.split(text, "\n"), F.array())


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(_TRIM_CHARS))


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())
