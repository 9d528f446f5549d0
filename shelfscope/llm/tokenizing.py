"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from shelfscope.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from shelfscope.llm.columns import select_keyed_texts
from shelfscope.llm.sharing import share
from shelfscope.llm.words import distinct, split_words

_REMEMBERED_IDS = 2**23
_ENCODE_BATCH_SIZE = 512
_WHITESPACE_PROBE = " One  more\ttest,\nit's 2 or 30 -- (fine)\r\n\v\f é "


def tokenize_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents into pieces of at most ``capacity`` tokens, one row per piece.

    The columns are ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian 32-bit).
    ``eos_id`` is appended to every document, so a null or empty text yields one token. Only
    documents longer than ``capacity`` are split, into full pieces and a remainder.
    ``tokenizer_path`` points to a ``tokenizers`` definition, which is only needed on the driver.
    """
    encoder = share(
        documents.sparkSession, Encoder(Path(tokenizer_path).read_text("utf-8"))
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark allocates one core per task, so avoid oversubscribing it with tokenizer threads.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for batch in rebatch_by_text_size(batches, 2**21):
            ids, offsets = encoder.value.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            doc_indices = offsets_to_parent_indices(counts_to_offsets(piece_counts))
            piece_indices = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": piece_lengths,
                    "ids": to_binary_array(
                        counts_to_offsets(piece_lengths),
                        np.insert(ids, offsets[1:], eos_id),
                    ),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return (
        select_keyed_texts(documents).drop("key").mapInArrow(tokenize_batches, schema)
    )


class Encoder:
    """Encodes texts without special tokens, caching token IDs per word where that is safe.

    Caching gives the same IDs if the tokenizer discards whitespace. The cache is reset when full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        by_text = self._encode([_WHITESPACE_PROBE])
        by_word = self._encode(_WHITESPACE_PROBE.split())
        self._drops_white_space = np.array_equal(by_text[0], by_word[0])
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the per-text offsets."""
        if not self._drops_white_space:
            return self._encode(texts.fill_null("").to_pylist())
        if len(self._ids) > _REMEMBERED_IDS:
            self._forget()
        words = split_words(texts)
        unique_indices, codes = distinct(words.hashes)
        order = np.argsort(words.hashes[unique_indices])
        unique_indices = unique_indices[order]
        hashes = words.hashes[unique_indices]
        uncached = unique_indices[
            self._hashes[np.searchsorted(self._hashes, hashes)] != hashes
        ]
        spans = zip(words.starts[uncached].tolist(), words.ends[uncached].tolist())
        self._learn(
            words.hashes[uncached],
            [words.data[start:end].decode() for start, end in spans],
        )

        entries = np.empty((len(order), 2), np.int32)
        entries[order] = self._entries[np.searchsorted(self._hashes, hashes)]
        starts = entries[:, 0][codes]
        counts = entries[:, 1][codes]
        return (
            self._ids[concat_ranges(starts, counts)],
            counts_to_offsets(counts)[words.bounds],
        )

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids, offsets = self._encode(words)
        insert_positions = np.searchsorted(self._hashes, hashes)
        entries = np.column_stack(
            [len(self._ids) + offsets[:-1], np.diff(offsets)]
        ).astype(np.int32)
        merged = np.insert(
            self._entries.view(np.int64), insert_positions, entries.view(np.int64)[:, 0]
        )
        self._hashes = np.insert(self._hashes, insert_positions, hashes)
        self._entries = merged.view(np.int32).reshape(-1, 2)
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        """Reset the cache of sorted word hashes and (start, count) entries to a single sentinel."""
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros((1, 2), np.int32)
        self._ids = np.empty(0, "<u4")

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        encoded = [
            encoding.ids
            for start in range(0, len(texts), _ENCODE_BATCH_SIZE)
            for encoding in encode(
                texts[start : start + _ENCODE_BATCH_SIZE], add_special_tokens=False
            )
        ]
        counts = np.fromiter(map(len, encoded), np.int64)
        return np.fromiter(chain.from_iterable(encoded), "<u4"), counts_to_offsets(
            counts
        )
