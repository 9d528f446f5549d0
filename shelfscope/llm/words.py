"""Vectorized word splitting and hashing for text batches, without a Python object per word."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfscope.llm.batches import counts_to_offsets, concat_ranges

WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``i`` is ``data[starts[i]:ends[i]]``; ``bounds`` holds each text's word offsets."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts on ASCII ``separators``, always including the space. Null texts have no words."""
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    translation_table = bytes.maketrans(separators, b" " * len(separators))
    data = b" ".join([b"", *encoded, b""]).translate(translation_table)
    in_word = np.frombuffer(data, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_starts = counts_to_offsets(np.array([len(text) + 1 for text in encoded]))
    hashes = hash_spans(data, starts, ends - starts)
    return Words(data, starts, ends, hashes, np.searchsorted(starts, text_starts))


def split_lowercase_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    return split_words(pc.utf8_lower(texts), separators)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def salted_hash(values: np.ndarray, salt: int | np.ndarray) -> np.ndarray:
    """Hash 64-bit values, with each salt selecting an independent hash function."""
    return mix64(
        values.view(np.uint64) + np.atleast_1d(salt).astype(np.uint64) * _GOLDEN
    )


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading eight bytes at a time."""
    chunks = np.ndarray((len(data) + 1,), "<u8", data + bytes(8), strides=(1,))
    hashes = salted_hash(
        chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)], lengths
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        byte_offsets = 8 * concat_ranges(1, tail_counts)
        remaining = np.repeat(lengths[long_spans], tail_counts) - byte_offsets
        tail_chunks = (
            chunks[np.repeat(starts[long_spans], tail_counts) + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            salted_hash(tail_chunks, remaining), counts_to_offsets(tail_counts)[:-1]
        )
    return hashes


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` words, including those that cross text boundaries."""
    num_ngrams = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for shift in range(1, size):
        ngram_hashes *= _GOLDEN
        ngram_hashes += hashes[shift : shift + num_ngrams]
    return mix64(ngram_hashes)


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize hashes, returning one index per distinct value and the code of every element."""
    codes, uniques = pd.factorize(hashes)
    unique_indices = np.empty(len(uniques), np.int64)
    unique_indices[codes] = np.arange(len(hashes))
    return unique_indices, codes
