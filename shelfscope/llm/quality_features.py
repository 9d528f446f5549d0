"""Feature extraction for the quality classifier, applied to batches of full texts."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfscope.llm.batches import offsets_to_parent_indices
from shelfscope.llm.words import (
    NOT_ALPHANUMERIC,
    hash_ngrams,
    hash_spans,
    split_lowercase_words,
    mix64,
)

WORD_BITS = 20
_LOG_ODDS_THRESHOLDS = (0.5, 1.5, 2.5)
# Prefix lengths in bytes. Prefixes act as stems to match a word's inflected and compound forms.
_STEM_SIZES = (4, 6)
_CHARACTER_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,",
    string.punctuation.encode().translate(None, b".,"),
    b"\n",
)


class TextFeatures(NamedTuple):
    """Features for a batch of texts.

    ``shape`` has one row of statistics per text, ``words`` holds each text's distinct hashed words
    and stems, and ``owners`` gives the text index of each entry in ``words``.
    """

    shape: np.ndarray
    words: np.ndarray
    owners: np.ndarray

    def with_word_odds(self, log_odds: np.ndarray) -> np.ndarray:
        """Return ``shape`` plus word log odds aggregates that are sensitive to one strong word."""
        num_texts, columns = len(self.shape), [self.shape]
        for signed_odds in (log_odds, -log_odds):
            positive_indices = np.flatnonzero(signed_odds > 0)
            text_indices, scores, max_scores = (
                self.owners[positive_indices],
                signed_odds[positive_indices],
                np.zeros(num_texts),
            )
            np.maximum.at(max_scores, text_indices, scores)
            excesses = (
                np.maximum(scores - threshold, 0) for threshold in _LOG_ODDS_THRESHOLDS
            )
            columns += [
                max_scores,
                *(np.log1p(np.bincount(text_indices, e, num_texts)) for e in excesses),
            ]
        return np.column_stack(columns)


def extract_text_features(texts: pa.Array) -> TextFeatures:
    """Extract hashed terms and per-text statistics.

    The statistics cover word count, word length, three repetition rates and character class ratios.
    """
    words = split_lowercase_words(texts, NOT_ALPHANUMERIC)
    num_texts = len(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_counts = np.diff(words.bounds)

    def rate_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, num_texts) / (word_counts + 10)

    term_keys, is_first_term = _sort_hashes_by_text(
        text_indices, words.hashes, WORD_BITS
    )
    in_same_text = text_indices[:-2] == text_indices[2:]
    trigram_keys, is_first_trigram = _sort_hashes_by_text(
        text_indices[2:][in_same_text], hash_ngrams(words.hashes, 3)[in_same_text], 40
    )
    repeats_previous = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    encoded = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    char_class_ratios = [
        [
            (len(text) - len(text.translate(None, char_class))) / (len(text) + 50)
            for text in encoded
        ]
        for char_class in _CHARACTER_CLASSES
    ]
    stats = [
        np.log1p(word_counts),
        rate_per_word(text_indices, np.minimum(words.ends - words.starts, 30) - 5),
        rate_per_word(term_keys[~is_first_term] >> WORD_BITS),
        rate_per_word(trigram_keys[~is_first_trigram] >> 40),
        rate_per_word(text_indices[1:][repeats_previous]),
        *char_class_ratios,
    ]
    terms = [term_keys[is_first_term]]
    for stem_size in _STEM_SIZES:
        long_words = np.flatnonzero(words.ends - words.starts > stem_size)
        stems = mix64(
            hash_spans(
                words.data,
                words.starts[long_words],
                np.full(len(long_words), stem_size),
            )
        )
        term_keys, is_first_term = _sort_hashes_by_text(
            text_indices[long_words], stems, WORD_BITS
        )
        terms.append(term_keys[is_first_term])
    term_keys = np.concatenate(terms)
    return TextFeatures(
        np.column_stack(stats), term_keys & (2**WORD_BITS - 1), term_keys >> WORD_BITS
    )


def _sort_hashes_by_text(
    text_indices: np.ndarray, hashes: np.ndarray, hash_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, bit-packed (text index, hash) keys and a mask of their first occurrences."""
    keys = np.sort(
        text_indices << hash_bits | (hashes >> (64 - hash_bits)).view(np.int64)
    )
    return keys, np.diff(keys, prepend=-1) != 0
