"""Shingle sets, MinHash signatures and pairwise similarity for a batch of texts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelfscope.llm.batches import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from shelfscope.llm.words import (
    distinct,
    hash_ngrams,
    split_lowercase_words,
    salted_hash,
)

SIGNATURE_TYPE = np.dtype("<u2")
_VALUES_PER_COMPARISON = 16
_SHINGLES_PER_CHUNK = 2**13
_CELLS_PER_BATCH = 2**20


class ShingleSets(NamedTuple):
    """Sorted, distinct shingle hashes per text, stored as a flat array with offsets."""

    hashes: np.ndarray
    bounds: np.ndarray

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compute exact Jaccard similarity for pairs of sets, using bitmaps of shared shingles."""
        sizes, (_, shingle_ids) = np.diff(self.bounds), distinct(self.hashes)
        is_shared = np.bincount(shingle_ids) > 1
        shared_mask = is_shared[shingle_ids]
        set_indices = offsets_to_parent_indices(self.bounds)[shared_mask]
        columns = np.cumsum(is_shared)[shingle_ids[shared_mask]] - 1
        intersection_sizes = np.zeros(len(left), np.int64)
        num_shared = int(is_shared.sum())
        for chunk_start in range(0, num_shared, _SHINGLES_PER_CHUNK):
            num_cells = -(-min(_SHINGLES_PER_CHUNK, num_shared - chunk_start) // 64)
            in_chunk = (columns >= chunk_start) & (
                columns < chunk_start + _SHINGLES_PER_CHUNK
            )
            membership = np.zeros((len(sizes), 64 * num_cells), bool)
            membership[set_indices[in_chunk], columns[in_chunk] - chunk_start] = True
            bitmaps = np.packbits(membership, axis=1).view(np.uint64)
            for start in range(0, len(left), _CELLS_PER_BATCH // num_cells):
                pairs = slice(start, start + _CELLS_PER_BATCH // num_cells)
                intersection = bitmaps[left[pairs]] & bitmaps[right[pairs]]
                intersection_sizes[pairs] += np.bitwise_count(intersection).sum(
                    axis=1, dtype=np.int64
                )
        return intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH configuration: similarity threshold, shingling, banding and pruning tolerance.

    With the defaults, banding and pruning together have a false negative rate of about four in a
    million for a pair exactly at the threshold, and a much lower one for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 5
    tolerance: float = 1e-7

    def shingle_sets(self, texts: pa.Array) -> ShingleSets:
        """Build shingle sets from lowercased, whitespace-delimited words.

        A non-empty text with fewer than ``shingle_words`` words produces a single shingle.
        """
        words = split_lowercase_words(texts)
        padding = self.shingle_words - 1
        word_counts = np.diff(words.bounds)
        padded_offsets = counts_to_offsets(word_counts + padding)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = words.hashes
        shingle_counts = np.maximum(word_counts - padding, np.minimum(word_counts, 1))
        hashes = hash_ngrams(padded_hashes, self.shingle_words)[
            concat_ranges(padded_offsets[:-1], shingle_counts)
        ]
        offsets = counts_to_offsets(shingle_counts)
        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            hashes[start:end].sort()
        is_first = hashes != np.roll(hashes, 1)
        is_first[offsets[:-1][shingle_counts > 0]] = True
        return ShingleSets(hashes[is_first], counts_to_offsets(is_first)[offsets])

    def signatures(self, sets: ShingleSets) -> np.ndarray:
        """Return one MinHash signature row per non-empty set."""
        starts = sets.bounds[:-1][np.diff(sets.bounds) > 0]
        multipliers = (
            salted_hash(np.arange(self.bands * self.band_size), 1).astype(np.uint32) | 1
        )
        shingles = sets.hashes.astype(np.uint32)
        min_hashes = [
            np.minimum.reduceat(shingles * multiplier, starts)
            for multiplier in multipliers
        ]
        return np.column_stack(min_hashes).astype(SIGNATURE_TYPE)

    def fewest_matches(self) -> list[tuple[int, int]]:
        """Return ``(values compared, minimum matches)`` for each pruning checkpoint.

        Under a uniform prior, given m matches in n values, the posterior probability of reaching
        the threshold is P(Binomial(n + 1, threshold) <= m) (Satuluri and Parthasarathy, 2012).
        """
        num_hashes = self.bands * self.band_size
        p = self.threshold
        checkpoints = []
        for n in (
            *range(_VALUES_PER_COMPARISON, num_hashes, _VALUES_PER_COMPARISON),
            num_hashes,
        ):
            posteriors = accumulate(
                math.comb(n + 1, matches) * p**matches * (1 - p) ** (n + 1 - matches)
                for matches in range(n)
            )
            checkpoints.append(
                (n, sum(posterior < self.tolerance for posterior in posteriors))
            )
        return checkpoints

    def survivors(
        self,
        signatures: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
        bands: np.ndarray,
    ) -> np.ndarray:
        """Return the indices of the candidate pairs that remain after deduplication and pruning.

        A pair is dropped if it collides in an earlier band or is unlikely to reach the threshold.
        """
        band_keys = hash_ngrams(signatures.ravel().astype(np.uint64), self.band_size)[
            :: self.band_size
        ]
        band_keys = band_keys.reshape(-1, self.bands).T.copy()
        candidates = np.arange(len(left))
        for band in range(bands.max(initial=0)):
            keys_differ = (
                band_keys[band][left[candidates]] != band_keys[band][right[candidates]]
            )
            candidates = candidates[keys_differ | (bands[candidates] <= band)]

        matches = np.zeros(len(candidates), np.int64)
        start = 0
        for end, min_matches in self.fewest_matches():
            values = np.ascontiguousarray(signatures[:, start:end])
            matches += np.count_nonzero(
                values[left[candidates]] == values[right[candidates]], axis=1
            )
            candidates = candidates[matches >= min_matches]
            matches = matches[matches >= min_matches]
            start = end
        return candidates
