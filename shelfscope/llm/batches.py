"""Utilities for rebatching Arrow record batches and indexing into flattened lists.

An *offsets* array for n lists has n + 1 entries: list ``i`` spans ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2**20


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack each list into one binary value, which Spark transfers without decoding its elements."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def cuts(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An element that exceeds the limit gets its own slice.
    """
    offsets, start = counts_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return cuts(pc.binary_length(values).fill_null(0).to_numpy(), max_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator:
    """Split batches to about ``max_bytes`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def find_group_offsets(
    table: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    """Return the offsets of consecutive row groups with equal values in the numeric ``keys``."""
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``keys`` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        last_group_start = int(find_group_offsets(table, keys)[-2])
        if last_group_start:
            yield table[:last_group_start]
        buffered = table[last_group_start:].to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
