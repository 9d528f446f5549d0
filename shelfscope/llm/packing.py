"""Pack documents into training sequences, splitting only those longer than one sequence.

Pieces are hash-partitioned into pools of a few thousand, so each pool has the length distribution
of the whole corpus even when sources or duplicates are clustered. Each pool is packed by bin
completion. The overhead is less than one sequence per pool, and the tokens are shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.batches import (
    counts_to_offsets,
    find_group_offsets,
    offsets_to_parent_indices,
    rebatch_by_group,
)
from shelfscope.llm.bin_completion import pack_sizes
from shelfscope.llm.tokenizing import tokenize_pieces

_TEXT_BYTES_PER_POOL = 2**25
_SEQUENCES_PER_POOL = 2**32


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    eos_token_id: int = 1,
    pool_size: int = 8192,
) -> DataFrame:
    """Split documents with `tokenize_pieces` and give each piece a ``sequence_id`` and ``offset``.

    A pool holds about ``pool_size`` documents, or fewer if they exceed 32 MB of text. A null or
    empty text produces one token. Rows with null or duplicate ids are packed normally, and pieces
    of equal length are placed in id order. Empty input produces empty output, and extra columns
    are ignored. The result does not depend on how the input is partitioned.
    """
    num_docs, total_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    num_pools = 1 + max(
        num_docs // pool_size, (total_bytes or 0) // _TEXT_BYTES_PER_POOL
    )
    pieces = tokenize_pieces(documents, tokenizer_path, capacity, eos_token_id)
    return pack_pieces(pieces, capacity, num_pools)


def pack_pieces(
    pieces: DataFrame, capacity: int, num_pools: int, steps_per_piece: int = 64
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    ``steps_per_piece`` limits the search for a better packing than best fit. Every piece is packed
    regardless of this limit.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, ["pool"]):
            pool_offsets = find_group_offsets(batch, ["pool"]).tolist()
            for start, end in zip(pool_offsets, pool_offsets[1:]):
                pool = batch[start:end]
                sequence_indices, offsets = _assign_sequence_offsets(
                    pool["length"].to_numpy(), capacity, steps_per_piece
                )
                base_id = pool["pool"][0].as_py() * _SEQUENCES_PER_POOL
                pool = pool.append_column(
                    "sequence_id", pa.array(base_id + sequence_indices)
                )
                yield from pool.append_column("offset", pa.array(offsets)).to_batches(
                    1024
                )

    pooled_df = pieces.withColumn(
        "pool", F.pmod(F.xxhash64(*pieces.columns), num_pools)
    )
    sorted_df = pooled_df.repartition("pool").sortWithinPartitions(
        "pool", *pieces.columns
    )
    schema = f"{pooled_df.schema.toDDL()}, sequence_id long, offset long"
    return sorted_df.mapInArrow(pack_partition, schema).drop("pool")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per sequence, with ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _assign_sequence_offsets(
    lengths: np.ndarray, capacity: int, steps_per_piece: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each piece in a pool."""
    bins = pack_sizes(lengths.tolist(), capacity, steps_per_piece * len(lengths))
    sizes = np.concatenate(bins)
    bin_offsets = counts_to_offsets([len(bin_items) for bin_items in bins])
    sequence_indices = offsets_to_parent_indices(bin_offsets)
    starts = counts_to_offsets(sizes)
    offsets = starts[:-1] - starts[bin_offsets[sequence_indices]]
    slots = np.empty(len(lengths), np.int64)
    slots[np.argsort(lengths, kind="stable")] = np.argsort(sizes, kind="stable")
    return sequence_indices[slots], offsets[slots]
