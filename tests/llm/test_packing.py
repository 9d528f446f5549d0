"""Test bin completion against exhaustive search and packed tokens against a reference tokenizer."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shelfscope.llm import tokenizing
from shelfscope.llm.bin_completion import best_fit_decreasing, lower_bound, pack_sizes
from shelfscope.llm.packing import assemble_sequences, pack_documents
from shelfscope.llm.queries import TOKENIZER_FILENAME, packing_manifest
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import configured, large_table_plans, rows, sorted_rows


def get_tokenizer_path(name: str = TOKENIZER_FILENAME) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_min_bins(sizes: list[int], capacity: int) -> int:
    @cache
    def min_bins_and_load(remaining: tuple[int, ...]) -> tuple[int, int]:
        options = []
        for i, size in enumerate(remaining):
            bins, load = min_bins_and_load(remaining[:i] + remaining[i + 1 :])
            options.append(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
            )
        return min(options, default=(0, capacity))

    return min_bins_and_load(tuple(sorted(sizes)))[0]


def compute_reference_pieces(documents, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = []
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in documents], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(documents, encodings):
        ids = np.array([*encoding.ids, 1], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


def count_tokens_per_sequence(placements: list[tuple[int, int, int]]) -> dict[int, int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    token_counts = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == token_counts[sequence_id]
        token_counts[sequence_id] += length
    return token_counts


def test_small_instances_are_solved_optimally():
    rng, wins_over_best_fit = Random(13), 0
    for _ in range(600):
        low, high = rng.choice([(1, 60), (12, 30), (8, 40), (14, 24)])
        sizes = [rng.randint(low, high) for _ in range(rng.randrange(11))]
        bins = pack_sizes(sizes, 60, max_steps=10**6)
        assert sorted(sum(bins, [])) == sorted(sizes) and all(
            sum(items) <= 60 for items in bins
        )
        assert lower_bound(sizes, 60) <= len(bins) == compute_min_bins(sizes, 60)
        wins_over_best_fit += len(bins) < len(best_fit_decreasing(sizes, 60))
    assert wins_over_best_fit >= 5


def test_bin_completion_beats_best_fit_and_falls_back_at_step_limit():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    assert len(pack_sizes(sizes, 100, max_steps=10_000)) == 90
    assert (
        len(pack_sizes(sizes, 100, max_steps=5))
        == len(best_fit_decreasing(sizes, 100))
        == 110
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 2000)
    rng = Random(14)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = tokenizing.Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))
    alphabet = [*"abAΣσé́ 　 \n\t\x1c\x00'sd1.🌲東", "  ", "<|endoftext|>"]
    for _ in range(8):
        texts = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(40)]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_rows_are_packed_losslessly_regardless_of_partitioning(spark):
    rng = Random(15)
    documents = make_edge_case_documents() + [
        (n, random_text(rng, rng.randrange(90))) for n in range(200)
    ]
    df = with_clashing_columns(create_documents_df(spark, documents))
    packed_df = pack_documents(df, get_tokenizer_path(), capacity=256, pool_size=50)
    actual = sorted_rows(packed_df)
    assert Counter(row[:5] for row in actual) == Counter(
        compute_reference_pieces(documents, 256)
    )
    assert (
        max(count_tokens_per_sequence([(*row[5:], row[3]) for row in actual]).values())
        == 256
    )

    sequences = {row[0]: row[1] for row in rows(assemble_sequences(packed_df))}
    assert all(
        sequences[seq_id][4 * offset :].startswith(ids)
        for *_, ids, seq_id, offset in actual
    )
    small_batches = configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    with large_table_plans(spark), small_batches:
        repacked_df = pack_documents(
            df.repartition(3), get_tokenizer_path(), capacity=256, pool_size=50
        )
        assert sorted_rows(repacked_df) == actual
    assert (
        rows(pack_documents(create_documents_df(spark, []), get_tokenizer_path())) == []
    )


def test_sample_is_packed_into_minimum_number_of_sequences(spark, sample):
    actual = sorted_rows(packing_manifest(spark, sample))
    pieces = compute_reference_pieces(
        sorted_rows(stored(sample, "documents").select(["doc_id", "text"])), 4096
    )
    assert [row[:5] for row in actual] == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in pieces
    ]
    token_counts = count_tokens_per_sequence([(*row[5:], row[3]) for row in actual])
    assert max(token_counts.values()) == 4096
    assert len(token_counts) == lower_bound([row[3] for row in actual], 4096)
