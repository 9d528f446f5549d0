"""Test bottom-k sketch estimates against exact values computed from shingle sets."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.fingerprints import (
    BottomK,
    fingerprint_documents,
    from_fingerprint,
    to_fingerprint,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import rows, sorted_rows


def build_shingles(text: str) -> set[tuple[str, ...]]:
    words = text.lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def estimate_similarity(
    spark, pairs: list[tuple[str, str]], bottom_k: BottomK
) -> list[tuple]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(bottom_k.sketch(F.col(name)).alias(name) for name in "ab")
    )
    a, b = F.col("a"), F.col("b")
    metrics = (
        bottom_k.resemblance(a, b),
        bottom_k.containment(a, b),
        bottom_k.distinct_count(a),
    )
    return rows(sketches_df.select(*metrics))


def compute_exact_similarity(left: str, right: str) -> tuple[float, float, int]:
    a, b = build_shingles(left), build_shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a), len(a)


def make_overlapping_pairs(n_words: int) -> list[tuple[str, str]]:
    rng = Random(n_words)
    shared_texts = [random_text(rng, n_words * tenths // 10) for tenths in range(11)]
    return [
        (f"{text} {random_text(rng, 9)}", f"{random_text(rng, n_words // 2)} {text}")
        for text in shared_texts
    ]


def test_small_set_estimates_are_exact(spark):
    pairs = [
        *make_overlapping_pairs(60),
        ("One two", "one\nTWO "),
        ("a b c d e " * 50, "a b c d e"),
    ]
    assert estimate_similarity(spark, pairs, BottomK()) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_large_set_estimates_are_within_sampling_error(spark):
    pairs = make_overlapping_pairs(9000)[2:]
    for pair, (resemblance, containment, distinct_count) in zip(
        pairs, estimate_similarity(spark, pairs, BottomK(512))
    ):
        assert (resemblance, containment) == pytest.approx(
            compute_exact_similarity(*pair)[:2], abs=0.07
        )
        assert distinct_count == pytest.approx(
            compute_exact_similarity(*pair)[2], rel=0.15
        )


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    words = random_text(Random(2), 10_000).split()
    bottom_k = BottomK()
    chunks = [" ".join(words[start : start + 2504]) for start in range(0, 10_000, 2500)]
    documents = [*((1, chunk) for chunk in chunks), (2, " ".join(words)), (3, None)]
    sketches_df = fingerprint_documents(create_documents_df(spark, documents))
    (_, merged_sketch), (_, full_sketch), (_, empty_sketch) = sorted_rows(
        bottom_k.merge_groups(sketches_df, ["doc_id"])
    )
    merged_col = bottom_k.merge(*(bottom_k.sketch(F.lit(chunk)) for chunk in chunks))
    assert merged_sketch == full_sketch == spark.range(1).select(merged_col).first()[0]
    assert len(full_sketch) == 128 and empty_sketch == []


def test_empty_sets(spark):
    pairs = [(None, " "), ("", "word"), ("word", "")]
    assert estimate_similarity(spark, pairs, BottomK()) == [
        (1, 1, 0),
        (0, 1, 0),
        (0, 0, 1),
    ]


def test_edge_cases_and_serialization_round_trip(spark):
    documents = make_edge_case_documents()
    sketches_df = fingerprint_documents(
        with_clashing_columns(create_documents_df(spark, documents))
    )
    round_trip_col = from_fingerprint(to_fingerprint(F.col("sketch")))
    actual = rows(sketches_df.select("text", "sketch", round_trip_col, "row"))
    assert [text for text, *_ in actual] == [text for _, text in documents]
    for text, sketch, deserialized, passthrough in actual:
        assert sketch == deserialized and passthrough == "kept"
        assert len(sketch) == min(128, len(build_shingles(text or "")))
    assert rows(fingerprint_documents(create_documents_df(spark, []))) == []
