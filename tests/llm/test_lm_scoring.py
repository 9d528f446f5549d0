"""Test cross-entropy difference scores against leave-one-out n-gram models refit per document."""

from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from shelfscope.llm import lm_scoring
from shelfscope.llm.lm_scoring import cross_entropy_difference
from shelfscope.llm.queries import target_likeness
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, large_table_plans, rows

END, RARE = object(), object()


def compute_reference_scores(
    documents, target_ids, order: int, smoothing: float
) -> list[tuple]:
    tokenized = [(text or "").lower().split() for _, text in documents]
    vocab = {word for word, count in Counter(sum(tokenized, [])).items() if count >= 2}
    padded = [
        [END] * order + [w if w in vocab else RARE for w in tokens] + [END]
        for tokens in tokenized
    ]
    ngrams = [
        [
            [tuple(tokens[end - n : end + 1]) for n in range(order)]
            for end in range(order, len(tokens))
        ]
        for tokens in padded
    ]
    all_indices = range(len(documents))
    target_indices = [i for i in all_indices if documents[i][0] in target_ids]

    def cross_entropy(doc_index: int, train_indices) -> float:
        train_size, target_size = (
            sum(len(ngrams[i]) for i in indices)
            for indices in (train_indices, target_indices)
        )
        scale = train_size / target_size if target_size else 1
        vocab_size = len(vocab) + 2
        train_ngrams = [
            ngram
            for i in train_indices
            if i != doc_index
            for token_ngrams in ngrams[i]
            for ngram in token_ngrams
        ]
        ngram_counts = Counter(train_ngrams)
        context_counts = Counter(ngram[:-1] for ngram in train_ngrams)
        total_bits = 0.0
        for token_ngrams in ngrams[doc_index]:
            prob = 1 / vocab_size
            for ngram in token_ngrams:
                prior = scale * (vocab_size if len(ngram) == 1 else smoothing)
                prob = (ngram_counts[ngram] + prior * prob) / (
                    context_counts[ngram[:-1]] + prior
                )
            total_bits -= math.log2(prob)
        return total_bits / len(ngrams[doc_index])

    losses = [
        (cross_entropy(i, target_indices), cross_entropy(i, all_indices))
        for i in all_indices
    ]
    return [
        (
            documents[i][0],
            len(ngrams[i]),
            i in target_indices,
            target_loss,
            corpus_loss,
            target_loss - corpus_loss,
        )
        for i, (target_loss, corpus_loss) in enumerate(losses)
    ]


def assert_scores_match_reference(spark, documents, target_ids, order: int) -> None:
    targets_df = create_documents_df(
        spark, [(doc_id, "") for doc_id in [*target_ids, *target_ids, None, -99]]
    )
    scored_df = cross_entropy_difference(
        with_clashing_columns(create_documents_df(spark, documents)),
        targets_df,
        order,
        smoothing=3.0,
    )
    expected = compute_reference_scores(documents, target_ids, order, 3.0)
    assert_same_rows(
        *(sorted(r, key=lambda row: repr(row[:2])) for r in (rows(scored_df), expected))
    )


@pytest.mark.parametrize(
    ("order", "tokens_per_block", "per_salt"),
    [(1, 2**19, 512), (2, 100, 512), (3, 100, 3)],
)
def test_losses_are_independent_of_block_size_and_salting(
    spark, monkeypatch, order, tokens_per_block, per_salt
):
    rng = Random(order)
    documents = [
        (doc_id, random_text(rng, rng.randrange(50), "aAb")) for doc_id in range(45)
    ]
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", tokens_per_block)
    monkeypatch.setattr(lm_scoring, "BLOCKS_PER_SALT", per_salt)
    with large_table_plans(spark):
        assert_scores_match_reference(spark, documents, set(range(0, 45, 3)), order)


@pytest.mark.parametrize("target_ids", [{9001, 9004}, set()])
def test_handles_edge_case_rows(spark, target_ids):
    assert_scores_match_reference(
        spark, make_edge_case_documents(), target_ids, order=2
    )


def test_empty_input_returns_no_rows(spark):
    assert_scores_match_reference(spark, [], set(), order=2)


def test_rare_word_counts_are_preserved_in_large_corpus(spark):
    filler_docs = [(doc_id, "a " * 100_000) for doc_id in range(10, 31)]
    docs_df = create_documents_df(
        spark, [(1, "twice"), (2, "twice"), (3, "once"), *filler_docs]
    )
    scored_df = cross_entropy_difference(
        docs_df, create_documents_df(spark, [(1, "")]), smoothing=1.0
    )
    losses = dict(rows(scored_df.select("doc_id", "target_loss")))
    # The target contains two of the four vocabulary tokens, each with unigram probability 1/3;
    # the other two each have probability 1/6.
    assert losses[2] == pytest.approx(-math.log2(2 / 3))
    assert losses[3] == pytest.approx(-math.log2(1 / 12 * 1 / 3) / 2)


def test_ngram_order_is_not_limited_by_vocabulary_size(spark):
    text = " ".join(f"w{i}" for i in range(2000))
    assert_scores_match_reference(
        spark, [(1, text), (2, text), (3, "w1 w2 w3 other")], {1}, order=6
    )


@pytest.mark.parametrize("per_salt", [512, 2])
def test_counts_from_other_blocks_are_exact(spark, monkeypatch, per_salt):
    monkeypatch.setattr(lm_scoring, "BLOCKS_PER_SALT", per_salt)
    boundary_hashes = [
        -(2**63),
        -(2**62) - 1,
        -(2**62),
        -1,
        0,
        2**62 - 1,
        2**62,
        2**63 - 1,
    ]
    shared_slots = [
        (block, slot) for block in range(3) for slot in range(len(boundary_hashes))
    ]
    counts = [
        (boundary_hashes[slot], block * 2**32 + slot, block, 2**40)
        for block, slot in shared_slots
    ]
    ngrams_df = spark.createDataFrame(
        [*counts, (77, 8, 1, 1)], lm_scoring._NGRAM_SCHEMA
    )
    original_cleanup_conf = spark.conf.get(lm_scoring._SHUFFLE_CLEANUP_CONF)
    actual = sorted(rows(lm_scoring._count_in_other_blocks(ngrams_df, 3)))
    assert actual == [(block, slot, 3 - block, 2**41) for block, slot in shared_slots]
    assert spark.conf.get(lm_scoring._SHUFFLE_CLEANUP_CONF) == original_cleanup_conf


@pytest.mark.parametrize("limit", [0, 8, 2**21])
def test_losses_are_independent_of_broadcast_limit(spark, monkeypatch, limit):
    rng = Random(limit)
    broadcast_ngrams = []
    original_common_grams = lm_scoring._common_grams
    documents = [
        (doc_id, random_text(rng, rng.randrange(50), "aAb")) for doc_id in range(60)
    ]
    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", 25)
    monkeypatch.setattr(lm_scoring, "BROADCAST_GRAMS", limit)
    monkeypatch.setattr(
        lm_scoring,
        "_common_grams",
        lambda *args: broadcast_ngrams.append(original_common_grams(*args))
        or broadcast_ngrams[0],
    )
    assert_scores_match_reference(spark, documents, set(range(0, 60, 3)), order=2)
    assert min(limit, 1) <= len(broadcast_ngrams[0]) <= limit


def test_ngrams_common_to_all_blocks_skip_per_block_shuffle(spark, monkeypatch):
    shuffled_row_counts = []
    original_totals = lm_scoring._totals_less_own

    def spy_totals(ngrams_df, n_blocks):
        shuffled_row_counts.append(ngrams_df.count())
        return original_totals(ngrams_df, n_blocks)

    monkeypatch.setattr(lm_scoring, "TOKENS_PER_BLOCK", 100)
    monkeypatch.setattr(lm_scoring, "_totals_less_own", spy_totals)
    shared_prefix = " ".join(f"w{i}" for i in range(30))
    documents = [
        (doc_id, f"{shared_prefix} pair{doc_id // 2}") for doc_id in range(100)
    ]
    assert_scores_match_reference(spark, documents, set(range(0, 100, 3)), order=2)
    # The last word of each document contributes one unigram and two bigrams.
    assert 0 < sum(shuffled_row_counts) <= 3 * len(documents)


def test_aggregates_thousands_of_blocks_in_one_shuffle(spark):
    totals_df = lm_scoring._totals_less_own(
        spark.createDataFrame([], lm_scoring._NGRAM_SCHEMA), 5000
    )
    assert (
        totals_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )


def test_argsort_is_stable_for_hashes_differing_only_in_low_bits():
    hashes = np.random.default_rng(0).integers(-20, 20, 500) + np.tile(
        [0, -(2**62)], 250
    )
    assert list(lm_scoring._stable_argsort(hashes)) == list(
        np.argsort(hashes, kind="stable")
    )


def test_low_quality_sample_documents_score_worse_than_high_quality(spark, sample):
    scores = dict(rows(target_likeness(spark, sample).select("doc_id", "score")))
    labels = rows(stored(sample, "labels").select(["doc_id", "quality"]))
    low_quality_scores, high_quality_scores = (
        np.array([scores[doc_id] for doc_id, label in labels if label == quality])
        for quality in (0, 1)
    )
    assert len(scores) == len(stored(sample, "documents"))
    assert (low_quality_scores[:, None] > high_quality_scores).mean() > 0.75
