"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shelfscope.llm import jaccard_join, tiles
from shelfscope.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from shelfscope.llm.minhash import MinHash
from shelfscope.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.llm.test_fingerprints import build_shingles
from tests.support import configured, large_table_plans, rows, sorted_rows


def brute_force_similar_pairs(documents) -> list[tuple[int, int, float]]:
    shingles = {
        doc_id: set(map(hash, build_shingles(text))) for doc_id, text in documents
    }
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    scored_pairs = (
        (a, b, overlap / (len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def compute_expected_clusters(documents) -> list[tuple]:
    pairs = brute_force_similar_pairs(documents)
    roots, canonical_ids = (
        {doc_id: doc_id for doc_id, _ in documents} for _ in range(2)
    )
    for a, b, jaccard in pairs:
        min_root, max_root = sorted((roots[a], roots[b]))
        roots = {
            doc_id: min_root if root == max_root else root
            for doc_id, root in roots.items()
        }
        canonical_ids[b] = (
            min(canonical_ids[b], a) if jaccard == 1 else canonical_ids[b]
        )
    degrees = Counter(doc_id for a, b, _ in pairs for doc_id in (a, b))
    return [
        (doc_id, roots[doc_id], canonical_ids[doc_id], degrees[doc_id])
        for doc_id in sorted(roots)
    ]


def mutate_text(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def planted() -> list[tuple[int, str]]:
    """Return documents covering the main near-duplicate patterns.

    Includes a dense cluster, a transitive chain, exact duplicates, a shared passage and a pair
    exactly at the 0.8 Jaccard threshold.
    """
    rng = Random(6)
    cluster_words = random_text(rng, 120).split()
    chain_words = random_text(rng, 400).split()
    passage = random_text(rng, 60)
    texts = [
        " ".join("changed" if rng.random() < 0.012 else word for word in cluster_words)
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [f"{passage} {random_text(rng, rng.randrange(5, 40))}" for _ in range(40)]
    texts += ["Short one.", "short  ONE."] * 15 + [
        "1 2 3 4 5 6 7 8",
        "1 2 3 4 5 6 7 8 9",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("nodes_per_block", [512, 8])
def test_clusters_degrees_and_pairs_match_brute_force(
    spark, planted, monkeypatch, nodes_per_block
):
    monkeypatch.setattr(tiles, "NODES_PER_BLOCK", nodes_per_block)
    expected = compute_expected_clusters(planted)
    canonical_ids = {row[2] for row in expected}
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assert (
            sorted_rows(cluster_near_duplicates(create_documents_df(spark, planted)))
            == expected
        )
    with large_table_plans(spark):
        pairs = sorted_rows(find_similar_pairs(create_documents_df(spark, planted)))
    assert pairs == [
        pair
        for pair in brute_force_similar_pairs(planted)
        if canonical_ids.issuperset(pair[:2])
    ]
    assert min(jaccard for *_, jaccard in pairs) == 0.8


def test_overlapping_clusters_with_outliers_and_duplicates_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(tiles, "NODES_PER_BLOCK", 4)
    rng = Random(8)
    base_text = random_text(rng, 150)
    seed_texts = [
        base_text,
        mutate_text(rng, base_text, 2),
        mutate_text(rng, base_text, 9),
        random_text(rng, 60),
    ]
    texts = [
        mutate_text(rng, text, rng.choice([1, 1, 2, 3, 6])) for text in seed_texts * 70
    ]
    texts += rng.choices(texts, k=60)
    rng.shuffle(texts)
    documents = list(enumerate(texts))
    expected = compute_expected_clusters(documents)
    with large_table_plans(spark):
        assert (
            sorted_rows(cluster_near_duplicates(create_documents_df(spark, documents)))
            == expected
        )
    deduplicated = sorted_rows(
        drop_near_duplicates(create_documents_df(spark, documents))
    )
    assert deduplicated == [
        documents[doc_id] for doc_id in sorted({row[1] for row in expected})
    ]


def test_dense_cluster_needs_one_comparison_per_document(spark, monkeypatch):
    monkeypatch.setattr(tiles, "NODES_PER_BLOCK", 64)
    rng = Random(9)
    comparison_counts = []
    original_candidates = jaccard_join._candidates

    def spy_candidates(*args):
        candidates_df = original_candidates(*args)
        comparison_counts.extend(
            len(partners) for (partners,) in rows(candidates_df.select("partners"))
        )
        return candidates_df

    monkeypatch.setattr(jaccard_join, "_candidates", spy_candidates)
    base_text = random_text(rng, 300)
    documents = [(doc_id, mutate_text(rng, base_text, 1)) for doc_id in range(2000)]
    actual = sorted_rows(cluster_near_duplicates(create_documents_df(spark, documents)))
    assert actual == [(doc_id, 0, doc_id, 1999) for doc_id in range(2000)]
    assert sum(comparison_counts) == 2000


@pytest.mark.parametrize(("shared_words", "surviving"), [(84, 1.0), (24, 0.0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared_words, surviving
):
    rng, minhash = Random(7), MinHash()
    passages = [random_text(rng, shared_words) for _ in range(1000)]
    texts = [
        f"{passage} {random_text(rng, 10)}" for passage in passages for _ in range(2)
    ]
    signatures = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    left = np.arange(0, 2000, 2)
    jaccard = (shared_words - 4) / (shared_words + 16)
    match_rates = (signatures[left] == signatures[left + 1]).mean(axis=1)
    assert match_rates.mean() == pytest.approx(jaccard, abs=0.005)
    assert match_rates.var() == pytest.approx(jaccard * (1 - jaccard) / 160, rel=0.15)
    retained_pairs = minhash.survivors(signatures, left, left + 1, np.zeros(1000, int))
    assert len(retained_pairs) == 1000 if surviving else len(retained_pairs) < 10


def test_pruning_bounds_match_beta_posterior():
    grid = np.linspace(0, 1, 200_001)

    def posterior(n_matches: int, n_hashes: int) -> float:
        density = grid**n_matches * (1 - grid) ** (n_hashes - n_matches)
        return density[grid >= 0.8].sum() / density.sum()

    for n_hashes, min_matches in MinHash(tolerance=1e-3).fewest_matches():
        assert (
            posterior(min_matches - 1, n_hashes)
            < 1e-3
            <= posterior(min_matches, n_hashes)
        )


def test_handles_edge_case_rows(spark):
    documents = make_edge_case_documents()
    documents.append((None, dict(documents)[2**40] + " and a few more words"))
    docs_df = with_clashing_columns(create_documents_df(spark, documents))
    clustered_rows = [
        row
        for row in rows(cluster_near_duplicates(docs_df))
        if row[1:] != (row[0], row[0], 0)
    ]
    assert Counter(clustered_rows) == {
        (9004, 9004, 9004, 2): 2,
        (9005, 9004, 9004, 2): 1,
        (2**40, 2**40, 2**40, 1): 1,
        (None, 2**40, None, 1): 1,
    }
    with large_table_plans(spark):
        deduplicated = drop_near_duplicates(docs_df).toArrow()
    expected = set(documents[:-1]) - {(9005, dict(documents)[9004])}
    assert deduplicated.column_names == docs_df.columns
    assert Counter(rows(deduplicated.select(["doc_id", "text"]))) == Counter(expected)


@pytest.mark.parametrize("documents", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, documents):
    actual = sorted_rows(cluster_near_duplicates(create_documents_df(spark, documents)))
    assert actual == [(doc_id, doc_id, doc_id, 0) for doc_id, _ in documents]


def test_sample_clusters_match_brute_force(spark, sample):
    documents = rows(stored(sample, "documents").select(["doc_id", "text"]))
    assert sorted_rows(
        near_duplicate_classes(spark, sample)
    ) == compute_expected_clusters(documents)
