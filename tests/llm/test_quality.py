"""Test the quality classifiers on held-out labels and the shrinkage of host and path rates."""

from __future__ import annotations

from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.llm.quality import score_quality, train_classifiers
from shelfscope.llm.queries import quality_scores
from shelfscope.llm.site_priors import url_host, url_section, with_site_rates
from shelfscope.llm.tables import read_corpus_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import large_table_plans, rows

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def sample(sample) -> str:
    """Use the larger sample; the smaller one has too few labeled examples of rare toxic words."""
    return str(Path(sample).with_name("sf0.1"))


def collect_site_rates(spark, records: list[tuple]) -> list[tuple]:
    table = pa.table(dict(zip(("host", "path", "p", "truth"), zip(*records))))
    with large_table_plans(spark):
        return rows(with_site_rates(spark.createDataFrame(table), ["p"]))


def test_classifiers_predict_held_out_labels(spark, sample):
    documents_df, labels_df = (
        read_corpus_table(spark, sample, t) for t in ("documents", "labels")
    )
    classifiers = train_classifiers(
        documents_df, labels_df.filter("doc_id % 3 > 0"), max_examples=2500
    )
    scored_df = score_quality(documents_df, classifiers, F.col("source"), F.col("lang"))
    predictions = {
        doc_id: (quality > 0.5, toxic > 0.5)
        for doc_id, quality, toxic, *_ in rows(scored_df)
    }
    held_out = rows(labels_df.filter("doc_id % 3 = 0"))
    assert (
        np.mean(
            [
                predictions[doc_id] == (quality, toxic)
                for doc_id, quality, toxic in held_out
            ]
        )
        > 0.95
    )


def test_quality_scores_keep_only_clean_documents(spark, sample):
    keep_flags = dict(rows(quality_scores(spark, sample).select("doc_id", "keep")))
    labels = rows(stored(sample, "labels"))
    assert len(keep_flags) == len(stored(sample, "documents"))
    assert (
        np.mean(
            [
                keep_flags[doc_id]
                for doc_id, quality, toxic in labels
                if quality and not toxic
            ]
        )
        > 0.98
    )
    assert (
        np.mean(
            [
                keep_flags[doc_id]
                for doc_id, quality, toxic in labels
                if toxic or not quality
            ]
        )
        < 0.05
    )


def test_posteriors_have_lower_error_than_raw_site_means_and_global_mean(spark):
    rng, records = Random(11), []
    for host in range(60):
        host_rate = rng.betavariate(3, 3)
        for path in range(6):
            true_rate = rng.betavariate(20 * host_rate, 20 * (1 - host_rate))
            draws = range(rng.choice([2, 3, 5, 40]))
            records += [
                (f"h{host}", f"p{path}", float(rng.random() < true_rate), true_rate)
                for _ in draws
            ]
    _, _, observed, true_rate, _, posterior = map(
        np.array, zip(*collect_site_rates(spark, records))
    )
    _, site_ids, site_sizes = np.unique(
        true_rate, return_inverse=True, return_counts=True
    )
    leave_one_out = (np.bincount(site_ids, observed)[site_ids] - observed) / (
        site_sizes[site_ids] - 1
    )
    errors = [
        np.mean((estimate - true_rate) ** 2)
        for estimate in (posterior, leave_one_out, observed.mean())
    ]
    assert errors[0] < 0.4 * min(errors[1:])


def test_sparse_path_shrinks_to_host_mean_and_sparse_host_to_global_mean(spark):
    rates = {"good": 0.9, "bad": 0.1}
    records = [
        (host, f"p{n % 4}", rate, 0.0)
        for host, rate in rates.items()
        for n in range(200)
    ]
    records += [("bad", "new", 0.99, 1.0), ("lonely", "", 0.99, 1.0)]
    actual = {row[0]: row[-1] for row in collect_site_rates(spark, records) if row[3]}
    assert actual == pytest.approx({"bad": 0.1, "lonely": 0.5}, abs=0.02)


def test_site_prior_breaks_ties_without_overriding_confident_text_score(spark):
    rng = Random(12)
    good_docs = [(n, random_text(rng, 80), "library") for n in range(60)]
    junk_docs = [
        (n, random_text(rng, 80).replace(" ", "$$$ "), "farm") for n in range(60, 120)
    ]
    test_docs = [
        (200, good_docs[0][1], "library"),
        (201, good_docs[0][1], "farm"),
        (202, None, "farm"),
    ]
    documents_df = spark.createDataFrame(
        good_docs + junk_docs + test_docs, "doc_id long, text string, site string"
    )
    labels_df = spark.createDataFrame(
        [(n, int(n < 60), 0) for n in range(120)], LABEL_SCHEMA
    )
    scored_df = score_quality(
        documents_df,
        train_classifiers(documents_df, labels_df),
        F.col("site"),
        F.lit(""),
    )
    quality = dict(rows(scored_df.select("doc_id", "quality")))
    assert quality[200] > quality[201] > 0.5 > 0.1 > quality[202]


@pytest.mark.parametrize(
    "labels",
    [[], [(9004, 1, 0), (9004, 0, None), (9001, 0, 0), (9006, None, 1), (None, 1, 1)]],
)
def test_scoring_handles_edge_case_rows(spark, labels):
    documents_df = with_clashing_columns(
        create_documents_df(spark, make_edge_case_documents())
    )
    classifiers = train_classifiers(
        documents_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    actual = rows(
        score_quality(documents_df, classifiers, F.lit(None), F.col("doc_id") % 2)
    )
    assert len(actual) == len(make_edge_case_documents())
    assert all(0 <= value <= 1 for row in actual for value in row[1:])
    assert not any(
        keep for doc_id, _, _, keep, *_ in actual if doc_id in (9001, 9002, 9003)
    )
    assert labels or sum(row[3] for row in actual) == len(actual) - 4
    assert (
        rows(score_quality(documents_df.limit(0), classifiers, F.lit(""), F.lit("")))
        == []
    )


def test_extracts_host_and_section_from_url(spark):
    urls = [
        "https://WWW.Example.org/news/1?x=/y/",
        "http://m.example.org/7#top",
        "no url",
        None,
    ]
    parsed_df = create_documents_df(spark, enumerate(urls)).select(
        url_host(F.col("text")), url_section(F.col("text"))
    )
    assert rows(parsed_df) == [
        ("example.org", "news"),
        ("m.example.org", ""),
        *[(None, None)] * 2,
    ]
