"""Test that each pipeline stage removes only the data it is meant to filter out."""

from __future__ import annotations

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfscope.llm import queries
from shelfscope.llm.fingerprints import fingerprint_documents
from shelfscope.llm.tables import read_corpus_table
from shelfscope.scratch import stage
from tests.llm.corpus import (
    make_edge_case_documents,
    random_text,
    with_clashing_columns,
)
from tests.support import rows

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_QUESTION = random_text(Random(16), 25)


def corpus(data_dir, documents) -> str:
    records = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": lang,
            "n_chars": len(text) if text else None,
        }
        for doc_id, text, lang in documents
    ]
    pq.write_table(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA), data_dir / "documents.parquet"
    )
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_QUESTION]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = Random(17)
    passage = "\n".join(random_text(rng, 20) for _ in range(3))
    single_line = random_text(rng, 200)
    texts = {doc_id: random_text(rng, 60) for doc_id in range(20)}
    texts |= {20: passage, 21: passage, 22: f"{passage}\n{random_text(rng, 30)}"}
    texts |= {
        30: single_line,
        31: single_line,
        32: f"{single_line} abc",
        40: f"{texts[0][::-1]} {BENCHMARK_QUESTION}",
    }
    unknown_lang_docs = [
        (50, "1234 !!", None),
        (51, "совсем другой язык", None),
        (52, None, None),
    ]
    data_dir = corpus(
        tmp_path, [(*doc, "aa") for doc in texts.items()] + unknown_lang_docs
    )

    docs_df, dropped_ids = read_corpus_table(spark, data_dir, "documents"), []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs_df, data_dir), name)
        assert filtered_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row[0] for row in rows(docs_df)} - {row[0] for row in rows(filtered_df)}
        )
        docs_df = filtered_df
    assert dropped_ids == [{50, 51, 52}, {21}, {31, 32}, {40}]
    texts[22] = texts[22].removeprefix(f"{passage}\n")
    assert all(
        (text, n_chars) == (texts[doc_id], len(texts[doc_id]))
        for doc_id, text, *_, n_chars in rows(docs_df)
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert sorted(row[0] for row in rows(packed_df)) == [*range(21), 22, 30]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("line_dedup", 11),
        ("jaccard_join", 10),
        ("decontamination", 12),
        ("language_id", 8),
    ],
)
def test_filter_stage_handles_edge_cases(spark, tmp_path, name, expected):
    data_dir = corpus(tmp_path, [(*doc, "aa") for doc in make_edge_case_documents()])
    docs_df = with_clashing_columns(read_corpus_table(spark, data_dir, "documents"))
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [set(row[5:]) for row in rows(filtered_df)] == [{"kept"}] * expected


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, corpus(tmp_path, []))) == []


def test_sharding_line_dedup_and_fingerprints_use_no_python_udfs(spark, sample):
    sketches_df = fingerprint_documents(read_corpus_table(spark, sample, "documents"))
    query_dfs = queries.shard_manifest(spark, sample), queries.deduplicated_lines(
        spark, sample
    )
    for df in (sketches_df, *query_dfs):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            keyword in plan for keyword in ("Python", "Arrow", "Pandas", "ExistingRDD")
        )
