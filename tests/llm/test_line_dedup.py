"""Test deduplication of three-line windows against a sequential reference implementation."""

from __future__ import annotations

from random import Random

import pytest

from shelfscope.llm.line_dedup import remove_repeated_lines
from shelfscope.llm.queries import deduplicated_lines
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import large_table_plans, rows, sorted_rows


def deduplicate_sequentially(texts: list[str], window_size: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - window_size + 1):
            window_indices = nonblank_indices[start : start + window_size]
            passage = tuple(lines[i].strip() for i in window_indices)
            if passage in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(passage)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


@pytest.mark.parametrize("window", [1, 3])
def test_matches_sequential_reference_with_many_duplicates(spark, window):
    rng = Random(1)
    lines = ["a", "b", "c", "d", "e", "f", " a\r", "", "\t"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    with large_table_plans(spark):
        deduplicated_df = remove_repeated_lines(
            create_documents_df(spark, enumerate(texts)).repartition(3), window
        )
        actual = sorted_rows(deduplicated_df.select("doc_id", "text"))
    assert actual == list(enumerate(deduplicate_sequentially(texts, window)))


def test_merges_overlapping_duplicates_into_spans(spark):
    texts = ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\na\nb\nc", "a\nb"]
    first_row, second_row, short_row = sorted_rows(
        remove_repeated_lines(create_documents_df(spark, enumerate(texts)))
    )
    assert first_row == (0, texts[0], 4, 0, []) and short_row == (2, "a\nb", 2, 0, [])
    assert second_row == (
        1,
        "x\ny",
        10,
        8,
        [{"start": 1, "end": 6}, {"start": 7, "end": 10}],
    )


def test_handles_edge_case_rows(spark):
    documents = [*make_edge_case_documents(), (1, "same\n" * 100_000)]
    deduplicated_df = remove_repeated_lines(
        with_clashing_columns(create_documents_df(spark, documents))
    )
    duplicate_doc = (9005, dict(documents)[9004])
    expected = [
        (9005, "") if row == duplicate_doc else row for row in documents[:-1]
    ] + [(1, "same\n")]
    assert sorted_rows(deduplicated_df.select("doc_id", "text")) == sorted_rows(
        create_documents_df(spark, expected)
    )
    assert set(rows(deduplicated_df.select("row", "key", "lines"))) == {("kept",) * 3}
    assert rows(
        deduplicated_df.filter("n_removed > 4 AND text != ''").select("doc_id")
    ) == [(1,)]
    assert rows(remove_repeated_lines(create_documents_df(spark, []))) == []


def test_query_matches_reference_sql(spark, sample):
    result_df = deduplicated_lines(spark, sample)
    assert sorted_rows(result_df) == sorted_rows(
        run_reference_sql(sample, "deduplicated_lines")
    )
