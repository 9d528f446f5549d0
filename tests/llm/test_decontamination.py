"""Test winnowing-based decontamination against a brute-force comparison of all windows."""

from __future__ import annotations

import re
from random import Random

import pyarrow as pa
import pytest

from shelfscope.llm import bloom
from shelfscope.llm.decontamination import drop_contaminated, find_contamination, winnow
from shelfscope.llm.queries import benchmark_overlap
from shelfscope.llm.words import split_words
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    run_reference_sql,
    with_clashing_columns,
)
from tests.support import large_table_plans, rows, sorted_rows


def words_of(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(documents, items) -> list[tuple]:
    item_ids_by_window = {}
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    results = []
    for doc_id, text in documents:
        words = words_of(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in {len(window) for window in item_ids_by_window}:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_window.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids - {None}
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_item_ids))
        )
    return sorted(results, key=repr)


def spark_contamination(spark, documents, items, **kwargs) -> list[tuple]:
    input_dfs = create_documents_df(spark, documents), create_documents_df(
        spark, items, "item_id"
    )
    result_df = find_contamination(*map(with_clashing_columns, input_dfs), **kwargs)
    return sorted(rows(result_df.drop("spans")), key=repr)


@pytest.mark.parametrize("gram", [2, 6, 10])
def test_matches_brute_force_with_ties_and_near_matches(spark, gram, monkeypatch):
    rng = Random(gram)

    def make_text(n_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é\n", "a-", "É "], k=n_words))

    items = [
        (item_id, make_text(size))
        for item_id, size in enumerate([5, 7, 9, 10, 11, 14, 30, 30])
    ]
    documents = [(doc_id, make_text(rng.randrange(60))) for doc_id in range(200)]
    monkeypatch.setattr(bloom, "MOST_CELLS", 2)
    with large_table_plans(spark):
        actual = spark_contamination(spark, documents, items, gram=gram)
    assert actual == brute_force_contamination(documents, items)
    assert 0 < sum(row[2] > 0 for row in actual) < len(actual)


def test_detects_ten_word_overlap_at_any_offset_but_not_nine(spark):
    item_words = random_text(Random(3), 40).split()
    documents = [
        (100 * size + start, f"1 2 3 {' '.join(item_words[start : start + size])} 4")
        for size in (9, 10)
        for start in range(31)
    ]
    benchmark_df = create_documents_df(spark, [(5, " ".join(item_words))], "item_id")
    actual = sorted_rows(
        find_contamination(create_documents_df(spark, documents), benchmark_df)
    )
    assert [row[3] for row in actual] == [[]] * 31 + [[{"start": 3, "end": 13}]] * 31
    assert (
        sorted_rows(
            drop_contaminated(create_documents_df(spark, documents), benchmark_df)
        )
        == documents[:31]
    )


def test_winnowing_selects_one_third_of_ngrams():
    positions, _ = winnow(
        split_words(pa.array([random_text(Random(4), 20_000)])), window=10, gram=6
    )
    assert len(positions) / 20_000 == pytest.approx(1 / 3, abs=0.02)


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    documents = make_edge_case_documents()
    long_text = dict(documents)[2**40]
    items = [
        (1, None),
        (2, "?!"),
        (None, "WITHOUT an"),
        (3, "東京"),
        (3, "東京"),
        (4, long_text[-9000:]),
    ]
    assert spark_contamination(spark, documents, items) == brute_force_contamination(
        documents, items
    )
    assert spark_contamination(spark, documents, []) == brute_force_contamination(
        documents, []
    )
    assert spark_contamination(spark, [], items) == []


def test_query_matches_reference_sql(spark, sample):
    expected = sorted_rows(run_reference_sql(sample, "benchmark_overlap"))
    assert sorted_rows(benchmark_overlap(spark, sample)) == expected
    assert any(row[-1] for row in expected)
