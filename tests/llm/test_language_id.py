"""Test Viterbi decoding against the standard recurrence, and language ID on synthetic languages."""

from __future__ import annotations

import zlib
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfscope.llm.batches import counts_to_offsets
from shelfscope.llm.language_id import (
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from shelfscope.llm.queries import predicted_languages
from shelfscope.llm.viterbi import decode_spans
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    random_text,
    stored,
    with_clashing_columns,
)
from tests.support import rows, sorted_rows

ALPHABETS = {"aa": "abcdefgh", "bb": "efghijkl", "cy": "абвгдежз", "hi": "कखगघि"}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    examples = [
        (random_text(rng, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for _ in range(20)
    ]
    examples += [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    return train_language_model(
        spark.createDataFrame(examples, "text string, lang string")
    )


@pytest.mark.parametrize("penalty", [0, 3, 40, 10_000])
def test_decoded_spans_have_optimal_score(penalty):
    offsets = counts_to_offsets([0, 1, 127, 0, 128, 700, 3, 1500, 0])
    scores = np.random.default_rng(penalty).integers(-9, 1, (4, offsets[-1]), np.int32)
    spans = decode_spans(scores, offsets, penalty)
    labels = np.repeat(spans.labels, spans.ends - spans.starts)
    for start, end in pairwise(offsets):
        best_scores = np.zeros(4)
        doc_labels = labels[start:end]
        for word_scores in scores[:, start:end].T:
            best_scores = (
                np.maximum(best_scores, best_scores.max() - penalty) + word_scores
            )
        n_switches = np.count_nonzero(np.diff(doc_labels))
        assert (
            scores[doc_labels, np.arange(start, end)].sum() - penalty * n_switches
            == best_scores.max()
        )


def test_segments_mixed_text_at_language_boundaries(model):
    rng = Random(9)
    segments = [
        random_text(rng, n, alphabet)
        for n, alphabet in ((30, "abcd"), (90, "ijkl"), (1, ALPHABETS["cy"]))
    ]
    text = "🌲 İ1. " + " — ".join(segments).upper()
    [prediction] = model.label(pa.array([text]), switch_penalty=10).to_pylist()
    spans = [
        (text[span["start"] : span["end"]].lower(), span["lang"])
        for span in prediction["spans"]
    ]
    assert spans[0][0].endswith(segments[0]) and spans[1:] == [
        (segments[1], "bb"),
        (segments[2], "cy"),
    ]
    assert (prediction["lang_pred"], prediction["score"]) == (
        "bb",
        pytest.approx(0.74, abs=0.04),
    )


def test_loanword_and_combining_marks_do_not_split_spans(model):
    context = random_text(Random(10), 20, "abcd")
    loanword_pred, combining_marks_pred = model.label(
        pa.array([f"{context} kill {context}", "किखि"]), 10
    ).to_pylist()
    assert [span["lang"] for span in loanword_pred["spans"]] == ["aa"]
    assert combining_marks_pred["spans"] == [{"start": 0, "end": 4, "lang": "hi"}]


def test_handles_edge_case_rows(spark, model):
    documents = [*make_edge_case_documents(), (1, "12 + ́ ?"), (2, "ελληνικά")]
    docs_df = with_clashing_columns(create_documents_df(spark, documents))
    predictions = rows(
        identify_languages(docs_df, model).select("text", "lang_pred", "score", "found")
    )
    assert len(predictions) == len(documents) and model.languages == sorted(ALPHABETS)
    for text, lang, score, passthrough in predictions:
        assert (
            lang in ALPHABETS
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
        assert 0 <= score <= 1 and passthrough == "kept"
    assert predictions[-1][2] == 0
    retained_ids = {
        doc_id for doc_id, *_ in rows(drop_unidentified(docs_df, model, 0.5))
    }
    assert {9004, 2**40} <= retained_ids and retained_ids.isdisjoint(
        {1, 2, 9001, 9002, 9003}
    )
    assert rows(identify_languages(create_documents_df(spark, []), model)) == []


def test_empty_model_predicts_undetermined_and_keeps_nonempty_text(spark):
    empty_model = train_language_model(
        spark.createDataFrame([], "text string, lang string")
    )
    docs_df = create_documents_df(spark, [(1, "words"), (2, "")])
    predictions_df = identify_languages(docs_df, empty_model).select(
        "lang_pred", "score"
    )
    assert rows(predictions_df) == [("und", 0)] * 2
    assert rows(drop_unidentified(docs_df, empty_model, 0.5)) == [(1, "words")]


def test_holdout_accuracy_is_high_without_label_leakage(spark, sample, tmp_path):
    documents = stored(sample, "documents").sort_by("doc_id").to_pylist()
    holdout_mask = [
        zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1 for row in documents
    ]
    masked_docs = [
        row | {"lang": "wrong"} if is_holdout else row
        for row, is_holdout in zip(documents, holdout_mask)
    ]
    pq.write_table(pa.Table.from_pylist(masked_docs), tmp_path / "documents.parquet")
    predictions = sorted_rows(predicted_languages(spark, str(tmp_path)))
    assert [row[1] for row in predictions] == holdout_mask
    is_correct = [
        row[2] == doc["lang"] for row, doc in zip(predictions, documents) if row[1]
    ]
    assert np.mean(is_correct) > 0.98
