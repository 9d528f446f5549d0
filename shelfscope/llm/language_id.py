"""Language identification that also labels the spans of mixed-language text.

A word's script narrows the candidates to the languages written in it. Among those, the word is
scored by its character n-grams. The Viterbi path over these scores, with a penalty for each
language switch, gives the spans, and a text's language is the one with the most letters in them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.batches import (
    counts_to_offsets,
    slice_by_bytes,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
)
from shelfscope.llm.columns import unnest_columns, nest_columns
from shelfscope.llm.scripts import (
    N_SCRIPTS,
    ScriptWords,
    build_script_table,
    split_script_words,
)
from shelfscope.llm.sharing import share
from shelfscope.llm.viterbi import decode_spans
from shelfscope.llm.words import distinct, hash_spans

UNDETERMINED = "und"
MAX_LANGUAGES = 256
_MAX_NGRAM_SIZE = 4
_FEATURE_BITS = 17
_NUM_FEATURES = 2**_FEATURE_BITS
_NGRAM_HASH_MULTIPLIER = np.uint32(2654435761)
# Scores are fixed-point integers in units of 1/16 nat.
_UNITS_PER_NAT = 16
_EXCLUDED_SCORE = -(2**20)
_MIN_SCRIPT_SHARE = 0.02
_POOLED_SHARE = 0.01
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, end: long, lang: string>>"


@dataclass(frozen=True)
class LanguageModel:
    """The n-gram log-likelihoods, scripts and log prior of each language."""

    languages: list[str]
    weights: np.ndarray
    written_in: np.ndarray
    priors: np.ndarray
    scripts: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Predict the language, score and spans of each text."""
        words = split_script_words(texts, self.scripts)
        scores = self._word_scores(words, switch_penalty)
        spans = decode_spans(
            scores, words.bounds, round(switch_penalty * _UNITS_PER_NAT)
        )
        span_offsets = np.searchsorted(spans.starts, words.bounds)
        text_indices = offsets_to_parent_indices(span_offsets)

        span_scores = np.add.reduceat(scores, spans.starts, axis=1, dtype=np.int64)
        odds = np.exp((span_scores - span_scores.max(axis=0)) / _UNITS_PER_NAT)
        word_lengths = words.ends - words.starts
        is_known_script = self.written_in.any(axis=0)[words.scripts]
        weighted_letters = (
            odds
            / odds.sum(axis=0)
            * np.add.reduceat(word_lengths * is_known_script, spans.starts)
        )
        letter_counts = np.diff(counts_to_offsets(word_lengths)[words.bounds])
        shares = [
            np.bincount(text_indices, row, len(texts)) for row in weighted_letters
        ] / np.maximum(letter_counts, 1)

        names = pa.array([*self.languages, UNDETERMINED])
        span_fields = {
            "start": words.starts[spans.starts] - words.text_starts[text_indices],
            "end": words.ends[spans.ends - 1] - words.text_starts[text_indices],
            "lang": names.take(spans.labels),
        }
        result = {
            "lang_pred": names.take(
                np.where(letter_counts > 0, shares.argmax(axis=0), len(names) - 1)
            ),
            "score": np.minimum(shares.max(axis=0), 1.0),
            "spans": to_list_array(
                span_offsets, pa.record_batch(span_fields).to_struct_array()
            ),
        }
        return pa.record_batch(result).to_struct_array()

    def _word_scores(self, words: ScriptWords, switch_penalty: float) -> np.ndarray:
        """Return a ``[language, word]`` matrix of scores relative to each word's best language.

        The margin is clipped so that a name or loanword does not start a span of its own.
        """
        unique_indices, inverse, word_ids, features = _extract_ngram_features(words)
        weight_sums = [
            np.bincount(word_ids, row.take(features), len(unique_indices))
            for row in self.weights
        ]
        is_candidate = self.written_in[:, words.scripts[unique_indices]]
        log_likelihoods = np.where(
            is_candidate, np.array(weight_sums) / _MAX_NGRAM_SIZE, -1e30
        )
        max_margin = (
            switch_penalty + words.ends[unique_indices] - words.starts[unique_indices]
        ) / 2
        margins = (
            np.maximum(log_likelihoods - log_likelihoods.max(axis=0), -max_margin)
            * _UNITS_PER_NAT
        )
        margins[~is_candidate & is_candidate.any(axis=0)] = _EXCLUDED_SCORE
        scores = np.rint(margins).astype(np.int32).take(inverse, axis=1)
        first_words = words.bounds[:-1][np.diff(words.bounds) > 0]
        scores[:, first_words] += np.rint(self.priors * _UNITS_PER_NAT).astype(
            np.int32
        )[:, None]
        return scores


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of every full ``text`` that has a ``lang``.

    Counts are pre-aggregated within each task. The model takes 0.5 MB per language, for at most
    256 languages. If the labelled texts contain no letters, its only language is ``und``.
    """
    script_table = build_script_table()
    shared_scripts = share(labelled.sparkSession, script_table)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(_NUM_FEATURES + N_SCRIPTS))
        for batch in rebatch_by_text_size(batches, 2**21):
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                totals[lang.as_py()] += _count_features(
                    split_script_words(texts, shared_scripts.value)
                )
                _check_language_count(len(totals))
        for lang, counts in totals.items():
            features = np.flatnonzero(counts)
            langs = pa.repeat(lang, len(features))
            yield pa.record_batch(
                {"lang": langs, "feature": features, "count": counts[features]}
            )

    examples = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")
    ).dropna()
    _check_language_count(examples.select("lang").distinct().count())
    partial_counts = examples.mapInArrow(
        count_partition, "lang string, feature long, count double"
    )
    feature_counts = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(feature_counts["lang"].unique().to_pylist()) or [UNDETERMINED]
    counts = np.zeros((len(languages), _NUM_FEATURES + N_SCRIPTS))
    lang_indices = pc.index_in(feature_counts["lang"], pa.array(languages)).to_numpy()
    counts[lang_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()

    ngram_counts = counts[:, :_NUM_FEATURES]
    letter_counts = counts[:, _NUM_FEATURES:]
    frequencies = ngram_counts / np.maximum(ngram_counts.sum(axis=1, keepdims=True), 1)
    weights = np.log(
        frequencies + _POOLED_SHARE * frequencies.mean(axis=0) + 1e-12
    ).astype(np.float32)
    letter_totals = letter_counts.sum(axis=1)
    written_in = letter_counts > _MIN_SCRIPT_SHARE * letter_totals[:, None]
    priors = np.log((letter_totals + 1) / (letter_totals.max() + 1))
    return LanguageModel(languages, weights, written_in, priors, script_table)


def identify_languages(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = 10.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` for each full ``text``, without a shuffle.

    A span has ``start`` and ``end`` (exclusive) in code points, and a ``lang``. A language switch
    costs ``switch_penalty`` nats. ``score`` is the fraction of letters in the predicted language,
    with each span weighted by its probability. Ties go to the language whose name sorts first.

    A text that is null or has no letters is ``und`` with score 0. Letters in a script that no
    trained language uses count toward no language. Rows are processed independently, so ids may be
    null or duplicated. Empty input gives empty output. The result columns overwrite input columns
    of the same name.
    """
    predictions = nest_columns(
        documents,
        found=_predict_language(documents.sparkSession, model, switch_penalty),
    )
    return unnest_columns(
        predictions,
        **{name: predictions.found[name] for name in ("lang_pred", "score", "spans")},
    )


def drop_unidentified(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float,
    switch_penalty: float = 10.0,
) -> DataFrame:
    """Keep, unchanged, the rows that have letters and reach ``min_score`` in `identify_languages`.

    An empty model cannot score texts, so it only drops those without letters.
    """
    predictions = nest_columns(
        documents,
        found=_predict_language(documents.sparkSession, model, switch_penalty),
    )
    threshold = min_score if model.written_in.any() else 0.0
    return unnest_columns(
        predictions.filter(
            (F.size("found.spans") > 0) & (F.col("found.score") >= threshold)
        )
    )


def _predict_language(
    spark: SparkSession, model: LanguageModel, switch_penalty: float
) -> Column:
    shared_model = share(spark, model)
    max_bytes = 2**23 // max(4, len(model.languages))

    @F.arrow_udf(_RESULT_SCHEMA)
    def label(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in slice_by_bytes(texts, max_bytes))
        return pa.concat_arrays(
            [shared_model.value.label(chunk, switch_penalty) for chunk in chunks]
        )

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for each filter on its result.
    return label.asNondeterministic()(F.col("text").cast("string"))


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")


def _count_features(words: ScriptWords) -> np.ndarray:
    """Return the count of each n-gram feature, followed by the letter count of each script."""
    _, inverse, word_ids, features = _extract_ngram_features(words)
    ngram_counts = np.bincount(features, np.bincount(inverse)[word_ids], _NUM_FEATURES)
    return np.concatenate(
        [ngram_counts, np.bincount(words.scripts, words.ends - words.starts, N_SCRIPTS)]
    )


def _extract_ngram_features(words: ScriptWords) -> tuple[np.ndarray, ...]:
    """Hash the character n-grams of each distinct word, padded with a space on both sides.

    Returns the unique and inverse indices from `distinct`, then each n-gram's word id and feature.
    """
    word_lengths = words.ends - words.starts
    unique_indices, inverse = distinct(
        hash_spans(words.codes.tobytes(), 4 * words.starts, 4 * word_lengths)
    )
    offsets = counts_to_offsets(word_lengths[unique_indices] + 2)
    codes = words.codes[
        concat_ranges(words.starts[unique_indices] - 1, np.diff(offsets))
    ]
    codes[offsets[:-1]] = codes[offsets[1:] - 1] = ord(" ")
    char_word_ids = offsets_to_parent_indices(offsets)
    hashes = np.ones(len(codes), np.uint32)
    word_ids, features = [], []
    for shift in range(_MAX_NGRAM_SIZE):
        n_ngrams = len(codes[shift:])
        hashes = (hashes[:n_ngrams] + codes[shift:]) * _NGRAM_HASH_MULTIPLIER
        within_word = char_word_ids[:n_ngrams] == char_word_ids[shift:]
        word_ids.append(char_word_ids[shift:][within_word])
        features.append(hashes[within_word] >> (32 - _FEATURE_BITS))
    return (
        unique_indices,
        inverse,
        np.concatenate(word_ids),
        np.concatenate(features).astype(np.int64),
    )
