"""Score document quality and toxicity from text features and site-level priors.

For each label, a logistic regression classifier uses text statistics and per-word log odds. Its
output is then combined with the posterior rate of the document's path within its host, so the site
prior decides ambiguous cases while strong evidence in the text overrides it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.batches import to_binary_array, rebatch_by_text_size
from shelfscope.llm.quality_features import (
    WORD_BITS,
    TextFeatures,
    extract_text_features,
)
from shelfscope.llm.sharing import share
from shelfscope.llm.site_priors import with_site_rates
from shelfscope.scratch import stage, staged

LABELS = ("quality", "toxic")
_WORD_PRIOR = 1.0
_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class Classifier:
    """Logistic model with hashed-word log odds, weights (intercept last) and base log odds."""

    word_odds: np.ndarray
    weights: np.ndarray | None
    base_odds: float

    def log_odds(self, features: TextFeatures) -> np.ndarray:
        if self.weights is None:
            return np.full(len(features.shape), self.base_odds)
        matrix = features.with_word_odds(self.word_odds[features.words].astype(float))
        return np.where(
            matrix[:, 0] > 0,
            matrix @ self.weights[:-1] + self.weights[-1],
            self.base_odds,
        )


def train_classifiers(
    documents: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> dict[str, Classifier]:
    """Train one classifier each for ``quality`` and ``toxic``, the 0/1 columns of ``labels``.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by a hash
    of ``doc_id``. This bounds both the broadcast of their ids and the features collected to the
    driver. Null labels and labels with no matching document are ignored. Duplicate labels are
    resolved by majority vote, with ties counting as 1. If a label has only one class, its
    classifier always predicts the base rate.
    """
    majority_votes = [
        F.round(F.avg(label)).cast("int").alias(label) for label in LABELS
    ]
    deduped_labels = (
        labels.groupBy("doc_id").agg(*majority_votes).dropna("all", subset=list(LABELS))
    )
    matched_labels = deduped_labels.join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    texts = documents.select("doc_id", F.col("text").cast("string"))
    with staged(
        texts.join(F.broadcast(sample), "doc_id").fillna(-1), "examples"
    ) as examples:
        counts = _count_words_by_label(examples)
        training_rows = _build_training_rows(examples, counts)
    classifiers = {}
    for label, label_counts in zip(LABELS, counts):
        labelled = training_rows.filter(training_rows[label].to_numpy() >= 0).sort_by(
            f"{label}_features"
        )
        features = np.frombuffer(b"".join(labelled[f"{label}_features"].to_pylist()))
        targets = labelled[label].to_numpy() > 0
        class_totals = label_counts[:, -1]
        weights = (
            _fit_logistic_regression(features.reshape(len(targets), -1), targets)
            if class_totals.all()
            else None
        )
        word_odds = _word_log_odds(label_counts[:, :-1], class_totals).astype(
            np.float32
        )
        classifiers[label] = Classifier(
            word_odds, weights, _base_log_odds(class_totals)
        )
    return classifiers


def score_quality(
    documents: DataFrame, classifiers: dict[str, Classifier], host: Column, path: Column
) -> DataFrame:
    """Return per-document ``quality`` and ``toxic`` posterior probabilities and a ``keep`` flag.

    The components of each score are included: ``<label>_text`` is the classifier's probability,
    and ``<label>_host`` and ``<label>_path`` are the rates among the site's other documents in the
    whole corpus. ``keep`` requires at least one word, ``quality >= 0.5`` and ``toxic <= 0.5``.

    A text that is null or has no words gets its site's rate. A null host or path is treated as ''.
    Every row is scored and contributes to its site's rate, including rows with null or duplicate
    ids. Empty input produces empty output, and extra columns are ignored.
    """
    broadcast_classifiers = share(documents.sparkSession, classifiers)
    text_score_cols = [f"{label}_text" for label in LABELS]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = extract_text_features(batch["text"])
            scored_batch = batch.drop_columns("text")
            for label in LABELS:
                log_odds = broadcast_classifiers.value[label].log_odds(features)
                scored_batch = scored_batch.append_column(
                    f"{label}_odds", pa.array(log_odds)
                )
            yield scored_batch.append_column(
                "has_words", pa.array(features.shape[:, 0] > 0)
            )

    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"),
        F.coalesce(path.cast("string"), F.lit("")).alias("path"),
        F.col("text").cast("string").alias("text"),
    )
    odds_fields = ", ".join(f"{label}_odds double" for label in LABELS)
    schema = f"doc_id long, host string, path string, {odds_fields}, has_words boolean"
    scored_df = stage(texts.mapInArrow(classify, schema), "evidence")
    text_probs = {label: _sigmoid(F.col(f"{label}_odds")) for label in LABELS}
    site_rates_df = with_site_rates(scored_df.withColumns(text_probs), LABELS)

    def posterior(label: str) -> Column:
        prior = F.least(F.greatest(f"{label}_path", F.lit(1e-6)), F.lit(1 - 1e-6))
        log_likelihood_ratio = F.col(f"{label}_odds") - classifiers[label].base_odds
        return _sigmoid(log_likelihood_ratio + F.log(prior / (1 - prior))).alias(label)

    keep = (
        F.col("has_words") & (posterior("quality") >= 0.5) & (posterior("toxic") <= 0.5)
    )
    return site_rates_df.withColumnsRenamed(dict(zip(LABELS, text_score_cols))).select(
        "doc_id",
        *map(posterior, LABELS),
        keep.alias("keep"),
        *(f"{label}_{level}" for label in LABELS for level in ("text", "host", "path")),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _count_words_by_label(examples: DataFrame) -> np.ndarray:
    """Return document frequencies as ``[label, class, word]``, with class totals as word -1."""
    shape = (len(LABELS), 2, 2**WORD_BITS + 1)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for batch in rebatch_by_text_size(batches):
            features = extract_text_features(batch["text"])
            for label, label_counts in zip(LABELS, counts):
                targets = batch[label].to_numpy()
                for class_counts, in_class in zip(
                    label_counts, (targets == 0, targets > 0)
                ):
                    np.add.at(
                        class_counts, features.words[in_class[features.owners]], 1
                    )
                    class_counts[-1] += in_class.sum()
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.ravel()[nonzero_indices]}
        )

    partial_counts = examples.mapInArrow(count_partition, "cell long, count long")
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    counts = np.zeros(shape, np.int32)
    counts.ravel()[total_counts["cell"].to_numpy()] = total_counts["count"].to_numpy()
    return counts


def _build_training_rows(examples: DataFrame, counts: np.ndarray) -> pa.Table:
    """Collect each example's labels and features, using leave-one-out word log odds."""
    broadcast_counts = share(examples.sparkSession, counts)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            features = extract_text_features(batch["text"])
            output_batch = batch.select(LABELS)
            for label, label_counts in zip(LABELS, broadcast_counts.value):
                targets = batch[label].to_numpy()[features.owners]
                leave_one_out_counts = label_counts[:, features.words] - np.array(
                    [targets == 0, targets > 0]
                )
                matrix = features.with_word_odds(
                    _word_log_odds(leave_one_out_counts, label_counts[:, -1])
                )
                serialized = to_binary_array(
                    np.arange(len(matrix) + 1) * matrix.shape[1], matrix
                )
                output_batch = output_batch.append_column(
                    f"{label}_features", serialized
                )
            yield output_batch

    fields = [f"{label} int" for label in LABELS] + [
        f"{label}_features binary" for label in LABELS
    ]
    return examples.mapInArrow(featurize, ", ".join(fields)).toArrow()


def _base_log_odds(class_totals: np.ndarray) -> float:
    return float(np.log((class_totals[1] + 1) / (class_totals[0] + 1)))


def _word_log_odds(counts: np.ndarray, class_totals: np.ndarray) -> np.ndarray:
    """Return each word's log odds relative to the base rate, shrunk by one standard error."""
    smoothed = (
        counts + (_WORD_PRIOR * (class_totals + 1) / (class_totals.sum() + 2))[:, None]
    )
    log_odds = np.log(smoothed[1] / smoothed[0]) - _base_log_odds(class_totals)
    return np.sign(log_odds) * np.maximum(
        np.abs(log_odds) - np.sqrt((1 / smoothed).sum(axis=0)), 0
    )


def _fit_logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit ridge logistic regression on standardised features and return raw-scale weights."""
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.02)
    design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    ridge = _L2_PENALTY * np.eye(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + ridge
        weights += np.linalg.solve(
            hessian, design.T @ (targets - probs) - ridge @ weights
        )
    coefficients = weights[:-1] / scale
    return np.append(coefficients, weights[-1] - coefficients @ mean)
