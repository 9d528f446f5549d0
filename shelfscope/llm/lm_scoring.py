"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

One n-gram model is trained on the target documents and one on all documents. They share their
vocabulary, order and smoothing, so a token's two losses differ only by what distinguishes the
target. Every word and n-gram in the corpus is counted, keyed by a 64-bit hash. The vocabulary and
the counts stay distributed, and each block of documents receives only the part that it needs. Only
the totals of a bounded number of common n-grams, which many blocks need, are broadcast instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfscope.llm.batches import (
    counts_to_offsets,
    find_group_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
    rebatch_by_group,
)
from shelfscope.llm.columns import select_keyed_texts
from shelfscope.llm.words import distinct, split_lowercase_words, mix64, salted_hash
from shelfscope.scratch import stage, staged

TOKENS_PER_BLOCK = 2**19
# An n-gram has at most one row per block, so a salted key holds a fraction of one task's rows.
BLOCKS_PER_SALT = 2**16
# These two control which totals are broadcast and which are shuffled. Neither affects the counts.
BROADCAST_GRAMS = 2**21
SAMPLED_BLOCKS = 64
_BLOCK_SAMPLING_RATIO = 8
_BLOCKS_PER_TASK = 64
_WORDS_PER_COUNT_BATCH = 2**22
_HASH_RANGES = [(low, low + 2**62 - 1) for low in range(-(2**63), 2**63, 2**62)]
_SCORING_PASSES = 2
_SLOT_BITS = 32
# The Parquet v2 writer delta-encodes integers, which keeps ascending values compact.
_COMPACT_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BOUNDARY, _UNKNOWN = 1, 2
_NGRAM_SCHEMA = "gram long, place long, target_count long, count long"
_SCORES_SCHEMA = "doc_id long, n_tokens long, in_target boolean, target_loss double, background_loss double"


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    order: int = 2,
    smoothing: float = 500.0,
) -> DataFrame:
    """Compute each document's mean loss per token under both models, in bits, and their difference.

    ``target_ids`` selects the target by ``doc_id``; to target external texts, add them to the
    documents. The lower its ``score``, the more a document resembles the target. Scoring is
    leave-one-out: a document's own counts are excluded, so being in the target is no advantage.
    The vocabulary consists of the words that occur at least twice in the corpus, however large it
    is, one unknown token for all words that occur once, and an end-of-text token. Each order backs
    off to the one below with ``smoothing`` pseudo-counts in the target model, and with
    proportionally more in the larger background model.

    Returns ``doc_id``, ``n_tokens``, ``in_target``, ``target_loss``, ``background_loss`` and
    ``score``. A null or empty text consists of just the end token. Every row is counted and scored,
    even if its id is null or duplicated. Target ids may be duplicated or unmatched, and a model
    without documents is uniform. Empty input gives empty output, and extra columns are ignored.
    Both inputs are read several times and must be deterministic.
    """
    if order < 1:
        raise ValueError(f"order must be at least 1, not {order}")
    spark = documents.sparkSession
    corpus = select_keyed_texts(documents).drop("key").fillna("", "text")
    unique_target_ids = (
        target_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    )
    partition_hash = F.hash("doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))

    with _eager_shuffle_cleanup(spark):
        counts = stage(_count_words(corpus.withColumn("draw", partition_hash)), "words")
        text_counts, token_counts = _count_texts_and_tokens(
            counts.filter(F.col("word").isNull()), unique_target_ids
        )
        words = counts.filter(F.col("word").isNotNull())
        is_repeated = F.col("count") > 1
        models = _NgramModels(
            order,
            words.filter(is_repeated).count() + _UNKNOWN,
            smoothing,
            text_counts,
            token_counts,
        )
        n_blocks = 1 + int(token_counts[1]) // TOKENS_PER_BLOCK

        # Route each target id and singleton word to its document's block, as a row with null text.
        blocks = corpus.unionByName(unique_target_ids, True).withColumn(
            "draw", partition_hash
        )
        blocks = blocks.unionByName(
            words.filter(~is_repeated).select("word", "draw"), True
        )
        blocks = blocks.withColumn("block", F.pmod("draw", n_blocks).cast("long")).drop(
            "draw"
        )

        common_grams = spark.sparkContext.broadcast(
            _common_grams(blocks, n_blocks, models)
        )
        with staged(
            _count_ngrams(blocks, n_blocks, models, common_grams),
            "grams",
            **_COMPACT_PARQUET_OPTIONS,
        ) as grams:
            common_totals = spark.sparkContext.broadcast(_sum_common_ngrams(grams))
            other_block_counts = _count_in_other_blocks(grams, n_blocks)
        scores = _score_documents(
            blocks, other_block_counts, models, common_grams, common_totals
        )
    for broadcast in (common_grams, common_totals):
        broadcast.destroy()
    return scores.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _count_texts_and_tokens(
    doc_lengths: DataFrame, target_ids: DataFrame
) -> np.ndarray:
    """Return the text counts and the token counts, each as a (target, whole corpus) pair."""
    sums = [
        F.zeroifnull(F.sum(column))
        for column in ("texts", F.col("texts") + F.col("count"))
    ]
    target_lengths = doc_lengths.join(target_ids, "doc_id", "left_semi")
    return np.array([df.agg(*sums).first() for df in (target_lengths, doc_lengths)]).T


def _count_words(texts: DataFrame) -> DataFrame:
    """Return each ``word`` hash, its ``count``, and the partition hash (``draw``) of a text with it.

    The same pass emits a row with a null word for each ``doc_id``, holding its number of ``texts``
    and the ``count`` of their words. Words are lowercased and split on whitespace.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush_buffer() -> pa.RecordBatch:
            hashes, partition_hashes = map(np.concatenate, zip(*buffer))
            buffer.clear()
            unique_indices, inverse = distinct(hashes)
            return make_batch(
                word=hashes[unique_indices],
                count=np.bincount(inverse),
                draw=partition_hashes[unique_indices],
            )

        def make_batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
            nulls = pa.nulls(len(columns["count"]), pa.int64())
            return pa.record_batch(
                {name: columns.get(name, nulls) for name in column_names}
            )

        buffer: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in rebatch_by_text_size(batches):
            words = split_lowercase_words(batch["text"])
            doc_lengths = np.diff(words.bounds)
            yield make_batch(
                doc_id=batch["doc_id"],
                count=doc_lengths,
                texts=np.ones_like(doc_lengths),
            )
            partition_hashes = np.repeat(
                batch["draw"].cast(pa.int64()).to_numpy(), doc_lengths
            )
            buffer.append((words.hashes.view(np.int64), partition_hashes))
            if sum(len(hashes) for hashes, _ in buffer) >= _WORDS_PER_COUNT_BATCH:
                yield flush_buffer()
        if buffer:
            yield flush_buffer()

    column_names = ("word", "doc_id", "count", "texts", "draw")
    partial_counts = texts.mapInArrow(
        count_partition, ", ".join(f"{name} long" for name in column_names)
    )
    return partial_counts.groupBy("word", "doc_id").agg(
        F.sum("count").alias("count"),
        F.sum("texts").alias("texts"),
        F.min("draw").alias("draw"),
    )


def _common_grams(blocks: DataFrame, n_blocks: int, models: _NgramModels) -> np.ndarray:
    """Return the sorted hashes of up to `BROADCAST_GRAMS` n-grams found in the most sampled blocks."""
    n_sampled = min(SAMPLED_BLOCKS, n_blocks // _BLOCK_SAMPLING_RATIO)
    if n_sampled < 2:
        return np.empty(0, np.int64)
    sample = blocks.filter(F.col("block") < n_sampled).groupBy("block")
    grams = sample.applyInArrow(
        lambda rows: pa.table({"gram": models.tally(rows)[0]}), "gram long"
    )
    block_frequencies = (
        grams.groupBy("gram").agg(F.count("*").alias("blocks")).filter("blocks > 1")
    )
    with staged(block_frequencies, "common") as block_frequencies:
        histogram = dict(block_frequencies.groupBy("blocks").count().collect())
        while sum(histogram.values()) > BROADCAST_GRAMS:
            del histogram[min(histogram)]
        most_common = block_frequencies.filter(
            F.col("blocks").isin(list(histogram))
        ).select("gram")
        return np.sort(most_common.toArrow()["gram"].to_numpy())


def _choose_num_tasks(spark: SparkSession, n_blocks: int) -> int:
    """Choose a task count that fills the cores evenly, with at most `_BLOCKS_PER_TASK` blocks each."""
    cores = spark.sparkContext.defaultParallelism
    return min(n_blocks, cores * -(-n_blocks // (cores * _BLOCKS_PER_TASK)))


def _count_ngrams(
    blocks: DataFrame, n_blocks: int, models: _NgramModels, common_grams: Broadcast
) -> DataFrame:
    """Count n-grams per block. ``place`` packs the block id and the n-gram's slot in that block.

    The ``common_grams`` are pre-aggregated over all blocks of a task. Their rows have a null
    ``gram``, and their ``place`` is their index in ``common_grams``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        column_names = ["gram", "place", "target_count", "count"]
        common_totals = np.zeros((2, len(common_grams.value)), np.int64)
        for rows in rebatch_by_group(batches, ["block"]):
            for start, end in pairwise(find_group_offsets(rows, ["block"])):
                keys, counts = models.tally(rows[start:end])
                is_common, positions = _lookup_sorted(keys, common_grams.value)
                for total, block_counts in zip(common_totals, counts):
                    total[positions] += block_counts[is_common]
                slots = np.flatnonzero(~is_common)
                positions = (rows["block"][start].as_py() << _SLOT_BITS) + slots
                yield pa.record_batch(
                    [keys[slots], positions, *counts.take(slots, 1)], column_names
                )
        positions = np.flatnonzero(common_totals[1])
        null_grams = pa.nulls(len(positions), pa.int64())
        common_rows = pa.table(
            [null_grams, positions, *common_totals.take(positions, 1)], column_names
        )
        yield from common_rows.to_batches(TOKENS_PER_BLOCK)

    n_tasks = _choose_num_tasks(blocks.sparkSession, n_blocks)
    partitioned = blocks.repartitionById(n_tasks, F.col("block").cast("int"))
    return partitioned.sortWithinPartitions("block").mapInArrow(
        count_partition, _NGRAM_SCHEMA
    )


def _lookup_sorted(
    keys: np.ndarray, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``keys`` found in the sorted array ``known``, and their positions in it."""
    positions = np.searchsorted(known, keys)
    found = positions < len(known)
    found[found] = known[positions[found]] == keys[found]
    return found, positions[found]


def _sum_common_ngrams(grams: DataFrame) -> list[np.ndarray]:
    """Return the target and corpus totals of the common n-grams, in the order of their hashes."""
    totals = (
        grams.filter(F.col("gram").isNull())
        .groupBy("place")
        .sum("target_count", "count")
    )
    return [total.to_numpy() for total in totals.toArrow().sort_by("place").columns[1:]]


def _count_in_other_blocks(grams: DataFrame, n_blocks: int) -> DataFrame:
    """Count each n-gram's occurrences in all other blocks, if any, by ``block`` and ``slot``.

    The hash ranges are processed sequentially, so only one range's shuffle is on disk at a time.
    Few tasks write each shuffle, which avoids tiny shuffle blocks in a large corpus.
    """
    n_tasks = _choose_num_tasks(grams.sparkSession, n_blocks)
    shards = (
        grams.filter(F.col("gram").between(*hash_range)).coalesce(n_tasks)
        for hash_range in _HASH_RANGES
    )
    with _eager_shuffle_cleanup(grams.sparkSession):
        parts = [
            stage(
                _totals_less_own(shard, n_blocks), "counts", **_COMPACT_PARQUET_OPTIONS
            )
            for shard in shards
        ]
    counts = reduce(DataFrame.union, parts).coalesce(n_tasks)
    return counts.select(
        F.shiftright("place", _SLOT_BITS).alias("block"),
        F.col("place").bitwiseAND(2**_SLOT_BITS - 1).alias("slot"),
        "target_count",
        "count",
    )


def _totals_less_own(grams: DataFrame, n_blocks: int) -> DataFrame:
    """For each ``place`` of an n-gram in several blocks, return its totals minus that block's counts.

    An n-gram has at most one row per block, so its window partition is small. Beyond
    `BLOCKS_PER_SALT` blocks, a salted join spreads those rows across tasks instead. Both sides of
    the join use every column, which lets Spark reuse one shuffle exchange.
    """
    n_salts = -(-n_blocks // BLOCKS_PER_SALT)
    n_tasks = -(-n_blocks // len(_HASH_RANGES))
    sums = {"target_total": F.sum("target_count"), "total": F.sum("count")}
    if n_salts == 1:
        window_sums = {
            name: total.over(Window.partitionBy("gram")) for name, total in sums.items()
        }
        shared_grams = (
            grams.repartition(n_tasks, "gram")
            .withColumns(window_sums)
            .filter("total > count")
        )
    else:
        salt = F.shiftright("place", _SLOT_BITS) % n_salts
        grams = grams.withColumn("salt", salt).repartition(n_tasks, "gram", "salt")
        partial_totals = grams.groupBy("gram", "salt").agg(
            *(total.alias(name) for name, total in sums.items()),
            (F.min("place") < F.max("place")).alias("shared"),
        )
        totals = partial_totals.groupBy("gram").agg(
            *(F.sum(name).alias(name) for name in sums),
            (F.bool_or("shared") | (F.count("*") > 1)).alias("shared"),
            F.explode(F.collect_list("salt")).alias("salt"),
        )
        shared_grams = grams.join(
            totals.filter("shared").hint("shuffle_hash"), ["gram", "salt"]
        )
    return shared_grams.select(
        "place",
        (F.col("target_total") - F.col("target_count")).alias("target_count"),
        (F.col("total") - F.col("count")).alias("count"),
    )


def _score_documents(
    blocks: DataFrame,
    other_block_counts: DataFrame,
    models: _NgramModels,
    common_grams: Broadcast,
    common_totals: Broadcast,
) -> DataFrame:
    """Compute both losses for every document, in several passes to limit shuffle data on disk."""

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return models.score(block, counts, common_grams.value, common_totals.value)

    def score_pass(pass_index: int) -> DataFrame:
        in_pass = F.col("block") % _SCORING_PASSES == pass_index
        grouped_blocks, grouped_counts = (
            df.filter(in_pass).groupBy("block") for df in (blocks, other_block_counts)
        )
        return grouped_blocks.cogroup(grouped_counts).applyInArrow(
            score_block, _SCORES_SCHEMA
        )

    parts = [
        stage(score_pass(pass_index), "scores") for pass_index in range(_SCORING_PASSES)
    ]
    return reduce(DataFrame.union, parts)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends, not on garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _load_block_documents(block: pa.Table) -> pa.Table:
    """Return the block's rows with non-null text, with an added ``in_target`` flag."""
    is_document = block["text"].is_valid()
    documents = block.filter(is_document)
    target_ids = block["doc_id"].filter(pc.invert(is_document)).drop_null()
    return documents.append_column(
        "in_target", pc.is_in(documents["doc_id"], target_ids)
    )


def _stable_argsort(hashes: np.ndarray) -> np.ndarray:
    """Return a stable argsort, presorting for speed with the indices packed into the low bits."""
    index_mask = 2 ** len(hashes).bit_length() - 1
    approx_order = np.sort(hashes & ~index_mask | np.arange(len(hashes))) & index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def _find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values across all ``columns``, which may be empty."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


@dataclass(frozen=True)
class _NgramModels:
    """Parameters of both models, excluding n-gram counts. Pairs are (target, whole corpus)."""

    order: int
    symbols: int
    smoothing: float
    texts: np.ndarray
    tokens: np.ndarray

    def tally(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the block's distinct n-gram hashes and their counts. A hash's index is its slot."""
        grams, in_target = self._grams(block)
        keys, counts = np.unique(grams, return_counts=True)
        slots = np.searchsorted(keys, np.sort(grams[in_target]))
        return keys, np.array([np.bincount(slots, minlength=len(keys)), counts])

    def _grams(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each order, the hash of the n-gram ending at each token and its target flag."""
        documents = _load_block_documents(block)
        words = split_lowercase_words(documents["text"])
        is_singleton = np.asarray(
            pc.is_in(words.hashes.view(np.int64), block["word"].drop_null())
        )
        tokens = np.insert(
            np.where(is_singleton, _UNKNOWN, words.hashes), words.bounds[1:], _BOUNDARY
        )
        doc_lengths = np.diff(words.bounds) + 1
        positions = concat_ranges(0, doc_lengths)
        grams = [tokens]
        for lag in range(1, self.order):
            lagged_tokens = np.where(positions >= lag, np.roll(tokens, lag), _BOUNDARY)
            grams.append(mix64(salted_hash(grams[-1], lag) + lagged_tokens))
        in_target = np.tile(
            np.repeat(documents["in_target"].to_numpy(), doc_lengths), self.order
        )
        return np.concatenate(grams).view(np.int64), in_target

    def score(
        self,
        block: pa.Table,
        other_block_counts: pa.Table,
        common_grams: np.ndarray,
        common_totals: list[np.ndarray],
    ) -> pa.Table:
        """Compute the losses from the block's counts, ``other_block_counts`` and ``common_totals``."""
        hashes, in_target = self._grams(block)
        block = _load_block_documents(block)
        doc_lengths = np.diff(
            np.flatnonzero(np.split(hashes, self.order)[0] == _BOUNDARY), prepend=-1
        )
        doc_offsets = counts_to_offsets(doc_lengths)
        doc_indices = offsets_to_parent_indices(doc_offsets)
        sort_order = _stable_argsort(hashes)

        # After the stable sort, an n-gram's occurrences are contiguous, as are those within one text.
        hashes = hashes[sort_order]
        gram_offsets = _find_run_offsets(hashes)
        gram_doc_offsets = _find_run_offsets(
            hashes, np.tile(doc_indices, self.order)[sort_order]
        )
        is_common, common_indices = _lookup_sorted(
            hashes[gram_offsets[:-1]], common_grams
        )
        leave_one_out_counts = np.empty((2, len(hashes)), np.int64)
        for model_index, (name, is_counted) in enumerate(
            [
                ("target_count", in_target[sort_order]),
                ("count", np.ones_like(in_target)),
            ]
        ):
            prefix_sums = counts_to_offsets(is_counted)
            totals = np.diff(prefix_sums[gram_offsets])
            totals[other_block_counts["slot"].to_numpy()] += other_block_counts[
                name
            ].to_numpy()
            totals[is_common] = common_totals[model_index][common_indices]
            own_counts = np.repeat(
                np.diff(prefix_sums[gram_doc_offsets]), np.diff(gram_doc_offsets)
            )
            leave_one_out_counts[model_index][sort_order] = (
                np.repeat(totals, np.diff(gram_offsets)) - own_counts
            )

        in_target = block["in_target"].to_numpy()
        scores = block.select(["doc_id", "in_target"]).add_column(
            1, "n_tokens", pa.array(doc_lengths)
        )
        for model_index, (name, in_model) in enumerate(
            [("target_loss", in_target), ("background_loss", np.ones_like(in_target))]
        ):
            scale = max(self.tokens[model_index], 1) / (
                self.tokens[0] or max(self.tokens[model_index], 1)
            )
            probability = 1 / self.symbols
            pseudo_count = scale * self.symbols
            context_counts = (self.tokens[model_index] - in_model * doc_lengths)[
                doc_indices
            ]
            for counts in np.split(leave_one_out_counts[model_index], self.order):
                probability = (counts + pseudo_count * probability) / (
                    context_counts + pseudo_count
                )
                # The n-gram ending at one token is the next token's context at the next higher order.
                context_counts = np.roll(counts, 1)
                pseudo_count = scale * self.smoothing
                context_counts[doc_offsets[:-1]] = self.texts[model_index] - in_model
            losses = np.add.reduceat(-np.log2(probability), doc_offsets[:-1])
            scores = scores.append_column(name, pc.divide(losses, doc_lengths))
        return scores
