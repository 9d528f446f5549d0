"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one. That output is checkpointed to shared
storage, so losing an executor never recomputes an earlier stage. All stages but the last preserve
their input columns, including any extra ones, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.columns import unnest_columns, nest_columns_except_text
from shelfscope.llm.decontamination import drop_contaminated
from shelfscope.llm.jaccard_join import drop_near_duplicates
from shelfscope.llm.language_id import drop_unidentified, train_language_model
from shelfscope.llm.line_dedup import remove_repeated_lines
from shelfscope.llm.queries import packed_pieces
from shelfscope.llm.tables import read_corpus_table
from shelfscope.scratch import IterationCheckpointer

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are at least half in one of the languages labeled in ``lang``.

    Texts that are null or contain no letters are dropped. Rows without ``lang`` are excluded from
    training but scored like any other, as are duplicate rows and rows with a null id.
    """
    return drop_unidentified(docs, train_language_model(docs), MIN_LANGUAGE_SCORE)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of three-line passages and update ``n_chars`` for modified texts.

    Documents left blank by the removal are dropped. Texts that were already null or empty are
    kept, and rows with the same id and text are modified identically.
    """
    deduped_df = remove_repeated_lines(
        nest_columns_except_text(docs, doc_id=F.col("doc_id"))
    )
    is_unchanged = F.col("n_removed") == 0
    return unnest_columns(
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each cluster of exact and near duplicates, with null ids sorted last.

    Texts without words are not clustered. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a ``benchmark`` item, or an entire shorter item.

    Null and empty texts are kept. Each row is checked on its own text, regardless of its id.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a 4,096-token sequence.

    A null or empty text yields only the end token. Every row is packed, regardless of its id.
    """
    return packed_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in the ``sf_dir`` directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer("corpus")
    for _, stage_fn in STAGES:
        docs = checkpointer.advance(stage_fn(spark, docs, sf_dir))
    return docs
