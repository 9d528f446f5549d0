"""Queries that run each text operator with production settings on the tables in a directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm.decontamination import find_contamination
from shelfscope.llm.html_extraction import extract_main_text
from shelfscope.llm.jaccard_join import cluster_near_duplicates
from shelfscope.llm.language_id import identify_languages, train_language_model
from shelfscope.llm.line_dedup import remove_repeated_lines
from shelfscope.llm.lm_scoring import cross_entropy_difference
from shelfscope.llm.packing import pack_documents
from shelfscope.llm.quality import score_quality, train_classifiers
from shelfscope.llm.sharding import assign_shards
from shelfscope.llm.tables import read_corpus_table

SHARDS = 24
TOKENIZER_FILENAME = "word_bpe_49k.json"


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and position in 24 shuffled, row-balanced shards."""
    sharded_df = assign_shards(read_corpus_table(spark, data_dir, "documents"), SHARDS)
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(documents.select("doc_id", "text"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram benchmark overlap: words matched and items matched."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference: high-quality, non-toxic subset vs. corpus."""
    target_df = read_corpus_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic = 0"
    )
    return cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"), target_df
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and degree at a word 5-gram Jaccard threshold of 0.8."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a third of the corpus held out from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = train_language_model(documents.filter(~_is_held_out()))
    return identify_languages(documents.select("doc_id", "text"), model).select(
        "doc_id", _is_held_out().alias("held_out"), "lang_pred", "score", "spans"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score quality and toxicity, using ``source`` as the host and ``lang`` as the path."""
    documents = read_corpus_table(spark, data_dir, "documents")
    classifiers = train_classifiers(
        documents, read_corpus_table(spark, data_dir, "labels")
    )
    return score_quality(
        documents, classifiers, host=F.col("source"), path=F.col("lang")
    )


def packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's checksum and position in the 4,096-token sequences."""
    return packed_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")


def packed_pieces(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME
    )
    return pack_documents(documents, tokenizer_path).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "ids",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
