"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

from collections.abc import Iterable
from importlib.resources import files
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "row key Shard slot bucket draw lines sketch found score host count a.b".split()
)


def random_text(rng: Random, n_words: int, alphabet: str = "abcdefgh") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def make_edge_case_documents() -> list[Document]:
    """Return null, empty, blank, duplicate, duplicate-ID, null-ID, non-ASCII and very long documents."""
    rng = Random(0)
    duplicate_text = "\n".join(random_text(rng, 6) for _ in range(4))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n\n"),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, duplicate_text),
        (9005, "another text under the same id"),
        (None, "a text without an id"),
        (None, None),
        (-7, "Größe 🌲 naïve\x00 東京 é"),
        (2**40, "\n".join(random_text(rng, 10) for _ in range(3000))),
        (9006, "x" * 5000),
    ]


def create_documents_df(
    spark: SparkSession, documents: Iterable[Document], id_col: str = "doc_id"
) -> DataFrame:
    schema = pa.schema([(id_col, pa.int64()), ("text", pa.string())])
    records = [{id_col: doc_id, "text": text} for doc_id, text in documents]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def with_clashing_columns(documents: DataFrame) -> DataFrame:
    return documents.select(
        "*", *(F.lit("kept").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def stored(data_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table_name}.parquet")


def run_reference_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the reference SQL for ``query_name`` in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.register(table_name, stored(data_dir, table_name))
        sql = (files("shelfscope.llm") / "sql" / f"{query_name}.sql").read_text("utf-8")
        return connection.sql(sql).to_arrow_table()
