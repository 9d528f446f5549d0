"""Column expressions and DataFrame helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_DOC_ID = 2**63 - 1


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then text hash.

    Rows with equal keys are duplicates of the same document.
    """
    sort_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID))
    return F.struct(sort_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def doc_id_from_key(key: Column) -> Column:
    """Extract the ``doc_id`` from a `document_key`."""
    return F.nullif(key["id"], F.lit(_MAX_DOC_ID))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id``, ``key`` and ``text``."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        document_key().alias("key"),
        F.col("text").cast("string").alias("text"),
    )


def nest_columns(rows: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with ``temp_columns``."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in temp_columns.items())
    )


def nest_columns_except_text(documents: DataFrame, **temp_columns: Column) -> DataFrame:
    """Like `nest_columns`, but keep ``text`` at the top level, for operators that replace it.

    The nested copy is blanked so that the text is not carried twice.
    """
    nested_df = nest_columns(documents, text=F.col("text"), **temp_columns)
    return nested_df.withColumn("row", F.col("row").withField("text", F.lit("")))


def unnest_columns(rows: DataFrame, **results: Column) -> DataFrame:
    """Reverse `nest_columns` and add ``results``, replacing input columns of the same name."""
    field_names = rows.schema["row"].dataType.names
    columns = {name.lower(): F.col("row")[name].alias(name) for name in field_names}
    columns |= {name: column.alias(name) for name, column in results.items()}
    return rows.select(*columns.values())


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda in ``func`` uses it."""
    return F.transform(F.array(value), func)[0]


def prevent_inlining(value: Column) -> Column:
    """Wrap a `withColumn` expression so later filters read the column instead of recomputing it."""
    return F.explode(F.array(value))


def spans_to_positions(spans: Column) -> Column:
    """Expand half-open ``[start, end)`` spans into sorted, distinct positions."""
    positions = F.transform(
        spans, lambda span: F.sequence(span["start"], span["end"] - 1)
    )
    return F.sort_array(F.array_distinct(F.flatten(positions)))


def positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct positions into spans of consecutive values."""

    def build_spans(values: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                values, lambda pos, i: ~F.get(values, i + step).eqNullSafe(pos + step)
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: make_span(first, last + 1),
        )

    return bind(positions, build_spans)


def make_span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))
