"""Checks for the schema's not-null, unique and foreign-key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.star import StarSchema
from shelfscope.schemas import STAR_TABLES, Table


def constraint_violations(star: StarSchema) -> DataFrame:
    """Count the ``violations`` of every constraint on the five tables, including zero counts."""
    partial_counts = (
        df for table in STAR_TABLES for df in _count_violations(star, table)
    )
    return (
        reduce(DataFrame.union, partial_counts)
        .groupBy("finding.table_name", "finding.rule", "finding.column_name")
        .agg(F.sum("finding.violations").alias("violations"))
    )


def _count_violations(star: StarSchema, table: Table) -> Iterator[DataFrame]:
    """Yield a table's partial violation counts. Each key is counted by value in a separate shuffle."""
    df = star.table(table)
    required_columns = [name for name in table.columns if name not in table.optional]
    unique_keys = [columns for columns in ((table.key,), table.natural_key) if columns]

    def build_finding(rule: str, columns: Sequence[str], violations: Column) -> Column:
        return F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.lit(",".join(columns)).alias("column_name"),
            violations.cast("long").alias("violations"),
        ).alias("finding")

    def count_by_key(columns: Sequence[str]) -> DataFrame:
        return df.dropna(subset=columns).groupBy(*columns).count()

    all_rules = F.array(
        *(
            build_finding("not_null", [name], F.count_if(F.isnull(name)))
            for name in required_columns
        ),
        *(build_finding("unique", columns, F.lit(0)) for columns in unique_keys),
        *(
            build_finding("foreign_key", [parent.key], F.lit(0))
            for parent in table.parents
        ),
    )
    yield df.agg(all_rules.alias("rules")).select(F.explode("rules").alias("finding"))

    count = F.col("count")
    for columns in unique_keys:
        yield count_by_key(columns).filter(count > 1).select(
            build_finding("unique", columns, count - 1)
        )
    for parent in table.parents:
        orphans_df = count_by_key([parent.key]).join(
            star.table(parent), parent.key, "left_anti"
        )
        yield orphans_df.select(build_finding("foreign_key", [parent.key], count))
