"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from shelfscope import schemas
from shelfscope.operators import joins
from shelfscope.sources.tables import table_path
from shelfscope.sources.warehouse import Warehouse

TABLES = (
    *schemas.STAR_TABLES,
    schemas.CATALOG_ROWS,
    schemas.SUPPLIER_LISTINGS,
    schemas.CATALOG_LINES,
    schemas.RUNS,
    schemas.OBSERVATIONS,
    schemas.SEARCH_RESPONSES,
    schemas.PRICE_RESPONSES,
    schemas.GENERIC_RESPONSES,
)


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is Friday, 1 March 2024."""
    return dt.date(2024, 2, 29) + dt.timedelta(days=day_number)


def make_timestamp(day_number: int, hours: float = 8) -> dt.datetime:
    return dt.datetime.combine(day(day_number), dt.time(), dt.UTC) + dt.timedelta(
        hours=hours
    )


def amount(value: float | str | None) -> Decimal | None:
    return None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))


def product(
    key, sku=None, name="Lamp", brand=1, category=1, list_price=10, active=True
) -> tuple:
    sku = f"k{key}" if sku is None else sku
    return key, sku, name, brand, category, amount(list_price), day(0), active


def listing(
    seq, sku, name="Lamp", brand="Acme", category_pair=("Home", "Lights"), list_price=10
) -> tuple:
    return seq, sku, name, brand, *category_pair, amount(list_price), day(0)


def make_fact(key, day_number, price, in_stock=True, on_sale=False) -> tuple:
    return (
        key * 10_000 + day_number,
        key,
        day(day_number),
        amount(price),
        in_stock,
        on_sale,
    )


def make_observation(
    seq, run_id, sku, day_number, price, in_stock=True, on_sale=False
) -> tuple:
    return (
        seq,
        run_id,
        sku,
        day(day_number),
        amount(price),
        in_stock,
        on_sale,
        make_timestamp(day_number),
    )


def make_date_row(date: dt.date) -> tuple:
    quarter = (date.month + 2) // 3
    is_weekend = date.weekday() > 4
    return (
        date,
        date.day,
        date.month,
        f"{date:%B}",
        quarter,
        date.year,
        f"{date:%A}",
        is_weekend,
    )


def make_dimensions(*products: tuple) -> dict[str, list[tuple]]:
    """Return `write_tables` keyword arguments for one brand, one category and the given products."""
    return {
        "dim_brand": [(1, "Acme")],
        "dim_category": [(1, "Home", "Lights")],
        "dim_product": list(products),
    }


def write_rows(path: str | Path, table: schemas.Table, data: list[tuple]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(table.columns, row, strict=True)) for row in data]
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(table.schema)), path)


def write_tables(folder: Path, **rows_by_table: list[tuple]) -> str:
    assert rows_by_table.keys() <= {table.name for table in TABLES}
    for table in TABLES:
        write_rows(
            table_path(str(folder), table), table, rows_by_table.get(table.name, [])
        )
    return str(folder)


def create_monthly_warehouse(
    spark: SparkSession, folder: str, facts: list[tuple]
) -> Warehouse:
    """Create a month-partitioned warehouse in ``folder`` from its dimensions, one fact file per day."""
    location = f"{folder}/warehouse"
    for table in schemas.STAR_TABLES[:-1]:
        dimension_rows = rows(pq.read_table(table_path(folder, table)))
        write_rows(f"{table_path(location, table)}/all.parquet", table, dimension_rows)
    for date in {fact[2] for fact in facts}:
        path = f"{table_path(location, schemas.FACTS)}/obs_month={date:%Y%m}/{date}.parquet"
        write_rows(path, schemas.FACTS, [fact for fact in facts if fact[2] == date])
    return Warehouse(spark, location)


def run_duckdb(folder: str, statement: str) -> pa.Table:
    """Run DuckDB SQL against the Parquet tables in a folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, preserving row order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as tuples, sorted by all non-float64 columns with nulls first."""

    def sort_key(row: tuple) -> list[tuple]:
        return [(row[i] is not None, row[i]) for i in sort_indices]

    table = result.toArrow() if isinstance(result, DataFrame) else result
    sort_indices = [
        i for i, dtype in enumerate(table.schema.types) if dtype != pa.float64()
    ]
    return sorted(rows(table), key=sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in order, with a small tolerance for floating-point values."""

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def snapshot_files(folder: str | Path) -> dict[Path, bytes]:
    """Return the contents of every file under a folder, so tests can check that none changed."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def large_table_plans(spark: SparkSession, partitions: int = 4) -> Iterator[None]:
    """Force large-table query plans on small data: no broadcast joins, multiple tasks per stage."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": str(partitions),
    }
    with configured(spark, settings), patch.object(joins, "ALWAYS_BROADCAST_BYTES", -1):
        yield
