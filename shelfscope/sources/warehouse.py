"""The star schema, stored as five Parquet tables in one directory."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import filterfalse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.dates import parse_date
from shelfscope.operators.series import between, build_date_filter
from shelfscope.operators.star import StarSchema
from shelfscope.schemas import DATES, FACTS, STAR_TABLES, Table
from shelfscope.scratch import new_scratch_path
from shelfscope.sources.fact_files import FactStore, LayoutError
from shelfscope.sources.months import to_month_partition, get_month_partitions
from shelfscope.sources.tables import (
    create_append_writer,
    create_empty_df,
    build_empty_parquet,
    table_path,
)
from shelfscope.storage import StoragePath

# Session settings (yyyy-MM-dd) that limit the date range of the facts returned by `read_star`.
DATE_RANGE_SETTINGS = ("spark.shelfscope.firstDate", "spark.shelfscope.lastDate")
_SHARED_PATHS = "_shared_paths"
# Empty Parquet file that lets other tools infer the schema of a new dimension table.
_SCHEMA_FILE = "schema.parquet"


class Warehouse:
    """Reads and writes the tables under ``location``. Concurrent writers are not supported.

    Facts are partitioned by month and sorted by date within each file, so a load reads only the
    dates it affects. Fact files also record the ``run_id`` that inserted each row.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def create(self) -> None:
        """Create any missing tables, leaving existing ones unchanged."""
        for table in STAR_TABLES:
            self.finish_replace(table)
            if StoragePath(self.spark, self._path(table)).exists():
                continue
            if table is FACTS:
                self.fact_files().note_highest_key()
            else:
                schema_file = StoragePath(
                    self.spark, f"{self._path(table)}/_{_SCHEMA_FILE}"
                )
                schema_file.write_bytes(build_empty_parquet(table))
                schema_file.rename(f"{self._path(table)}/{_SCHEMA_FILE}")

    def clone(self, location: str | None = None) -> Warehouse:
        """Create a writable shallow clone, in a scratch directory by default.

        The clone references this warehouse's data files without copying them, and writes to the
        clone never affect the source. Do not load into the source while the clone is in use.
        """
        if not StoragePath(self.spark, self.location).exists():
            raise FileNotFoundError(f"no warehouse at {self.location}")
        cloned = Warehouse(
            self.spark, location or new_scratch_path(self.spark, "warehouse")
        )
        if StoragePath(self.spark, cloned.location).exists():
            raise FileExistsError(
                f"cannot clone into {cloned.location}: it already exists"
            )
        for table in STAR_TABLES:
            paths = (StoragePath(self.spark, path) for path in self._paths(table))
            manifest = "\n".join(path.absolute() for path in paths if path.exists())
            cloned._shared_paths(table).write_text(manifest)
        cloned.fact_files().key_note.write_text(self.fact_files().key_note.read_text())
        return cloned

    def read(self, table: Table) -> DataFrame:
        """Read a snapshot of the table with its declared schema. Later appends are not visible."""
        if table is FACTS:
            self.fact_files().require_whole()
        if self._is_new(table):
            return create_empty_df(self.spark, table.schema)
        reader = self.spark.read.schema(table.schema)
        dfs = (
            reader.parquet(path).select(*table.columns) for path in self._paths(table)
        )
        return reduce(DataFrame.union, dfs)

    def star(self) -> StarSchema:
        """Return all five tables as the `StarSchema` that reports take as input."""
        return _WarehouseStarSchema(self)

    def register_views(self) -> None:
        """Register each table as a temporary view of the same name for ``spark.sql``."""
        for table in STAR_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def fact_files(self) -> FactStore:
        *shared_paths, write_path = self._paths(FACTS)
        return FactStore(self.spark, write_path, shared_paths)

    def facts_on(self, dates: Sequence[dt.date]) -> DataFrame:
        """Return the facts for the given dates, without listing other month partitions."""
        months = get_month_partitions(dates)
        return (
            self.fact_files()
            .read(months.__contains__)
            .filter(build_date_filter(dates))
            .drop("run_id")
        )

    def facts_above(self, key: int) -> DataFrame:
        """Return the facts with a surrogate key greater than ``key``, including ``run_id``."""
        return self.fact_files().above(key)

    def highest_key(self, table: Table) -> int:
        """Return the maximum key in ``table`` or in any foreign key referencing it, at least 0.

        Including dangling foreign keys prevents a new row from matching unrelated orphan rows.
        """
        if table is FACTS:
            return self.fact_files().highest_key()
        max_key = 0
        child_tables = (child for child in STAR_TABLES if table in child.parents)
        for source_table in filterfalse(self._is_new, (table, *child_tables)):
            # Predicate pushdown uses file statistics to skip nearly all rows of the child tables.
            higher_keys_df = self.read(source_table).filter(F.col(table.key) > max_key)
            max_key = higher_keys_df.agg(F.max(table.key)).first()[0] or max_key
        return max_key

    def prepare_loading(self) -> None:
        """Raise `LayoutError` unless dates and facts can be appended. Call before any write."""
        self.fact_files().prepare_writing()
        if StoragePath(self.spark, self._path(DATES)).is_file():
            raise LayoutError(
                f"{self._path(DATES)} is one file; adopt the warehouse first"
            )
        if not StoragePath(self.spark, self._path(FACTS)).exists():
            raise FileNotFoundError(f"no fact table in {self.location}")

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows that already have surrogate keys to a dimension table."""
        create_append_writer(df.select(*table.columns)).parquet(self._path(table))

    def append_facts(self, df: DataFrame, above: int) -> int:
        """Append new, deduplicated facts with keys after ``above`` and return the row count."""
        return self.fact_files().append(df, above)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Write a new version of a dimension, then swap it in, keeping the old one as a backup."""
        path = self._path(table)
        version = uuid.uuid4().hex
        df.select(*table.columns).write.parquet(f"{path}.{version}.new")
        StoragePath(self.spark, path).rename(f"{path}.{version}.old")
        self.finish_replace(table)

    def finish_replace(self, table: Table) -> None:
        """Complete any pending `replace` that has already renamed the old table to its backup."""
        for name in StoragePath(
            self.spark, f"{self._path(table)}.*.new"
        ).matching_names():
            stem = f"{self.location}/{name.removesuffix('.new')}"
            if StoragePath(self.spark, f"{stem}.old").exists():
                StoragePath(self.spark, f"{stem}.new").rename(self._path(table))

    def _is_new(self, table: Table) -> bool:
        """Return whether the table has no data files yet, so reading it needs no Spark job."""
        table_dir = StoragePath(self.spark, self._path(table))
        if (
            table_dir.is_file()
            or not table_dir.exists()
            or self._shared_paths(table).exists()
        ):
            return False
        data_glob = StoragePath(self.spark, f"{self._path(table)}/[!_.]*")
        return data_glob.count_matches() <= 1 and data_glob.matching_names() in (
            [],
            [_SCHEMA_FILE],
        )

    def _path(self, table: Table) -> str:
        return table_path(self.location, table)

    def _shared_paths(self, table: Table) -> StoragePath:
        return StoragePath(self.spark, f"{self._path(table)}/{_SHARED_PATHS}")

    def _paths(self, table: Table) -> list[str]:
        return [*self._shared_paths(table).read_text().splitlines(), self._path(table)]


class _WarehouseStarSchema(StarSchema):
    """A warehouse-backed star schema that prunes the month partitions a query does not need."""

    def __init__(
        self,
        warehouse: Warehouse,
        first: dt.date = dt.date.min,
        last: dt.date = dt.date.max,
    ):
        super().__init__(self._read)
        self._warehouse = warehouse
        self._window = (first, last)
        self._months = range(to_month_partition(first), to_month_partition(last) + 1)

    def facts_on(self, dates: Sequence[dt.date]) -> DataFrame:
        first, last = self._window
        return self._warehouse.facts_on(
            [date for date in dates if first <= date <= last]
        )

    def periods(self, newest_first: bool = False) -> Iterator[DataFrame]:
        months = self._warehouse.fact_files().months()
        if not months:
            yield self.facts
        for month in sorted(months or [], reverse=newest_first):
            if month in self._months:
                yield self._facts_in([month])

    def _between(self, first: dt.date, last: dt.date) -> StarSchema:
        return _WarehouseStarSchema(
            self._warehouse, max(first, self._window[0]), min(last, self._window[1])
        )

    def _read(self, table: Table) -> DataFrame:
        if table is FACTS and self._window != (dt.date.min, dt.date.max):
            return self._facts_in(self._months)
        return self._warehouse.read(table)

    def _facts_in(self, months: Sequence[int]) -> DataFrame:
        facts_df = self._warehouse.fact_files().read(months.__contains__)
        return facts_df.filter(between(*self._window)).drop("run_id")


def read_star(spark: SparkSession, location: str) -> StarSchema:
    """Read the star schema at ``location``, applying the session's `DATE_RANGE_SETTINGS` if set."""
    bounds = (spark.conf.get(setting, None) for setting in DATE_RANGE_SETTINGS)
    return (
        Warehouse(spark, location)
        .star()
        .within(*(bound and parse_date(bound) for bound in bounds))
    )
