"""Fact table storage: monthly partitions, with a key high-water mark for each partition."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.execution import run_concurrently
from shelfscope.operators.ranking import with_file_positions
from shelfscope.schemas import FACTS
from shelfscope.scratch import observe_counts, staged
from shelfscope.sources.months import MONTH_COLUMN, list_month_partitions, with_month
from shelfscope.sources.tables import create_append_writer, create_empty_df
from shelfscope.storage import StoragePath

# Fact files also record the run that added each row.
STORED_FACT_SCHEMA = FACTS.schema.add("run_id", "long")
_ANY_MONTH = "any"


class LayoutError(ValueError):
    """A table's storage layout does not support the requested operation."""


class FactStore:
    """The fact table stored at ``path`` and in any read-only ``shared`` directories."""

    def __init__(self, spark: SparkSession, path: str, shared: Iterable[str] = ()):
        self._spark = spark
        self.path = path
        self._paths = [*shared, path]
        self.key_note = StoragePath(spark, f"{path}/_highest_keys")
        self._swap_note = StoragePath(spark, f"{path}/_swapping")

    def months(self) -> list[int] | None:
        """Return the sorted month partitions, or None if any facts are not partitioned by month."""
        if any(map(self._is_flat, self._paths)):
            return None
        return sorted(
            {
                month
                for path in self._paths
                for month in list_month_partitions(self._spark, path)
            }
        )

    def read(self, month_filter: Callable[[int], bool]) -> DataFrame:
        """Read the partitions matching ``month_filter``, plus any unpartitioned files.

        Files in pruned partitions are not listed.
        """
        self.require_whole()
        dfs = []
        for path in self._paths:
            months = filter(month_filter, list_month_partitions(self._spark, path))
            folders = (
                [path]
                if self._is_flat(path)
                else [f"{path}/{MONTH_COLUMN}={m}" for m in months]
            )
            if folders:
                dfs.append(
                    self._spark.read.schema(STORED_FACT_SCHEMA)
                    .parquet(*folders)
                    .select(*STORED_FACT_SCHEMA.names)
                )
        return (
            reduce(DataFrame.union, dfs)
            if dfs
            else create_empty_df(self._spark, STORED_FACT_SCHEMA)
        )

    def above(self, key: int) -> DataFrame:
        """Read facts with a key greater than ``key``, pruning partitions by high-water mark."""
        max_keys = self.key_note.read_note()

        def may_have_higher_keys(month: int) -> bool:
            return (
                max_keys is None or max_keys.get(str(month), max_keys[_ANY_MONTH]) > key
            )

        return self.read(may_have_higher_keys).filter(F.col(FACTS.key) > key)

    def highest_key(self) -> int:
        """Return the highest allocated key, at least 0. Scans data only if metadata is missing."""
        if max_keys := self.key_note.read_note():
            return max(max_keys.values())
        if self.months() == []:
            return 0
        return self.above(0).agg(F.max(FACTS.key)).first()[0] or 0

    def file_sizes(self, month: int) -> list[int]:
        return StoragePath(
            self._spark, f"{self.path}/{MONTH_COLUMN}={month}/*.parquet"
        ).matching_sizes()

    def prepare_writing(self) -> None:
        """Raise `LayoutError` if the table is unpartitioned; finish any interrupted `rewrite`."""
        # Once a directory has partition subdirectories, Spark ignores its top-level files.
        if self._is_flat(self.path):
            raise LayoutError(
                f"{self.path} is not stored by month; adopt the warehouse first"
            )
        self._finish_rewrite()

    def require_whole(self) -> None:
        """Raise `LayoutError` if a `rewrite` is incomplete, as a partition may be missing."""
        if self._swap_note.read_note():
            raise LayoutError(
                f"a rewrite of {self.path} is unfinished; any load completes it"
            )

    def require_own_files(self) -> None:
        """Raise `LayoutError` for a shallow clone, which cannot `rewrite` its shared files."""
        if len(self._paths) > 1:
            raise LayoutError(
                f"{self.path} shares its files; adopt the warehouse instead"
            )

    def append(self, rows: DataFrame, above: int) -> int:
        """Append facts with consecutive surrogate keys from ``above + 1``; return the row count.

        The rows are staged so that a retried task assigns the same keys. The key range is reserved
        before the write, so a crash can leave gaps but never causes duplicate keys.
        """
        self.prepare_writing()
        sorted_df, observation = observe_counts(
            sort_for_write(rows), F.collect_set(MONTH_COLUMN).alias("months")
        )
        with staged(
            sorted_df.select(*STORED_FACT_SCHEMA.names[1:], MONTH_COLUMN), "facts"
        ) as staged_df:
            row_count = observation.get["rows"]
            months = observation.get["months"]
            if row_count:
                max_keys = self.key_note.read_note() or {_ANY_MONTH: above}
                self.key_note.write_note(
                    max_keys | {str(month): above + row_count for month in months}
                )
                numbered_df = with_file_positions(
                    staged_df, F.col("_metadata.row_index")
                )
                keyed_df = numbered_df.withColumn(FACTS.key, F.col("position") + above)
                write_months(keyed_df, self.path)
        return row_count

    def note_highest_key(self) -> None:
        """Record the key high-water mark if missing, so the first load avoids a full table scan."""
        if self.key_note.read_note() is None:
            self.key_note.write_note({_ANY_MONTH: self.highest_key()})

    def rewrite(self, months: Collection[int], rows: DataFrame) -> None:
        """Replace entire month partitions with ``rows``, after verifying the new files by checksum.

        The old partitions are kept under ``_rewrites``. Once the swap marker is written, any later
        write to the table completes the swap first.
        """
        name = self._begin_rewrite()
        write_months(rows, f"{self.path}/{name}/new")
        self._swap_if_intact(name, months, rows)

    def merge(self, file_counts: Mapping[int, int]) -> None:
        """Compact each month into its target number of files, using the same swap as `rewrite`.

        Each file covers a date range and is written by its own task. Rows stream through the task
        in their existing sorted runs, so memory usage does not depend on file size.
        """

        def compact_month(month: int) -> None:
            rows = self.read(month.__eq__)
            repartitioned_df = rows.repartitionByRange(
                file_counts[month], "date_id", "product_id"
            )
            write_months(
                repartitioned_df, f"{self.path}/{name}/new/{MONTH_COLUMN}={month}"
            )

        name = self._begin_rewrite()
        # Write months separately: Spark would run a union of single-partition months in one task.
        run_concurrently(
            self._spark, *(partial(compact_month, month) for month in file_counts)
        )
        self._swap_if_intact(name, file_counts, self.read(file_counts.__contains__))

    def _begin_rewrite(self) -> str:
        self.prepare_writing()
        self.require_own_files()
        return f"_rewrites/{uuid.uuid4().hex}"

    def _swap_if_intact(
        self, name: str, months: Collection[int], rows: DataFrame
    ) -> None:
        written_df = self._spark.read.schema(STORED_FACT_SCHEMA).parquet(
            f"{self.path}/{name}/new"
        )
        if _compute_checksum(written_df) != _compute_checksum(rows):
            raise OSError(
                f"the files in {self.path}/{name} differ from the rows written to them"
            )
        written_months = list_month_partitions(self._spark, f"{self.path}/{name}/new")
        self._swap_note.write_note(
            {"folder": name, "emptied": sorted(set(months) - set(written_months))}
        )
        self._finish_rewrite()

    def _finish_rewrite(self) -> None:
        pending_swap = self._swap_note.read_note()
        if not pending_swap:
            return
        backup_path, staging_path = (
            f"{self.path}/{pending_swap['folder']}/{subdir}"
            for subdir in ("old", "new")
        )
        for month in (
            *pending_swap["emptied"],
            *list_month_partitions(self._spark, staging_path),
        ):
            for source, target in ((self.path, backup_path), (staging_path, self.path)):
                partition_path = StoragePath(
                    self._spark, f"{source}/{MONTH_COLUMN}={month}"
                )
                if partition_path.exists():
                    partition_path.rename(f"{target}/{MONTH_COLUMN}={month}")
        self._swap_note.write_note({})

    def _is_flat(self, path: str) -> bool:
        """Return whether ``path`` is a single file or contains data outside month partitions."""
        if StoragePath(self._spark, path).is_file():
            return True
        names = StoragePath(self._spark, f"{path}/[!_.]*").matching_names()
        return any(not name.startswith(f"{MONTH_COLUMN}=") for name in names)


def sort_for_write(facts: DataFrame) -> DataFrame:
    """Add the month column and sort by date within partitions to enable data skipping."""
    return with_month(facts).sortWithinPartitions(MONTH_COLUMN, "date_id", "product_id")


def write_months(facts: DataFrame, path: str) -> None:
    """Append keyed facts to month partitions, writing one file per task and month.

    If ``path`` is itself a partition directory, the facts must all belong to that month and are
    written without sorting.
    """
    facts = facts.select(*STORED_FACT_SCHEMA.names)
    if path.rpartition("/")[2].startswith(f"{MONTH_COLUMN}="):
        create_append_writer(facts).parquet(path)
    else:
        create_append_writer(sort_for_write(facts)).partitionBy(MONTH_COLUMN).parquet(
            path
        )


def _compute_checksum(facts: DataFrame) -> tuple:
    return facts.agg(
        F.count("*"), F.sum(F.xxhash64(*STORED_FACT_SCHEMA.names).cast("decimal(38,0)"))
    ).first()
