"""Parquet tables written in numbered, idempotent batches that are safe to retry after a crash."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.sources.tables import create_empty_df, read_or_empty
from shelfscope.storage import StoragePath

# Spark config key for the number of buckets in a new `SkuBucketedTable`.
BUCKETS_SETTING = "spark.shelfscope.skuBuckets"
_VERSION_MARKER_PREFIX = "_version_"


class VersionedTable:
    """A table where each batch writes a full snapshot, computed from the previous version.

    Versions alternate between two directories and become visible only once committed, so a failed
    write never corrupts the version that readers and retries depend on.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self._versions(), default=-1) + 1

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read_before(self.next_version())

    def read_before(self, version: int) -> DataFrame:
        """Read the snapshot preceding ``version``, which is empty for version 0."""
        if version == 0:
            return create_empty_df(self._spark, self._schema)
        if version - 1 not in self._versions():
            raise FileNotFoundError(f"version {version - 1} of {self._path} is missing")
        return self._spark.read.schema(self._schema).parquet(self._folder(version - 1))

    def write(self, version: int, df: DataFrame) -> None:
        """Write ``version``, overwriting ``version - 2``, and then write its commit marker."""
        folder = self._folder(version)
        df.select(*self._schema.names).write.mode("overwrite").parquet(folder)
        StoragePath(
            self._spark, f"{folder}/{_VERSION_MARKER_PREFIX}{version}"
        ).write_text("")

    def _folder(self, version: int) -> str:
        return f"{self._path}/{'odd' if version % 2 else 'even'}"

    def _versions(self) -> list[int]:
        markers = StoragePath(
            self._spark, f"{self._path}/*/{_VERSION_MARKER_PREFIX}*"
        ).matching_names()
        return [int(marker.removeprefix(_VERSION_MARKER_PREFIX)) for marker in markers]


class SkuBucketedTable:
    """A table with one row per SKU, where each batch rewrites only the affected hash buckets.

    Data is plain Parquet, partitioned by ``bucket`` and ``batch_id``, and each bucket is read from
    its latest batch. Spark publishes partitions one at a time, so a batch is committed only once
    its metadata is written. Partitions written by this instance are deleted once no retry can need
    them; those written by earlier processes are retained.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._written: set[str] = set()
        bucket_counts = [commit["buckets"] for commit in self._notes().values()]
        self._buckets = (
            bucket_counts[0]
            if bucket_counts
            else int(spark.conf.get(BUCKETS_SETTING, "16"))
        )

    def bucket(self) -> Column:
        """Return a column with the hash bucket of each row's ``sku``."""
        return F.pmod(F.xxhash64("sku"), self._buckets)

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self._notes(), default=-1) + 1

    def progress(self) -> int | None:
        """Return the progress value recorded with the latest commit, if any."""
        return self._notes().get(self.next_version() - 1, {}).get("progress")

    def read(self) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return self.read_before(self.next_version(), range(self._buckets))

    def read_before(self, version: int, buckets: Collection[int]) -> DataFrame:
        """Read the given buckets as of the version preceding ``version``."""
        if version and version - 1 not in self._notes():
            raise FileNotFoundError(f"version {version - 1} of {self._path} is missing")
        partitions_per_bucket = (
            self._partitions_before(version, bucket) for bucket in buckets
        )
        folders = [partitions[-1] for partitions in partitions_per_bucket if partitions]
        if not folders:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders)

    def write(self, version: int, df: DataFrame, progress: int | None = None) -> None:
        """Replace the buckets that have rows in ``df``, and then commit the version."""
        bucketed_df = df.select(*self._schema.names, self.bucket().alias("bucket"))
        self._undo_failed_attempt(version, bucketed_df)
        writer = (
            bucketed_df.hint("rebalance", "bucket")
            .withColumn("batch_id", F.lit(version))
            .write
        )
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket", "batch_id").parquet(self._path)
        commit = {"version": version, "buckets": self._buckets, "progress": progress}
        self._note_path(version).write_note(commit)
        for bucket in self._buckets_of(version):
            self._written.add(self._partition(bucket, version))
            for folder in self._written.intersection(
                self._partitions_before(version, bucket)[:-1]
            ):
                StoragePath(self._spark, folder).delete()
                self._written.remove(folder)

    def _undo_failed_attempt(self, version: int, bucketed_df: DataFrame) -> None:
        """Roll back buckets that a failed attempt wrote and this retry will not overwrite."""
        if attempted_buckets := self._buckets_of(version):
            for bucket in attempted_buckets - set(
                bucketed_df.agg(F.collect_set("bucket")).first()[0]
            ):
                writer = self.read_before(version, [bucket]).write.mode("overwrite")
                writer.parquet(self._partition(bucket, version))

    def _buckets_of(self, version: int) -> set[int]:
        return {
            bucket
            for bucket in range(self._buckets)
            if StoragePath(self._spark, self._partition(bucket, version)).exists()
        }

    def _partitions_before(self, version: int, bucket: int) -> list[str]:
        """Return a bucket's partition paths for batches before ``version``, oldest first."""
        dir_names = StoragePath(
            self._spark, self._partition(bucket, "*")
        ).matching_names()
        batch_ids = sorted(int(name.removeprefix("batch_id=")) for name in dir_names)
        return [
            self._partition(bucket, batch_id)
            for batch_id in batch_ids
            if batch_id < version
        ]

    def _partition(self, bucket: int, batch_id: int | str) -> str:
        return f"{self._path}/bucket={bucket}/batch_id={batch_id}"

    def _notes(self) -> dict[int, dict]:
        commits = (self._note_path(parity).read_note() for parity in (0, 1))
        return {commit["version"]: commit for commit in commits if commit}

    def _note_path(self, version: int) -> StoragePath:
        """Return the commit file path. Two files alternate so one survives an interrupted write."""
        return StoragePath(self._spark, f"{self._path}/_progress_{version % 2}")


class AppendOnlyTable:
    """A table where each batch adds one ``batch_id`` partition, which a retry overwrites."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path = spark, path
        self._schema = StructType.fromDDL(f"{schema}, batch_id bigint")

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return read_or_empty(self._spark, self._path, self._schema)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return self._spark.read.schema(self._schema[:-1]).parquet(
            self._folder(batch_id)
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write one batch, overwriting any previous attempt."""
        writer = df.select(*self._schema.names[:-1]).write.mode("overwrite")
        writer.parquet(self._folder(batch_id))

    def _folder(self, batch_id: int) -> str:
        return f"{self._path}/batch_id={batch_id}"
