"""Base classes for jobs that stream landing directories into result tables with checkpointing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfscope.operators.readings import READING_COLUMNS
from shelfscope.schemas import OBSERVATIONS, Table
from shelfscope.scratch import scratch_scope
from shelfscope.sources.tables import table_path
from shelfscope.sources.warehouse import Warehouse

# Spark tracks files up to this age, relative to the newest file, and ignores older ones.
# The default ignores none. If files never arrive late, a shorter age bounds the seen-files cache.
FILE_AGE_SETTING = "spark.shelfscope.maxFileAge"


class StreamJob(ABC):
    """Streams ``feeds`` as files arrive and stores its checkpoint and tables under ``output``.

    Files must arrive ordered by the ``arrival`` column. Order within a batch does not matter.
    """

    feeds: tuple[Table, ...]
    arrival = "seq"

    def __init__(self, spark: SparkSession, output: str):
        self.spark, self.output = spark, output

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the streams of `feeds` into one, using only stateless transformations."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since failed batches are retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the latest batch."""

    def start(
        self,
        landing_path: str,
        interval: str | None = None,
        files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval``, or with ``availableNow``."""
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": self.spark.conf.get(FILE_AGE_SETTING, "36500d"),
        }
        if files_per_batch:
            options["maxFilesPerTrigger"] = files_per_batch
        streams = (
            self.spark.readStream.schema(feed.schema)
            .options(**options)
            .parquet(table_path(landing_path, feed))
            for feed in self.feeds
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._process_and_tidy)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.process(batch_df, batch_id)

    def catch_up(self, landing_path: str, files_per_batch: int | None = None) -> None:
        """Process all files that have arrived since the last checkpoint, then stop."""
        self.start(landing_path, files_per_batch=files_per_batch).awaitTermination()


class ObservationJob(StreamJob):
    """Base class for jobs on the observations feed. Each batch reads the current dimensions."""

    feeds = (OBSERVATIONS,)

    def __init__(self, warehouse: Warehouse, output: str):
        super().__init__(warehouse.spark, output)
        self.warehouse = warehouse

    def prepare(self, observations_df: DataFrame) -> DataFrame:
        return observations_df.select(*READING_COLUMNS)
