"""Streaming version of the daily load."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfscope.plans.ingest import ingest_observations
from shelfscope.schemas import FACTS
from shelfscope.streaming.job import ObservationJob


class SnapshotLoader(ObservationJob):
    """Loads each run into the warehouse as it arrives. Rejected runs are logged and skipped.

    A run must arrive atomically: as a single file or, if ``files_per_batch`` is not set, as a
    directory moved into place. The fact table is the only state. A load inserts only missing rows,
    so replays and retried batches are idempotent.
    """

    arrival = "run_id"

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest_observations(self.warehouse, batch_df)

    def result(self) -> DataFrame:
        return self.warehouse.read(FACTS)
