"""Replay archived feeds through a streaming job to build its tables from historical data."""

from __future__ import annotations

import uuid
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.execution import run_concurrently
from shelfscope.schemas import Table
from shelfscope.sources.tables import read_table, table_path
from shelfscope.storage import StoragePath
from shelfscope.streaming.job import StreamJob


def replay(
    job: StreamJob, archive_path: str, landing_path: str, num_batches: int = 2
) -> None:
    """Replay the archived rows unchanged, split into ``num_batches`` batches in arrival order.

    The job stops after each batch and resumes from its checkpoint for the next, as it would under
    a scheduler. Afterwards it can continue with live files in the same landing directory.
    """
    spark, replay_id = job.spark, uuid.uuid4().hex

    def get_batch_path(feed: Table, batch_index: int, hidden: bool = False) -> str:
        """Return a batch's directory. If ``hidden``, add a leading underscore so Spark skips it."""
        return f"{table_path(landing_path, feed)}/{'_' if hidden else ''}{replay_id}-{batch_index}"

    write_tasks = (
        partial(batch_df.write.parquet, get_batch_path(feed, batch_index, hidden=True))
        for feed in job.feeds
        for batch_index, batch_df in enumerate(
            _split_into_batches(job, archive_path, feed, num_batches)
        )
    )
    run_concurrently(spark, *write_tasks)
    for batch_index in range(num_batches):
        for feed in job.feeds:
            StoragePath(spark, get_batch_path(feed, batch_index, hidden=True)).rename(
                get_batch_path(feed, batch_index)
            )
        job.catch_up(landing_path)


def _split_into_batches(
    job: StreamJob, archive_path: str, feed: Table, num_batches: int
) -> list[DataFrame]:
    df = read_table(job.spark, archive_path, feed)
    arrival_col = job.arrival
    min_arrival, max_arrival = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_arrival is None:
        return [df] * num_batches
    bounds = [
        min_arrival + (max_arrival + 1 - min_arrival) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        df.filter(F.col(arrival_col).between(start, end - 1))
        for start, end in pairwise(bounds)
    ]
