"""Test the data persisted by fact loads. The failed responses are synthetic."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from shelfscope.schemas import FACTS, OBSERVATIONS
from shelfscope.sources import fact_files
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse
from tests.support import (
    make_timestamp,
    day,
    make_fact,
    product,
    make_dimensions,
    sorted_rows,
)

DIMENSION_ROWS = make_dimensions(product(1), product(2))


def run(run_id, day_number, mode="feed", started=None) -> tuple:
    return run_id, day(day_number), mode, make_timestamp(started or day_number)


def history(warehouse: Warehouse) -> list[tuple]:
    return sorted_rows(warehouse.read(FACTS).drop(FACTS.key))


def prices(warehouse: Warehouse) -> dict[tuple[int, dt.date], float]:
    return {(key, date): float(price) for key, date, price, *_ in history(warehouse)}


def test_task_retries_write_identical_facts_and_surrogate_keys(spark, awkward, empty):
    @F.udf("boolean")
    def fail_first_attempt() -> bool:
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")
        return True

    facts_df = read_table(spark, awkward, FACTS).withColumn(
        "run_id", F.lit(1).cast("long")
    )
    facts_df = facts_df.repartition(4, "product_id")
    baseline = Warehouse(spark, empty).clone()
    retried = Warehouse(spark, empty).clone()
    written = retried.append_facts(
        facts_df.filter(fail_first_attempt.asNondeterministic()()), above=0
    )
    assert written == baseline.append_facts(facts_df, above=0)
    assert sorted_rows(retried.read(FACTS)) == sorted_rows(baseline.read(FACTS))
