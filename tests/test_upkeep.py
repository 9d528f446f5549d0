"""Tests for warehouse adoption, compaction and repair, including interrupted jobs."""

from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from shelfscope.plans.compaction import compact_facts
from shelfscope.schemas import FACTS, OBSERVATIONS, STAR_TABLES
from shelfscope.sources import fact_files
from shelfscope.sources.tables import read_table, table_path
from shelfscope.storage import StoragePath
from tests.support import (
    day,
    make_fact,
    snapshot_files,
    create_monthly_warehouse,
    product,
    sorted_rows,
)

HISTORY = [
    make_fact(key, day_number, 5)
    for key in (1, 2)
    for day_number in (1, 2, 3, 40, 70, 71)
]


def inject_rename_failure(monkeypatch, first_failing_call: int) -> None:
    call_counter = iter(range(1, 1000))
    original_rename = StoragePath.rename

    def failing_rename(path: StoragePath, target: str) -> None:
        if next(call_counter) >= first_failing_call:
            raise OSError("storage went away")
        original_rename(path, target)

    monkeypatch.setattr(StoragePath, "rename", failing_rename)


def list_data_files(directory) -> set[Path]:
    return {path for path in snapshot_files(directory) if path.suffix == ".parquet"}


def test_compaction_respects_target_size_and_is_idempotent(spark, tables):
    history = [
        make_fact(key, day_number, key)
        for key in range(300)
        for day_number in range(1, 21)
    ]
    warehouse = create_monthly_warehouse(spark, tables(), history)
    [(files_before, files_after)] = compact_facts(
        warehouse, target_bytes=20_000
    ).values()
    assert files_before == 20 and 1 < files_after < 8
    assert compact_facts(warehouse, target_bytes=20_000) == {
        202403: (files_after, files_after)
    }
    assert sorted_rows(warehouse.read(FACTS)) == history


def test_compaction_writes_each_month_in_separate_task_without_sorting(spark, tables):
    history = [
        make_fact(key, day_number, 5)
        for key in (3, 1, 2)
        for day_number in (1, 2, 40, 41)
    ]
    warehouse = create_monthly_warehouse(spark, tables(), history)
    assert compact_facts(warehouse) == {202403: (2, 1), 202404: (2, 1)}

    compacted_files = list(
        Path(table_path(warehouse.location, FACTS)).glob("obs_month=*/*.parquet")
    )
    # A task uses the same file name in every partition directory, so distinct names imply
    # separate tasks. A sort would change the product order.
    assert len({path.name for path in compacted_files}) == 2
    for path in compacted_files:
        assert pq.read_table(path)["product_id"].to_pylist() == [3, 1, 2] * 2


def test_compaction_keeps_original_files_when_verification_fails(
    spark, tables, monkeypatch
):
    warehouse = create_monthly_warehouse(spark, tables(), HISTORY)
    original_write = fact_files.write_months
    monkeypatch.setattr(
        fact_files,
        "write_months",
        lambda facts, path: original_write(facts.limit(3), path),
    )
    with pytest.raises(OSError, match="differ"):
        compact_facts(warehouse)
    assert sorted_rows(warehouse.read(FACTS)) == HISTORY
