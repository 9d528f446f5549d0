"""Compact the small fact files produced by daily loads and backfills."""

from __future__ import annotations

import logging

from shelfscope.sources.fact_files import FactStore
from shelfscope.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 2**20
# Compact a month once its file count reaches this multiple of its target file count.
_EXCESS_FILE_RATIO = 1.5


def compact_facts(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> dict[int, tuple]:
    """Compact months with too many files and return each month's file count before and after.

    Fact keys and values are preserved. A month smaller than ``target_bytes`` becomes one file.
    The new files are validated before they replace the old ones, which are kept as a backup; see
    `FactFiles.merge`. A rerun completes an interrupted compaction and is otherwise a no-op.
    """
    if target_bytes < 1:
        raise ValueError("the target file size must be positive")
    warehouse.prepare_loading()
    fact_store = warehouse.fact_files()
    fact_store.require_own_files()
    counts_before = {
        month: len(fact_store.file_sizes(month)) for month in fact_store.months()
    }
    # Merged files compress better, which can lower the target file count again.
    while target_counts := _plan_target_file_counts(fact_store, target_bytes):
        fact_store.merge(target_counts)

    file_counts = {
        month: (count, len(fact_store.file_sizes(month)))
        for month, count in counts_before.items()
    }
    for month, before_and_after in file_counts.items():
        log.info("month %d: %d files before and %d after", month, *before_and_after)
    return file_counts


def _plan_target_file_counts(
    fact_store: FactStore, target_bytes: int
) -> dict[int, int]:
    sizes_by_month = {
        month: fact_store.file_sizes(month) for month in fact_store.months()
    }
    target_counts = {
        month: max(1, -(-sum(sizes) // target_bytes))
        for month, sizes in sizes_by_month.items()
    }
    return {
        month: count
        for month, count in target_counts.items()
        if len(sizes_by_month[month]) >= _EXCESS_FILE_RATIO * count
    }
