"""Tests for warehouse storage, scratch directories and idempotent result table writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import functions as F

from shelfscope.plans.dimensions import load_dates
from shelfscope.schemas import DATES, OBSERVATIONS, PRODUCTS, STAR_TABLES
from shelfscope.scratch import IterationCheckpointer, new_scratch_path, staged
from shelfscope.sources.result_tables import (
    AppendOnlyTable,
    VersionedTable,
    SkuBucketedTable,
)
from shelfscope.sources.tables import read_table
from shelfscope.sources.warehouse import Warehouse
from tests.support import (
    day,
    snapshot_files,
    product,
    rows,
    make_dimensions,
    sorted_rows,
)


def inject_failure(df):
    return df.filter(F.raise_error("the job died").isNull())


def test_create_initializes_empty_tables_queryable_by_sql(spark, tmp_path):
    warehouse = Warehouse(spark.newSession(), str(tmp_path))
    with pytest.raises(AnalysisException):
        warehouse.read(PRODUCTS)
    warehouse.create()
    warehouse.register_views()
    for table in STAR_TABLES:
        view = warehouse.spark.sql(f"SELECT * FROM {table.name}")
        assert view.schema == table.schema and view.isEmpty()


def test_clone_reads_source_without_modifying_it(spark, tables):
    source_path = tables(**make_dimensions(product(1)))
    files_before = snapshot_files(source_path)
    first_clone = Warehouse(spark, source_path).clone()
    load_dates(first_clone, [day(1)])
    second_clone = first_clone.clone()
    load_dates(second_clone, [day(2)])
    second_clone.replace(
        PRODUCTS, second_clone.read(PRODUCTS).withColumn("sku", F.lit("renamed"))
    )

    assert snapshot_files(source_path) == files_before
    assert [clone.read(DATES).count() for clone in (first_clone, second_clone)] == [
        1,
        2,
    ]
    skus = [
        rows(clone.read(PRODUCTS).select("sku"))
        for clone in (first_clone, second_clone)
    ]
    assert skus == [[("k1",)], [("renamed",)]]
    with pytest.raises(FileExistsError):
        first_clone.clone(source_path)
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, f"{source_path}/absent").clone()


def test_failed_replace_leaves_dimension_intact(spark, tables):
    warehouse = Warehouse(spark, tables(**make_dimensions(product(1))))
    with pytest.raises(SparkRuntimeException):
        warehouse.replace(PRODUCTS, inject_failure(warehouse.read(PRODUCTS)))
    assert rows(warehouse.read(PRODUCTS)) == [product(1)]


def test_create_completes_replace_interrupted_between_renames(
    spark, tables, monkeypatch
):
    interrupted = Warehouse(spark, tables(**make_dimensions(product(1), product(2))))
    monkeypatch.setattr(interrupted, "finish_replace", lambda table: None)
    interrupted.replace(PRODUCTS, interrupted.read(PRODUCTS).filter("product_id = 2"))
    reopened = Warehouse(spark, interrupted.location)
    reopened.create()
    assert rows(reopened.read(PRODUCTS)) == [product(2)]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_staged_data_and_superseded_checkpoints_are_deleted(spark):
    def count_scratch_dirs() -> int:
        return len(list(Path(spark.conf.get("spark.checkpoint.dir")).glob("tidy-*")))

    with staged(spark.range(3), "tidy") as staged_df:
        checkpointer = IterationCheckpointer("tidy")
        doubled_df = checkpointer.advance(
            checkpointer.advance(staged_df).selectExpr("id * 2 AS id")
        )
        assert count_scratch_dirs() == 2
    assert count_scratch_dirs() == 1 and sorted_rows(doubled_df) == [(0,), (2,), (4,)]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_versioned_table_tolerates_failed_and_retried_writes(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    assert table.read().isEmpty()
    for version in (0, 1, 2, 2):
        table.write(
            version, table.read_before(version).union(spark.range(version, version + 1))
        )
    with pytest.raises(SparkRuntimeException):
        table.write(3, inject_failure(table.read_before(3)))
    assert sorted_rows(table.read()) == [(0,), (1,), (2,)]
    with pytest.raises(FileNotFoundError):
        table.read_before(7)


def priced(spark, n_skus: int, price: int):
    return spark.range(n_skus).selectExpr("concat('k', id) AS sku", f"{price} AS price")


def test_sku_bucketed_table_writes_plain_parquet_idempotently(spark, tmp_path):
    table = SkuBucketedTable(spark, str(tmp_path), "sku string, price int")
    for version in (0, 1, 1):
        table.write(version, priced(spark, 1, 5 + version))
    stored_df = spark.read.parquet(str(tmp_path))
    assert stored_df.columns == ["sku", "price", "bucket", "batch_id"]
    assert sorted_rows(stored_df.drop("bucket")) == [("k0", 5, 0), ("k0", 6, 1)]
    assert rows(table.read()) == [("k0", 6)]
    with pytest.raises(FileNotFoundError):
        table.read_before(7, [0])


def test_sku_bucketed_table_discards_uncommitted_rows(spark, tmp_path):
    table = SkuBucketedTable(spark, str(tmp_path), "sku string, price int")
    table.write(0, priced(spark, 2, 5), progress=10)
    table.write(1, priced(spark, 4, 6), progress=20)
    (tmp_path / "_progress_1").unlink()

    table = SkuBucketedTable(spark, str(tmp_path), "sku string, price int")
    assert (table.next_version(), table.progress()) == (1, 10)
    assert sorted_rows(table.read()) == [("k0", 5), ("k1", 5)]
    table.write(1, priced(spark, 0, 7), progress=10)
    assert table.next_version() == 2 and sorted_rows(table.read()) == [
        ("k0", 5),
        ("k1", 5),
    ]


def test_append_only_table_does_not_duplicate_retried_batch(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), "id bigint")
    assert table.read().isEmpty()
    for batch_id in (0, 1, 1):
        table.write(batch_id, spark.range(7, 8))
    assert sorted_rows(table.read()) == [(7, 0), (7, 1)]
    assert rows(table.read_batch(1)) == [(7,)]
