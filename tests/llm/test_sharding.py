"""Test the Feistel permutation and the shard assignment based on it."""

from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscope.llm.queries import shard_manifest
from shelfscope.llm.sharding import (
    Permutation,
    assign_shards,
    reshuffle,
    row_number_at,
    write_shards,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    stored,
    with_clashing_columns,
)
from tests.support import large_table_plans, rows, sorted_rows


def places(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_permutation_is_bijective_and_invertible(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn(
        "position", permutation.apply(F.col("id"))
    )
    actual = rows(permuted_df.withColumn("back", permutation.invert(F.col("position"))))
    assert sorted(position for _, position, _ in actual) == list(range(size))
    assert all(original == restored for original, _, restored in actual)


def test_permutation_round_trips_values_beyond_32_bits(spark):
    permutation = Permutation(10**11 + 3)
    ids_df = spark.range(0, permutation.size, 10**9 + 7)
    assert ids_df.filter(
        permutation.invert(permutation.apply(F.col("id"))) != F.col("id")
    ).isEmpty()


def test_permutation_decorrelates_adjacent_ids(spark):
    positions = np.array(
        rows(spark.range(5000).select(Permutation(5000).apply(F.col("id"))))
    )[:, 0]
    assert abs(np.corrcoef(np.arange(5000), positions)[0, 1]) < 0.05
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.05


def test_shuffle_depends_only_on_seed_and_slot_maps_back_to_row_number(spark):
    documents_df = create_documents_df(spark, [(7 * n, "same") for n in range(300)])
    sharded_df = assign_shards(documents_df, 7, seed=1)
    with large_table_plans(spark, partitions=9):
        repartitioned_rows = sorted_rows(
            assign_shards(documents_df.repartition(5), 7, seed=1)
        )
    assert sorted_rows(sharded_df) == repartitioned_rows
    next_epoch = sorted_rows(reshuffle(sharded_df, 300, 7, seed=2))
    assert (
        repartitioned_rows
        != next_epoch
        == sorted_rows(assign_shards(documents_df, 7, seed=2))
    )
    derived_row_number = row_number_at(F.col("shard"), F.col("slot"), 300, 7, seed=1)
    assert sharded_df.filter(derived_row_number != F.col("row_number")).isEmpty()


def test_edge_case_rows_get_unique_slots_and_keep_their_columns(spark):
    documents = make_edge_case_documents()
    sharded = assign_shards(
        with_clashing_columns(create_documents_df(spark, documents)), 5
    ).toArrow()
    assert Counter(rows(sharded.select(["doc_id", "text"]))) == Counter(documents)
    assert sorted_rows(sharded.select(["shard", "slot"])) == places(len(documents), 5)
    assert set(rows(sharded.select(["row", "bucket", "count", "a.b"]))) == {
        ("kept",) * 4
    }
    assert rows(assign_shards(create_documents_df(spark, []), 5)) == []


def test_part_files_are_sorted_by_slot(spark, tmp_path):
    sharded_df = assign_shards(
        create_documents_df(spark, [(n, "t") for n in range(50)]), 2
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=10)
    part_files = sorted(tmp_path.glob("shards/shard=1/part=*/*.parquet"))
    slots = [pq.read_table(path)["slot"].to_pylist() for path in part_files]
    assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_manifest_covers_all_sample_documents(spark, sample):
    actual = sorted_rows(shard_manifest(spark, sample))
    documents = sorted_rows(stored(sample, "documents").select(["doc_id", "text"]))
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in documents
    ]
    assert [row[:4] for row in actual] == expected
    assert sorted(row[4:6] for row in actual) == places(len(documents), 24)
