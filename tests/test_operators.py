"""Test the shared operators against brute-force results, including on skewed data."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscope.operators import graphs
from shelfscope.operators.joins import fits_broadcast, lookup_join, materialize_lookup
from shelfscope.operators.ranking import get_first_per_key, with_random_positions
from shelfscope.scratch import IterationCheckpointer
from tests.support import configured, large_table_plans, rows, sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 9,000 rows, a third with hot key 0 and a ninth with a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 9 != 1, row_id % 500)
    return spark.range(9000).select(key.alias("key"), row_id.alias("seq"))


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*edges))), names=["a", "b"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(0, 600, 2).selectExpr("int(id) AS key", "-id AS value")
    with large_table_plans(spark):
        salted_rows = sorted_rows(lookup_join(skewed, lookup_df, "key", how))
    assert salted_rows == sorted_rows(skewed.join(lookup_df, "key", how))


def test_salted_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    with large_table_plans(spark, partitions=32):
        joined_df = lookup_join(skewed, spark.range(500).toDF("key"), "key", "left")
        partition_sizes = Counter(rows(joined_df.select(F.spark_partition_id())))
    assert max(partition_sizes.values()) < 9000 / 7


def test_materialized_lookup_is_broadcast_based_on_actual_size(spark, skewed):
    def is_salted(lookup_df) -> bool:
        return (
            "_salt"
            in lookup_join(skewed, lookup_df, "key")._jdf.queryExecution().toString()
        )

    small_df = spark.range(10**6).toDF("key").filter(F.col("key") % 10**5 == 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        assert is_salted(small_df)
        assert not is_salted(materialize_lookup(small_df))


def test_size_estimate_exceeding_64_bits_prevents_broadcast(spark):
    huge_df = spark.range(10**15)
    assert not fits_broadcast(huge_df.join(huge_df, "id").join(huge_df, "id"))


@pytest.mark.parametrize(
    ("order", "expected"),
    [(["seq"], ("a", 2, 1, None)), (["run", "seq"], ("a", 1, 5, "y"))],
)
def test_get_first_per_key_returns_entire_row_including_nulls(spark, order, expected):
    columns = {"key": ["a"] * 4, "run": [1, 1, 2, 2], "seq": [7, 5, 1, 1]}
    df = spark.createDataFrame(pa.table(columns | {"value": ["x", "y", None, None]}))
    assert rows(get_first_per_key(df, ["key"], order)) == [expected]


def test_random_positions_are_dense_and_deterministic_per_seed(skewed):
    grouped_df = skewed.select((F.zeroifnull("key") % 3).alias("group"), "seq")

    def collect_positions(df, seed):
        return sorted_rows(with_random_positions(df, ["seq"], ["group"], seed))

    numbered_rows = collect_positions(grouped_df, 1)
    for group, size in Counter(row[0] for row in numbered_rows).items():
        actual = sorted(row[2:] for row in numbered_rows if row[0] == group)
        assert actual == [(position, size) for position in range(1, size + 1)]
    assert collect_positions(grouped_df.repartition(5), 1) == numbered_rows
    assert collect_positions(grouped_df, 2) != numbered_rows


def test_connected_components_on_path_star_and_random_graphs(spark, monkeypatch):
    rng = Random(1)
    edges = [
        *pairwise(rng.sample(range(600), 600)),
        *((1500, leaf) for leaf in range(1000, 1400)),
        *((rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)),
        (3000, 3000),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        components.update(
            dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
        )

    calls = []
    original_advance = IterationCheckpointer.advance
    monkeypatch.setattr(
        IterationCheckpointer,
        "advance",
        lambda *args: calls.append(args) or original_advance(*args),
    )
    actual = sorted_rows(graphs.connected_components(create_edges_df(spark, edges)))
    assert actual == sorted(
        (node, min(components[node]))
        for node in components
        if node != min(components[node])
    )
    assert len(calls) < 30


def test_shortest_paths_match_breadth_first_search(spark):
    rng = Random(2)
    edges = [*pairwise(range(40)), (39, 20), (5, 30), (7, 7)]
    edges += [(rng.randrange(50, 70), rng.randrange(50, 70)) for _ in range(30)]
    expected = []
    for origin in {edge[0] for edge in edges}:
        visited, frontier, distance = {origin}, {origin}, 0
        while (
            frontier := {target for source, target in edges if source in frontier}
            - visited
        ):
            visited, distance = visited | frontier, distance + 1
            expected += [(origin, target, distance) for target in frontier]
    assert sorted_rows(graphs.shortest_paths(create_edges_df(spark, edges))) == sorted(
        expected
    )
