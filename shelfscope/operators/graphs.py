"""Connected components and shortest paths, with iteration counts logarithmic in path length.

Each iteration is checkpointed to shared storage, so query plans stay short and a lost executor
costs only a task retry.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfscope.operators.joins import lookup_join
from shelfscope.scratch import IterationCheckpointer


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``edges_df`` must have two columns. Alternates the large-star and small-star steps of Kiveris et
    al. (2014), which never increase the edge count or collect a node's neighbours.
    """
    high = F.greatest(*edges_df.columns).alias("node")
    low = F.least(*edges_df.columns).alias("root")
    checkpointer = IterationCheckpointer("links")
    links = checkpointer.advance(
        edges_df.select(high, low).filter("node != root").distinct()
    )
    steps = cycle([_large_star, _small_star])
    unchanged_steps = 0
    while unchanged_steps < 2:
        updated_df = (
            next(steps)(links)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        links, changed_count = _advance(checkpointer, updated_df, F.col("moved"))
        unchanged_steps = 0 if changed_count else unchanged_steps + 1
    return links.select("node", "root")


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return ``origin``, ``target`` and minimum ``steps`` for all connected pairs of distinct nodes.

    ``edges_df`` must have two columns and may contain cycles. Each iteration joins only the longest
    known paths to all known paths, doubling the depth up to which all paths are known.
    """
    direct_df = edges_df.toDF("origin", "target").filter("origin != target").distinct()
    checkpointer = IterationCheckpointer("paths")
    depth = 1
    paths_df, frontier_size = _advance(
        checkpointer, direct_df.withColumn("steps", F.lit(1)), F.lit(True)
    )
    while frontier_size:
        frontier_df = (
            paths_df.filter(F.col("steps") == depth).drop("steps").toDF("origin", "via")
        )
        extended_df = (
            lookup_join(frontier_df, paths_df.withColumnRenamed("origin", "via"), "via")
            .filter("origin != target")
            .select("origin", "target", F.col("steps") + depth)
        )
        merged_df = (
            paths_df.union(extended_df)
            .groupBy("origin", "target")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
        paths_df, frontier_size = _advance(
            checkpointer, merged_df, F.col("steps") == depth
        )
    return paths_df


def _large_star(links: DataFrame) -> DataFrame:
    """Repoint each edge to the minimum neighbour of its smaller endpoint."""
    min_neighbour_df = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return lookup_join(links, min_neighbour_df, "root", "left").select(
        "node",
        F.coalesce("lowest", "root").alias("root"),
        F.isnotnull("lowest").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    min_neighbour_df = links.groupBy("node").agg(F.min("root").alias("lowest"))
    is_changed = F.col("root") != F.col("lowest")
    return lookup_join(links, min_neighbour_df, "node").select(
        F.when(is_changed, F.col("root")).otherwise(F.col("node")).alias("node"),
        F.col("lowest").alias("root"),
        is_changed.alias("moved"),
    )


def _advance(
    checkpointer: IterationCheckpointer, df: DataFrame, condition: Column
) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` and return it with the number of rows matching ``condition``."""
    observation = Observation()
    checkpointed_df = checkpointer.advance(
        df.observe(observation, F.count_if(condition).alias("rows"))
    )
    return checkpointed_df, observation.get["rows"]
