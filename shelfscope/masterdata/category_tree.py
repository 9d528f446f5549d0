"""The retailer's full category hierarchy, of which the catalog keeps only two levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.graphs import shortest_paths


def build_category_closure(hits: DataFrame) -> DataFrame:
    """Build a closure table of ancestor, descendant and minimum depth from search hit paths.

    Nodes are keyed by exact name, so a node can have several parents and a path can span hits.
    """
    nodes = hits.select("path", F.posexplode("path").alias("level", "parent"))
    edges = nodes.select("parent", F.get("path", F.col("level") + 1))
    return shortest_paths(edges).toDF("ancestor", "descendant", "depth")
