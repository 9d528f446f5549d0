"""Partition the nodes that share a MinHash bucket into tiles of bounded size.

A bucket is split into blocks, and a *tile* is a pair of blocks whose nodes are to be compared. Each
tiling method returns one row per node and tile, with ``block``, ``key``, ``signature`` and
``circle`` (the cluster ID). Nodes in the same cluster are known matches and need no comparison.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.bloom import build_bloom_predicate
from shelfscope.llm.minhash import SIGNATURE_TYPE, MinHash
from shelfscope.operators.joins import lookup_join
from shelfscope.scratch import stage

TILE_KEYS = ["bucket", "band", "low", "high"]
SHINGLES_PER_BLOCK = 2**19
NODES_PER_BLOCK = 512
# A node is replicated once per block of its bucket. Clustering shuffles it about this many times.
MAX_BUCKET_BLOCKS = 4
_LEADER_BLOCK = -1


@dataclass(frozen=True)
class Buckets:
    """LSH buckets: the per-band ``entries`` of the ``nodes``, and multi-node bucket ``sizes``."""

    nodes: DataFrame
    entries: DataFrame
    sizes: DataFrame

    @classmethod
    def of(cls, nodes: DataFrame, minhash: MinHash) -> Buckets:
        band_bytes = minhash.band_size * SIGNATURE_TYPE.itemsize
        band = F.col("band")
        banded = nodes.withColumn(
            "band", F.explode(F.sequence(F.lit(0), F.lit(minhash.bands - 1)))
        )
        entries = banded.select(
            F.xxhash64(
                band, F.substring("signature", band * band_bytes + 1, band_bytes)
            ).alias("bucket"),
            "band",
            "key",
            F.greatest("size", F.lit(SHINGLES_PER_BLOCK // NODES_PER_BLOCK)).alias(
                "weight"
            ),
        )
        sizes = entries.groupBy("bucket").agg(
            F.count("*").alias("nodes"), _count_blocks(F.col("weight")).alias("blocks")
        )
        # Materialize the sizes so that AQE can split skewed buckets when joining on them.
        return cls(nodes, entries, stage(sizes.filter("nodes > 1"), "buckets"))

    def tiles(self, clusters: DataFrame | None = None) -> DataFrame:
        """Pair each block of a bucket with itself and with every other block of that bucket."""
        colliding = self.entries.filter(
            build_bloom_predicate(self.sizes, "bucket")
        ).join(self.sizes, "bucket")
        num_blocks = F.col("blocks")
        return _assign_to_tiles(
            _with_cluster_id(colliding, clusters),
            self.nodes,
            _hash_to_block(num_blocks),
            num_blocks,
        )

    def split(self) -> tuple[Buckets, OversizedBuckets | None]:
        """Split into buckets of up to `MAX_BUCKET_BLOCKS` blocks and oversized ones, if any."""
        is_oversized = F.col("blocks") > MAX_BUCKET_BLOCKS
        if self.sizes.filter(is_oversized).isEmpty():
            return self, None
        sizes = stage(self.sizes.filter(is_oversized), "crowds")
        entries = stage(lookup_join(self.entries, sizes, "bucket"), "crowd-entries")
        return replace(self, sizes=self.sizes.filter(~is_oversized)), OversizedBuckets(
            self.nodes, entries
        )


@dataclass(frozen=True)
class OversizedBuckets:
    """The ``entries`` of the ``nodes`` in buckets that are too large for pairwise comparison."""

    nodes: DataFrame
    entries: DataFrame

    def leader_tiles(self) -> DataFrame:
        """Assign each node to a single block that is compared only with the node's leader.

        A node's centrality is the total size of its buckets. Its leader is the most central node
        in any of those buckets, which may be the node itself.
        """
        centrality = self.entries.groupBy("key").agg(F.sum("nodes").alias("company"))
        bucket_leaders = (
            self.entries.join(centrality, "key")
            .groupBy("bucket")
            .agg(F.max(F.struct("company", "key")).alias("head"))
        )
        node_leaders = (
            lookup_join(self.entries, stage(bucket_leaders, "heads"), "bucket")
            .groupBy("key")
            .agg(F.max(F.struct("head", "nodes", "bucket", "blocks")).alias("seat"))
            .select(
                "seat.bucket",
                _hash_to_block(F.col("seat.blocks")).alias("high"),
                "key",
                "seat.head",
            )
        )
        assignments = stage(node_leaders, "seats")
        leader_block = F.lit(_LEADER_BLOCK).cast("long")
        followers = assignments.select(
            "bucket", "high", F.col("high").alias("block"), "key"
        )
        leaders = assignments.select(
            "bucket", "high", leader_block, "head.key"
        ).distinct()
        with_signatures = followers.union(leaders).join(
            self.nodes.select("key", "signature"), "key"
        )
        return _with_cluster_id(with_signatures, None).withColumns(
            {"band": F.lit(0), "low": leader_block}
        )

    def tiles(self, clusters: DataFrame) -> DataFrame:
        """Build all tiles except those entirely within a bucket's largest cluster.

        ``clusters`` maps ``key`` to ``leader``. The largest cluster fills the last blocks of the
        bucket, which are paired only with the blocks outside that cluster.
        """
        entries = stage(_with_cluster_id(self.entries, clusters), "circle-entries")
        cluster_sizes = (
            entries.dropna(subset="circle").groupBy("bucket", "circle").count()
        )
        largest_clusters = cluster_sizes.groupBy("bucket").agg(
            F.max(F.struct("count", "circle"))["circle"].alias("largest")
        )
        with_largest = lookup_join(
            entries, stage(largest_clusters, "largest-circles"), "bucket", "left"
        )
        in_largest = F.coalesce(F.col("circle") == F.col("largest"), F.lit(False))
        block_counts = with_largest.groupBy("bucket").agg(
            _count_blocks(F.when(in_largest, F.col("weight"))).alias("inner"),
            _count_blocks(F.when(~in_largest, F.col("weight"))).alias("outer"),
        )
        inner_blocks = F.col("inner")
        outer_blocks = F.col("outer")
        return _assign_to_tiles(
            lookup_join(
                with_largest,
                stage(block_counts.filter(outer_blocks > 0), "layout"),
                "bucket",
            ),
            self.nodes,
            block=F.when(
                in_largest, outer_blocks + _hash_to_block(inner_blocks)
            ).otherwise(_hash_to_block(outer_blocks)),
            reach=F.when(in_largest, outer_blocks).otherwise(
                outer_blocks + inner_blocks
            ),
        )


def _assign_to_tiles(
    entries: DataFrame, nodes: DataFrame, block: Column, reach: Column
) -> DataFrame:
    """Replicate each entry to the tiles pairing its ``block`` with the first ``reach`` blocks."""
    return (
        entries.join(nodes.select("key", "signature"), "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), reach - 1)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*TILE_KEYS, "block", "key", "signature", "circle")
    )


def _count_blocks(weight: Column) -> Column:
    """Return an aggregate counting the blocks needed for entries with a non-null ``weight``."""
    required_blocks = F.ceil(F.coalesce(F.sum(weight), F.lit(0)) / SHINGLES_PER_BLOCK)
    return F.least(required_blocks, F.count(weight))


def _hash_to_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("key"), num_blocks)


def _with_cluster_id(entries: DataFrame, clusters: DataFrame | None) -> DataFrame:
    """Add each node's cluster ID as the ``circle`` column, or null for unclustered nodes."""
    if clusters is None:
        return entries.withColumn("circle", F.lit(None).cast("long"))
    return entries.join(
        clusters.select("key", F.xxhash64("leader").alias("circle")), "key", "left"
    )
