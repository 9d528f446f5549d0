"""Similarity self-join of a corpus on the Jaccard similarity of word shingles.

1. Documents with the same shingle set are deduplicated into one *node*, keyed by their lowest key.
2. Nodes that agree in a band of MinHash values share an LSH bucket. Large buckets are split into
   blocks, and each pair of blocks is a *tile*, so no task ever holds a whole bucket.
3. Within a tile, MinHash values are compared incrementally, and a pair is pruned as soon as its
   posterior probability of reaching the threshold is below the tolerance.
4. The texts of the remaining candidates are fetched, once per tile, and compared exactly. Bloom
   filters exclude all other texts, and the nodes in singleton buckets, from these joins.

Pairs are only materialized as arrays inside a task. Shuffles carry one row per node and tile.

The nodes of hot (very large) buckets first go through steps 3 and 4 against one central node, their
leader. Those similar enough to it form a *leader group* (the ``circle`` column), within which no
pair has to be compared. A large cluster of near-duplicates therefore costs one comparison per
member, and only its outliers are compared with all other nodes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.batches import (
    to_binary_array,
    counts_to_offsets,
    cuts,
    find_group_offsets,
    to_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    rebatch_by_text_size,
    rebatch_by_group,
)
from shelfscope.llm.bloom import build_bloom_predicate
from shelfscope.llm.columns import (
    document_key,
    doc_id_from_key,
    select_keyed_texts,
    unnest_columns,
    nest_columns,
)
from shelfscope.llm.minhash import SIGNATURE_TYPE, MinHash
from shelfscope.llm.tiles import TILE_KEYS, Buckets
from shelfscope.llm.words import salted_hash
from shelfscope.operators.graphs import connected_components
from shelfscope.operators.joins import lookup_join
from shelfscope.scratch import stage, staged

_PAIRS_PER_BATCH = 2**19
_KEY_TYPE = "struct<id: long, text_hash: long>"
_LINKS_SCHEMA = f"key {_KEY_TYPE}, hub {_KEY_TYPE}, links long"

TileReducer = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]


def cluster_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicates and return ``class_id``, ``copy_of`` and ``n_links`` for each row.

    Two rows are linked if their similarity reaches the threshold, and ``n_links`` counts a row's
    links, including those to its exact duplicates. ``class_id`` is the lowest id in the row's
    connected component, and ``copy_of`` is the lowest id with an identical shingle set.

    A text that is null or has no words has no links and forms its own cluster. Repeated rows are
    duplicates of each other. Null ids sort last. Empty input gives empty output, and extra
    columns are ignored.
    """
    signed_docs, nodes = _build_signature_nodes(documents, method)
    # Jaccard distance is a metric: two sets within half the allowed distance of a third are linked.
    links = _build_links(documents, nodes, method, closeness=(1 + method.threshold) / 2)
    link_counts = links.groupBy("key").agg(F.sum("links").alias("links"))
    clusters = (
        nodes.join(link_counts, "key", "left")
        .join(_find_component_roots(links), "key", "left")
        .select(
            "high",
            "low",
            F.coalesce("root", "key").alias("root"),
            F.col("key").alias("node"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        )
    )
    # Both sides are shuffled just for this join, so adaptive execution can split a skewed join key.
    return signed_docs.join(clusters, ["high", "low"], "left").select(
        "doc_id",
        doc_id_from_key(F.coalesce("root", "key")).alias("class_id"),
        doc_id_from_key(F.coalesce("node", "key")).alias("copy_of"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )


def find_similar_pairs(documents: DataFrame, method: MinHash = MinHash()) -> DataFrame:
    """Return ``left_id``, ``right_id`` and ``jaccard`` for each link between distinct shingle sets.

    Each set is identified by its ``copy_of`` in `cluster_near_duplicates`, and the lower id is on
    the left. The number of links is quadratic in the size of a near-duplicate group, so prefer the
    clusters where they suffice.
    """

    def build_pairs(
        nodes: pa.Table, left: np.ndarray, right: np.ndarray, jaccard: np.ndarray
    ):
        keys = nodes["key"]
        return pa.table(
            {"one": keys.take(left), "other": keys.take(right), "jaccard": jaccard}
        )

    _, nodes = _build_signature_nodes(documents, method)
    tiles = Buckets.of(nodes, method).tiles()
    schema = f"one {_KEY_TYPE}, other {_KEY_TYPE}, jaccard double"
    pairs = _verify_candidates(documents, nodes, tiles, method, build_pairs, schema)
    return pairs.select(
        doc_id_from_key(F.least("one", "other")).alias("left_id"),
        doc_id_from_key(F.greatest("one", "other")).alias("right_id"),
        "jaccard",
    )


def drop_near_duplicates(
    documents: DataFrame, method: MinHash = MinHash()
) -> DataFrame:
    """Keep the lowest-id row of each cluster in `cluster_near_duplicates`, with all its columns."""
    signed_docs, nodes = _build_signature_nodes(documents, method)
    duplicates = _find_component_roots(
        _build_links(documents, nodes, method, closeness=method.threshold)
    )
    empty_text_keys = signed_docs.filter("size = 0").select("key")
    retained_keys = (
        nodes.join(duplicates, "key", "left_anti").select("key").union(empty_text_keys)
    )
    rows = nest_columns(documents, key=document_key()).join(
        retained_keys, "key", "left_semi"
    )
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    return unnest_columns(rows.groupBy("key").agg(min_hash_row.alias("row")))


def _build_signature_nodes(
    documents: DataFrame, method: MinHash
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with their MinHash signatures, and one node per distinct shingle set.

    A shingle set is identified by its 128-bit digest (``high``, ``low``).
    """

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles = method.shingle_sets(batch["text"])
            sizes = np.diff(shingles.bounds)
            signatures = method.signatures(shingles)
            high, low = (
                np.diff(
                    counts_to_offsets(
                        salted_hash(shingles.hashes, salt).view(np.int64)
                    )[shingles.bounds]
                )
                for salt in (1, 2)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "key": batch["key"],
                    "high": high,
                    "low": low,
                    "size": sizes,
                    "signature": to_binary_array(
                        counts_to_offsets(sizes > 0) * signatures.shape[1], signatures
                    ),
                }
            )

    schema = f"doc_id long, key {_KEY_TYPE}, high long, low long, size long, signature binary"
    signed_docs = stage(
        select_keyed_texts(documents).mapInArrow(compute_signatures, schema),
        "signatures",
    )
    nodes = (
        signed_docs.filter("size > 0")
        .groupBy("high", "low", "size", "signature")
        .agg(F.min("key").alias("key"), F.count("*").alias("copies"))
    )
    return signed_docs, stage(nodes, "nodes")


def _candidates(tiles: DataFrame, method: MinHash) -> DataFrame:
    """Return each node of a candidate pair with its tile index (``place``) and its partners' indices."""

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, TILE_KEYS):
            yield from _find_candidate_pairs(rows, method).to_batches()

    schema = f"{tiles.select(*TILE_KEYS, 'key').schema.toDDL()}, place int, partners array<int>"
    sorted_tiles = tiles.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "block", "key"
    )
    return sorted_tiles.mapInArrow(prune, schema)


def _find_candidate_pairs(rows: pa.Table, method: MinHash) -> pa.Table:
    """Pair each row with the later rows of its block, or with the other block of its tile.

    Pairs within one leader group are skipped, and the rest are pruned by their MinHash signatures.
    """
    band, low, high, block = (
        rows[name].to_numpy() for name in ("band", "low", "high", "block")
    )
    signatures = np.frombuffer(b"".join(rows["signature"].to_pylist()), SIGNATURE_TYPE)
    signatures = signatures.reshape(len(rows), -1)
    row_indices = np.arange(len(rows))
    tiles = find_group_offsets(rows, TILE_KEYS)
    blocks = find_group_offsets(rows, [*TILE_KEYS, "block"])
    tile_start = tiles[:-1][offsets_to_parent_indices(tiles)]
    tile_end = tiles[1:][offsets_to_parent_indices(tiles)]
    first_partner = np.where(
        low == high, row_indices + 1, blocks[1:][offsets_to_parent_indices(blocks)]
    )
    counts = np.where(block == low, tile_end - first_partner, 0)
    group_ids = rows["circle"].fill_null(0).to_numpy()
    is_ungrouped = rows["circle"].is_null().to_numpy()

    partner_counts = np.zeros(len(rows), np.int64)
    is_candidate = np.zeros(len(rows), bool)
    partners = []
    for chunk in cuts(counts, _PAIRS_PER_BATCH):
        left = np.repeat(row_indices[chunk], counts[chunk])
        right = concat_ranges(first_partner[chunk], counts[chunk])
        needs_comparison = is_ungrouped[left] | (group_ids[left] != group_ids[right])
        left = left[needs_comparison]
        right = right[needs_comparison]
        chunk_signatures = signatures[chunk.start : tile_end[chunk.stop - 1]]
        unpruned = method.survivors(
            chunk_signatures, left - chunk.start, right - chunk.start, band[left]
        )
        left, right = left[unpruned], right[unpruned]
        partner_counts += np.bincount(left, minlength=len(rows))
        is_candidate[left] = is_candidate[right] = True
        partners.append((right - tile_start[right]).astype(np.int32))
    return (
        rows.select([*TILE_KEYS, "key"])
        .append_column("place", pa.array(row_indices - tile_start, pa.int32()))
        .append_column(
            "partners",
            to_list_array(counts_to_offsets(partner_counts), np.concatenate(partners)),
        )
        .filter(is_candidate)
    )


def _verify_candidates(
    documents: DataFrame,
    nodes: DataFrame,
    tiles: DataFrame,
    method: MinHash,
    reducer: TileReducer,
    schema: str,
) -> DataFrame:
    """Verify candidate pairs by exact Jaccard similarity and apply ``reducer`` to each tile.

    The reducer receives the tile's nodes, its linked pairs and their similarities.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        left = pc.list_parent_indices(tile["partners"]).to_numpy()
        partner_indices = pc.list_flatten(tile["partners"]).to_numpy()
        right = np.searchsorted(tile["place"].to_numpy(), partner_indices)
        jaccard = method.shingle_sets(tile["text"]).jaccard(left, right)
        is_linked = jaccard >= method.threshold
        return reducer(tile, left[is_linked], right[is_linked], jaccard[is_linked])

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in rebatch_by_group(batches, TILE_KEYS):
            tile_tables = (
                rows[start:end]
                for start, end in pairwise(find_group_offsets(rows, TILE_KEYS).tolist())
            )
            yield from pa.concat_tables(
                map(verify_tile, tile_tables)
            ).combine_chunks().to_batches()

    with staged(_candidates(tiles, method), "candidates") as candidates:
        candidate_nodes = nodes.select("key", "copies").join(
            candidates, "key", "left_semi"
        )
        texts = (
            select_keyed_texts(documents)
            .drop("doc_id")
            .filter(build_bloom_predicate(candidates, "key"))
        )
        texts = texts.join(candidate_nodes, "key").dropDuplicates(["key"])
        with_texts = candidates.join(texts, "key").repartition(*TILE_KEYS)
        verified = with_texts.sortWithinPartitions(*TILE_KEYS, "place").mapInArrow(
            verify_partition, schema
        )
        return stage(verified, "verified")


def _build_links(
    documents: DataFrame, nodes: DataFrame, method: MinHash, closeness: float
) -> DataFrame:
    """Return one row per linked node and tile or leader group.

    ``links`` counts the rows that the node links to there, and ``hub`` is the representative of
    its local component. A leader group holds the nodes whose similarity to their leader is at
    least ``closeness``, and they are all treated as linked to each other.
    """
    buckets, hot_buckets = Buckets.of(nodes, method).split()
    if hot_buckets is None:
        return _verify_candidates(
            documents, nodes, buckets.tiles(), method, _summarize_links, _LINKS_SCHEMA
        )

    def assign_leaders(
        tile: pa.Table, leaders: np.ndarray, followers: np.ndarray, jaccard: np.ndarray
    ):
        members = {name: tile[name].take(followers) for name in ("key", "copies")}
        assignments = pa.table({**members, "leader": tile["key"].take(leaders)})
        return assignments.filter(jaccard >= closeness)

    schema = f"key {_KEY_TYPE}, copies long, leader {_KEY_TYPE}"
    leader_groups = _verify_candidates(
        documents, nodes, hot_buckets.leader_tiles(), method, assign_leaders, schema
    )
    group_sizes = stage(
        leader_groups.groupBy("leader").agg(F.sum("copies").alias("rows")), "circles"
    )
    group_links = lookup_join(leader_groups, group_sizes, "leader").select(
        "key",
        F.col("leader").alias("hub"),
        (F.col("rows") - F.col("copies")).alias("links"),
    )
    tiles = buckets.tiles(leader_groups).unionByName(hot_buckets.tiles(leader_groups))
    return _verify_candidates(
        documents, nodes, tiles, method, _summarize_links, _LINKS_SCHEMA
    ).unionByName(group_links)


def _summarize_links(
    nodes: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    src = np.concatenate([left, right])
    dst = np.concatenate([right, left])
    links = np.bincount(src, nodes["copies"].to_numpy()[dst], len(nodes)).astype(
        np.int64
    )
    order = pc.sort_indices(pc.struct_field(nodes["key"], "id")).to_numpy()
    ranks = np.argsort(order)
    hubs = np.arange(len(nodes))
    src, dst = ranks[src], ranks[dst]
    while (hubs[src] != hubs[dst]).any():
        np.minimum.at(hubs, src, hubs[dst])
        hubs = hubs[hubs]
    hub_keys = nodes["key"].take(order[hubs[ranks]])
    return pa.table({"key": nodes["key"], "hub": hub_keys, "links": links}).filter(
        links > 0
    )


def _find_component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root node ``key`` to the lowest node of its connected component, ``root``."""
    return connected_components(links.select("key", "hub")).withColumnRenamed(
        "node", "key"
    )
