"""Cluster near-duplicates using BagMinHash signatures, LSH banding and exact multiset overlap verification.

Buckets are neither capped nor expanded into all pairs:

1. Identical bags are collapsed into one node.
2. The most central node of each bucket is its leader, and every other node is verified against its leaders.
   This resolves all two-node buckets, and connects most of a large group, in linear time.
3. If a leader's followers still span several clusters, those outside the largest cluster are compared with
   all the others, in tiles of bounded size. Each tile returns only the edges that merge clusters.

Any two documents that share a bucket and meet the similarity threshold therefore end up in the same cluster.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, explode, greatest, least, struct

from martworks.llm.arrays import mix64
from martworks.llm.bag_minhash import Bags, verify_pairs, similarity_matrix
from martworks.llm.batches import Columns, as_bytes, to_list_array, map_slices
from martworks.llm.bloom import BloomFilter
from martworks.llm.documents import DOC_KEY_COLUMNS, keep_representatives, utf8_texts
from martworks.operators.graphs import contract_to_stars
from martworks.operators.joins import lookup
from martworks.sources.scratch import materialize, materialized

_SKETCHES = (
    "doc_id long, doc long, version int, bag binary, size long, buckets array<long>"
)
_LINKS = "high long, low long"
# Target shingles per block (half a tile), and a per-document overhead that also bounds the block's row count.
_BLOCK_SHINGLES, _SHINGLES_PER_ROW = 1 << 18, 384


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the defaults, LSH misses 1 in 17,000 pairs at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6


def cluster_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``kept`` per input row.

    A cluster is a connected component of near-duplicates. Its smallest id is its ``class_id``, and that document
    is kept. ASCII letters are lowercased. Texts shorter than a shingle match only texts with the same words, and
    all texts without words form one cluster. Rows with the same id count as one document. Rows with a null id
    are kept and belong to no cluster.
    """
    return _build_clusters(docs, likeness).select(
        "doc_id", "class_id", "class_size", "kept"
    )


def drop_near_copies(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the deduplicated rows of ``docs`` that ``cluster_near_duplicates`` keeps, with all columns."""
    members = (
        _build_clusters(docs, likeness)
        .where("class_size > 1")
        .select(*DOC_KEY_COLUMNS, "kept")
    )
    return keep_representatives(docs, materialize(members))


def _build_clusters(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    texts = utf8_texts(docs)
    sketches = materialize(
        map_slices(texts, partial(_sketch_batch, likeness=likeness), _SKETCHES)
    )
    sketches_with_id = sketches.where("doc_id IS NOT NULL")
    nodes = materialize(
        sketches_with_id.groupBy("bag", "size", "buckets").agg(
            F.min("doc_id").alias("node")
        )
    )
    followers = materialize(_pair_with_bucket_leaders(nodes))

    candidate_ids = followers.selectExpr("explode(array(node, leader)) AS node")
    candidate_texts, _ = BloomFilter.of(candidate_ids, "node").split(
        texts.select(col("doc_id").alias("node"), "text"), "node"
    )
    with materialized(
        candidate_texts.join(candidate_ids.distinct(), "node", "left_semi").distinct()
    ) as node_texts:
        leader_texts = node_texts.toDF("leader", "leader_text")
        pairs = lookup(
            followers.join(node_texts, "node"), leader_texts, ["leader"], "inner"
        )
        leader_edges = contract_to_stars(
            map_slices(pairs, partial(_verify_candidates, likeness=likeness), _LINKS)
        )
        tiles = (
            _assign_tiles(followers, leader_edges)
            .join(node_texts, "node")
            .groupBy("leader", "row_block", "column_block")
        )
        tile_edges = tiles.applyInArrow(lambda tile: _link_tile(tile, likeness), _LINKS)
        exact_matches = lookup(
            sketches_with_id, nodes.select("bag", "node"), ["bag"], "inner"
        ).where("node < doc_id")
        roots = contract_to_stars(
            leader_edges.union(tile_edges).union(exact_matches.select("doc_id", "node"))
        ).toDF("doc", "root")

    members = sketches.join(roots, "doc", "left").selectExpr(
        "doc_id", *DOC_KEY_COLUMNS, "coalesce(root, doc_id) AS class_id"
    )
    with_counts = lookup(
        members, members.groupBy("class_id").count().where("count > 1"), ["class_id"]
    )
    return with_counts.selectExpr(
        "*", "coalesce(count, 1) AS class_size", "doc_id <=> class_id AS kept"
    )


def _sketch_batch(batch: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    bags = Bags.of(as_bytes(batch["text"]), likeness.shingle_words)
    signatures = bags.signatures(likeness.bands * likeness.band_size).view(np.uint64)
    buckets = np.arange(likeness.bands, dtype=np.uint64)
    for offset in range(likeness.band_size):
        buckets = mix64(buckets) + signatures[:, offset :: likeness.band_size]
    return {
        **{name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
        "bag": bags.digests(),
        "size": bags.sizes,
        "buckets": to_list_array(
            buckets.view(np.int64).ravel(), np.full(len(batch), likeness.bands)
        ),
    }


def _pair_with_bucket_leaders(nodes: DataFrame) -> DataFrame:
    """Pair each node with the leaders of its buckets, excluding self-pairs.

    The leader is the member with the most collisions across all its buckets. In a group of variants, that is the
    original or a close variant, which leads nearly all of the group's buckets and is similar to most members.
    """
    entries = nodes.select("node", "size", explode("buckets").alias("bucket"))
    collisions = materialize(
        lookup(
            entries,
            entries.groupBy("bucket").count().where("count > 1"),
            ["bucket"],
            "inner",
        )
    )
    centrality = struct(
        F.sum("count").over(Window.partitionBy("node")).alias("met"), "node"
    )
    leaders = (
        collisions.withColumn("standing", centrality)
        .groupBy("bucket")
        .agg(F.max("standing")["node"].alias("leader"))
    )
    with_leader = lookup(collisions, leaders, ["bucket"], "inner")
    return (
        with_leader.where("leader != node").select("leader", "node", "size").distinct()
    )


def _verify_candidates(batch: pa.RecordBatch, likeness: SimilarityConfig) -> Columns:
    texts = pa.concat_arrays([batch["text"], batch["leader_text"]]).dictionary_encode()
    bags = Bags.of(as_bytes(texts.dictionary), likeness.shingle_words)
    matches = batch.filter(
        verify_pairs(bags, *texts.indices.to_numpy().reshape(2, -1), likeness.threshold)
    )
    endpoints = matches["node"].to_numpy(), matches["leader"].to_numpy()
    return {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}


def _assign_tiles(followers: DataFrame, roots: DataFrame) -> DataFrame:
    """Assign followers to comparison tiles for each leader whose followers span several clusters.

    Nodes outside the leader's largest cluster are hashed into the first blocks, and the largest cluster into
    the rest. A tile is a pair of blocks, at least one of which is outside the largest cluster.
    """
    clustered = followers.join(roots.toDF("node", "root"), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    load = F.sum(col("size") + _SHINGLES_PER_ROW) / _BLOCK_SHINGLES
    cluster_loads = clustered.groupBy("leader", "root").agg(load.alias("load"))
    block_counts = cluster_loads.groupBy("leader").agg(
        F.max(struct("load", "root"))["root"].alias("largest"),
        ceil(F.sum("load") - F.max("load")).alias("stray_blocks"),
        ceil(F.max("load")).alias("main_blocks"),
    )
    block_expr = "if(root = largest, stray_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), stray_blocks))"
    paired_blocks_expr = (
        "sequence(0, stray_blocks + if(root = largest, 0, main_blocks) - 1)"
    )
    return (
        lookup(clustered, block_counts.where("stray_blocks > 0"), ["leader"], "inner")
        .selectExpr(
            "leader",
            "node",
            "root",
            f"{block_expr} AS block",
            f"explode({paired_blocks_expr}) AS partner",
        )
        .withColumns(
            {
                "row_block": least("block", "partner"),
                "column_block": greatest("block", "partner"),
            }
        )
        .drop("block", "partner")
    )


def _link_tile(tile: pa.Table, likeness: SimilarityConfig) -> pa.Table:
    """Return edges from each cluster root to the smallest root in its connected component within the tile."""
    roots = tile["root"].to_numpy()
    adjacency = similarity_matrix(
        Bags.of(as_bytes(tile["text"]), likeness.shingle_words), likeness.threshold
    )
    same_cluster = roots[:, None] == roots
    roots_to_merge = np.unique(roots[(adjacency & ~same_cluster).any(axis=1)])
    adjacency |= same_cluster
    min_roots = roots.copy()
    visited = np.zeros(len(roots), bool)
    for root in roots_to_merge:
        frontier = (roots == root) & ~visited
        while frontier.any():
            visited |= frontier
            min_roots[frontier] = root
            frontier = adjacency[frontier].any(axis=0) & ~visited
    high, low = np.unique(np.stack([roots, min_roots])[:, min_roots < roots], axis=1)
    return pa.table({"high": high, "low": low})
