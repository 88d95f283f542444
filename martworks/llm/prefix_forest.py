"""Approximate maximum inner product search with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree hashes a vector to a long string of random-hyperplane bits and is stored as a sorted array of those
hashes. A query descends every tree to its longest matching prefix. All trees then ascend together, one bit at
a time, until they cover enough distinct candidates. Only these are scored, using the original vectors.

Rows are hash-partitioned into shards by id, so heavily duplicated vectors do not cause skew. Each task
searches one shard for one block of queries, and each query keeps its top results across all shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from martworks.llm.arrays import concat_ranges
from martworks.operators.ranking import get_top_n_per_key
from martworks.sources.scratch import materialize

# Each tree entry packs a hash into its high bits and a row index into its low bits.
_HASH_BITS, _ROW_BITS = 32, 30
# Chunk sizes chosen to fit in the CPU cache.
_ROWS_PER_PRODUCT, _KEYS_PER_SEARCH = 256, 8192


@dataclass(frozen=True)
class ForestConfig:
    """LSH forest settings.

    More ``trees`` or more ``candidates`` per query and shard improve recall. ``shard_rows`` and
    ``block_queries`` bound the size of a task.
    """

    trees: int = 512
    candidates: int = 4096
    shard_rows: int = 16_384
    block_queries: int = 2048
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """LSH forest index. ``entries`` has one sorted row per tree."""

    planes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, tree_cnt: int, seed: int) -> Forest:
        """Index non-zero vectors. An extra dimension equalizes their norms, so that angles rank inner products."""
        scaled = vectors / np.abs(vectors).max()
        squared_norms = (scaled**2).sum(axis=1)
        planes = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, tree_cnt * _HASH_BITS), np.float32
        )
        entries = _hash_strings(
            np.column_stack([scaled, np.sqrt(squared_norms.max() - squared_norms)]),
            planes,
        )
        entries |= np.arange(len(vectors))
        entries.sort()
        return cls(planes[:-1], entries)

    def candidates(
        self, queries: np.ndarray, min_candidates: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query's index with at least ``min_candidates`` sorted row indices, or all if there are fewer."""
        row_cnt = self.entries.shape[1]
        min_candidates = min(min_candidates, row_cnt)
        hashes = _hash_strings(queries, self.planes)
        tree_offsets = np.broadcast_to(
            np.arange(len(hashes))[:, None] * row_cnt, hashes.shape
        )
        lows = self._find(tree_offsets, hashes)
        depths = self._next_depths(tree_offsets, hashes, lows, lows)

        sizes = np.zeros_like(lows)
        pending = np.ones(len(queries), bool)
        for depth in range(depths.max(), -1, -1):
            active, span = np.nonzero((depths == depth) & pending), 1 << (
                _HASH_BITS + _ROW_BITS - depth
            )
            low, high = (
                self._find(tree_offsets[active], (hashes[active] & -span) + offset)
                for offset in (0, span)
            )
            lows[active], sizes[active] = low, high - low
            depths[active] = self._next_depths(
                tree_offsets[active], hashes[active], low, high
            )
            for query_idx in np.flatnonzero(
                pending & (sizes.sum(axis=0) >= min_candidates)
            ):
                is_candidate = np.zeros(row_cnt, bool)
                is_candidate[
                    self.entries.take(
                        concat_ranges(lows[:, query_idx], sizes[:, query_idx])
                    )
                    & ((1 << _ROW_BITS) - 1)
                ] = True
                if np.count_nonzero(is_candidate) >= min_candidates:
                    pending[query_idx] = False
                    yield query_idx, np.flatnonzero(is_candidate)

    def _next_depths(
        self,
        tree_offsets: np.ndarray,
        hashes: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
    ) -> np.ndarray:
        """Return each hash's longest common prefix length with an entry outside its range, or -1 if there is none."""
        depths = np.full(hashes.shape, -1, np.int8)
        for adjacent, in_bounds in (
            (lows - 1, lows > tree_offsets),
            (highs, highs < tree_offsets + self.entries.shape[1]),
        ):
            suffix_bits = np.frexp(
                (self.entries.take(adjacent, mode="clip") ^ hashes) >> _ROW_BITS
            )[1]
            np.maximum(depths, _HASH_BITS - suffix_bits, out=depths, where=in_bounds)
        return depths

    def _find(self, tree_offsets: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Find each key's insertion point in the tree at its offset, using a vectorized binary search."""
        entries = self.entries.ravel()
        positions = tree_offsets.flatten()
        for start in range(0, keys.size, _KEYS_PER_SEARCH):
            chunk_positions, chunk_keys = (
                values[start : start + _KEYS_PER_SEARCH]
                for values in (positions, keys.ravel())
            )
            remaining = self.entries.shape[1]
            while half := remaining // 2:
                chunk_positions += (
                    entries[half:].take(chunk_positions) < chunk_keys
                ) * half
                remaining -= half
            chunk_positions += entries.take(chunk_positions) < chunk_keys
        return positions.reshape(keys.shape)


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Find each query's approximate top ``count`` neighbours by inner product, excluding its own id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the
    exact ``score`` in double precision. Ties go to the smaller id.

    Rows with a null id are ignored, as are vectors that are null, empty or zero, or that contain a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    if count < 1:
        raise ValueError("count must be positive")
    valid_vectors = materialize(_clean_vectors(vectors))
    valid_queries = materialize(_clean_vectors(queries))
    shard_cnt = max(math.ceil(valid_vectors.count() / config.shard_rows), 1)
    block_cnt = max(math.ceil(valid_queries.count() / config.block_queries), 1)

    def partition_and_replicate(
        df: DataFrame,
        partition_col: str,
        partition_cnt: int,
        replica_col: str,
        replica_cnt: int,
    ) -> DataFrame:
        key_exprs = (
            f"int(pmod(xxhash64(vec_id), {partition_cnt})) AS {partition_col}",
            f"explode(sequence(0, {replica_cnt - 1})) AS {replica_col}",
        )
        return df.selectExpr("*", *key_exprs)

    shards = partition_and_replicate(
        valid_vectors, "shard", shard_cnt, "block", block_cnt
    ).groupBy("shard", "block")
    blocks = partition_and_replicate(
        valid_queries, "block", block_cnt, "shard", shard_cnt
    ).groupBy("shard", "block")
    candidates = shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, count, config),
        "query_id long, vec_id long, score double",
    )
    ranked = get_top_n_per_key(
        candidates, ["query_id"], [desc("score"), "vec_id"], count, "rank"
    )
    return ranked.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    valid_rows = vectors.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_rows.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _hash_strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return hashes with one row per tree and one column per vector, packed as entries with zeroed row bits."""
    hashes = np.empty((planes.shape[1] // _HASH_BITS, len(vectors)), np.int64)
    for start in range(0, len(vectors), _ROWS_PER_PRODUCT):
        chunk = slice(start, start + _ROWS_PER_PRODUCT)
        hashes[:, chunk] = (
            np.packbits(vectors[chunk].astype(np.float32) @ planes > 0, axis=1)
            .view(">u4")
            .T
        )
    hashes <<= _ROW_BITS
    return hashes


def _group_by_dimension(table: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each embedding dimension to its ids and vector matrix."""
    dimensions = pc.list_value_length(table["embedding"])
    groups = {}
    for dimension in dimensions.unique().to_pylist():
        rows = table.filter(pc.equal(dimensions, dimension))
        components = pc.list_flatten(rows["embedding"]).to_numpy().astype(float)
        groups[dimension] = rows["vec_id"].to_numpy(), components.reshape(-1, dimension)
    return groups


def _norm_bands(vectors: np.ndarray) -> list[np.ndarray]:
    """Group row indices into bands whose norms are within a factor of sqrt(2).

    A single forest over widely varying norms could not distinguish the low-norm vectors.
    """
    max_abs = np.abs(vectors).max(axis=1)
    bands = np.round(
        2 * np.log2(max_abs) + np.log2(((vectors / max_abs[:, None]) ** 2).sum(axis=1))
    )
    return [np.flatnonzero(bands == band) for band in np.unique(bands)]


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, config: ForestConfig
) -> pa.Table:
    vectors_by_dim = _group_by_dimension(shard)
    queries_by_dim = _group_by_dimension(block)
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for dimension in vectors_by_dim.keys() & queries_by_dim.keys():
        ids, vectors = vectors_by_dim[dimension]
        for band in _norm_bands(vectors):
            results += _best_candidates(
                ids[band], vectors[band], *queries_by_dim[dimension], count, config
            )
    return pa.table(
        [np.concatenate(chunks) for chunks in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _best_candidates(
    ids: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    config: ForestConfig,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield arrays of query ids, vector ids and scores for each query's top ``count`` candidates."""
    # Prefilter in float32, pruning only candidates that miss the cutoff by more than the rounding error.
    vectors_f32 = (vectors / np.abs(vectors).max()).astype(np.float32)
    queries_f32 = (queries / np.abs(queries).max(axis=1, keepdims=True)).astype(
        np.float32
    )
    tolerance = (vectors.shape[1] + 2) ** 2 * np.finfo(np.float32).eps
    forest = Forest.of(vectors, config.trees, config.seed)
    for query_idx, rows in forest.candidates(
        queries_f32, max(config.candidates, count + 1)
    ):
        rows = rows[ids[rows] != query_ids[query_idx]]
        if len(rows) > count:
            approx_scores = vectors_f32.take(rows, axis=0) @ queries_f32[query_idx]
            rows = rows[
                approx_scores >= np.partition(approx_scores, -count)[-count] - tolerance
            ]
        # Unlike a matrix product, einsum sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[rows], queries[query_idx])
        top_indices = np.lexsort((ids[rows], -scores))[:count]
        yield np.full(len(top_indices), query_ids[query_idx]), ids[
            rows[top_indices]
        ], scores[top_indices]
