"""Exact top-k search by inner product, with columnar branch-and-bound (de Vries et al., 2002).

Each tile pairs a group of queries with a shard of vectors. It stores the vectors in columnar
layout, one row per dimension, and accumulates scores one block of dimensions at a time. The
remaining dimensions contribute at most the product of the two residual norms. After each block,
candidates that cannot beat a query's k-th best score are pruned and the rest are compacted.

A large table is searched in waves with increasing numbers of shards. Each query's current k-th best
score is its threshold (``bar``) for the next wave, so those tiles can prune from the first block
and usually return no rows.

Bounds are computed in floating point with a margin for rounding error. The few candidates left
after all blocks are rescored with integer arithmetic, so the result is exact.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from threatsift.llm.arrays import concat_ranges
from threatsift.llm.vectors import SCALE, quantize, filter_valid_embeddings
from threatsift.operators.ordering import top_per_group
from threatsift.sources.scratch import materialize

# Sized so that a batch's partial scores fit in one core's cache.
_QUERY_BATCH_SIZE = 64
_CANDIDATE_BATCH_SIZE = 2048
# Once only this fraction of pairs remains, scoring them pairwise is cheaper than a matrix product.
_SPARSE_THRESHOLD = 1 / 32
_TASKS_PER_CORE = 16
_NO_SCORE = np.iinfo(np.int64).min


@dataclass(frozen=True)
class ExactSearch:
    """Finds the ``k`` vectors with the highest inner product for each query.

    Each component x is quantized to the integer ``floor(scale * x)``. Dimensions are scored in
    ``blocks`` steps, a task holds about ``values_per_tile`` components from each side, and each
    wave multiplies the shards searched by ``growth``. These three settings do not affect results.

    With ``shared_ids``, queries are rows of the searched table, and self-matches are excluded by
    id. Disable it for external queries, whose ids may collide with vector ids.

    Ties go to the smaller ``vec_id``, including for duplicate vectors and zero queries. A query
    with fewer than ``k`` candidates returns all of them. Vectors that are null, contain a null or
    non-finite component, or have no id are dropped, and duplicate ids keep the greatest vector.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input on either side
    returns no rows. A score that overflows 64 bits raises an error.
    """

    k: int = 10
    scale: float = SCALE
    blocks: int = 8
    values_per_tile: int = 1 << 21
    growth: int = 16
    shared_ids: bool = True

    def __post_init__(self) -> None:
        if min(self.k, self.blocks, self.values_per_tile) < 1 or self.growth < 2:
            raise ValueError(
                "k, blocks and values_per_tile must be positive, and growth above 1"
            )

    def search(self, queries: DataFrame, vectors: DataFrame) -> DataFrame:
        """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for two embedding tables."""
        queries, vectors = filter_valid_embeddings(queries), filter_valid_embeddings(
            vectors
        )
        (num_queries, query_dim), (num_vectors, vector_dim) = (
            df.selectExpr("count(*)", "nvl(max(size(embedding)), 0)").first()
            for df in (queries, vectors)
        )
        dim = max(query_dim, vector_dim, 1)
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        groups, shards = self.grid(num_queries, num_vectors, dim, cores)
        queries = queries.withColumn("group", F.pmod(F.xxhash64("vec_id"), groups))
        vectors = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), shards))

        first_wave, *later_waves = self.waves(groups, shards, cores)
        initial_queries = queries.selectExpr(
            "*", "bigint(NULL) AS bar", "bigint(NULL) AS bar_id"
        )
        top_k = self._ranked(
            self._search_wave(initial_queries, vectors, groups, first_wave, dim)
        )
        for wave in later_waves:
            top_k = materialize(top_k)
            thresholds = (
                top_k.filter(f"rank = {self.k}")
                .drop("rank")
                .toDF("vec_id", "bar_id", "bar")
            )
            queries_with_thresholds = queries.join(thresholds, "vec_id", "left")
            matches = self._search_wave(
                queries_with_thresholds, vectors, groups, wave, dim
            )
            top_k = self._ranked(matches.unionByName(top_k.drop("rank")))
        return top_k

    def grid(
        self, num_queries: int, num_vectors: int, dim: int, cores: int
    ) -> tuple[int, int]:
        """Choose query group and vector shard counts so that tiles fit in memory and use all cores.

        Each vector is shuffled once per group, so use as few groups as memory allows.
        """
        groups = max(
            math.ceil(num_queries * max(dim, self.k) / self.values_per_tile), 1
        )
        shards = math.ceil(num_vectors * max(dim, self.blocks) / self.values_per_tile)
        return groups, max(shards, math.ceil(cores / groups))

    def waves(self, groups: int, shards: int, cores: int) -> list[range]:
        """Return the shard range for each wave. The first targets ``growth`` tiles per core."""
        ends = [min(math.ceil(self.growth * cores / groups), shards)]
        while ends[-1] < shards:
            ends.append(min(ends[-1] * self.growth, shards))
        return [range(start, end) for start, end in pairwise([0, *ends])]

    def _search_wave(
        self,
        queries: DataFrame,
        vectors: DataFrame,
        groups: int,
        shards: range,
        dim: int,
    ) -> DataFrame:
        """Return each query's top-k vectors per shard, keeping those that beat its threshold."""
        cores = vectors.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(2 * groups * len(shards), _TASKS_PER_CORE * cores)

        def group_by_tile(df: DataFrame, axis: str, indices: range) -> GroupedData:
            replicated = df.selectExpr(
                "*", f"explode(sequence({indices[0]}L, {indices[-1]})) {axis}"
            )
            # Tiles are compute-heavy for their size, so Spark must not coalesce the partitions.
            return replicated.repartition(num_partitions, "group", "shard").groupBy(
                "group", "shard"
            )

        vectors = vectors.filter(F.col("shard").between(shards[0], shards[-1]))
        settings = dim, self.scale, self.blocks, self.k, self.shared_ids
        return (
            group_by_tile(queries, "shard", shards)
            .cogroup(group_by_tile(vectors, "group", range(groups)))
            .applyInArrow(
                lambda tile_queries, tile_vectors: _search_tile(
                    tile_queries, tile_vectors, *settings
                ),
                "query_id long, vec_id long, score long",
            )
        )

    def _ranked(self, matches: DataFrame) -> DataFrame:
        order = [F.desc("score"), "vec_id"]
        top_k = top_per_group(
            matches, ["query_id"], order, self.k, "rank", salt_by="vec_id"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")


def _search_tile(
    queries: pa.Table,
    vectors: pa.Table,
    dim: int,
    scale: float,
    num_blocks: int,
    k: int,
    shared_ids: bool,
) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    query_values, vector_values = (
        quantize(table["embedding"], dim, scale) for table in (queries, vectors)
    )
    energy = np.square(query_values, dtype=float).sum(0) * np.square(
        vector_values, dtype=float
    ).sum(0)
    dim_order = np.argsort(-energy)
    block_offsets = np.unique(np.linspace(0, dim, num_blocks + 1).astype(int))

    def to_columnar(
        ids: pa.ChunkedArray, values: np.ndarray, rows: slice
    ) -> ColumnarVectors:
        return ColumnarVectors(
            ids[rows].to_numpy(), values[rows][:, dim_order], block_offsets
        )

    chunks = [
        to_columnar(vectors["vec_id"], vector_values, rows)
        for rows in _growing_slices(len(vector_values), k)
    ]
    thresholds, threshold_ids = (
        queries[name].fill_null(_NO_SCORE).to_numpy() for name in ("bar", "bar_id")
    )
    tables = []
    for start in range(0, max(len(query_values), 1), _QUERY_BATCH_SIZE):
        rows = slice(start, start + _QUERY_BATCH_SIZE)
        query_batch = to_columnar(queries["vec_id"], query_values, rows)
        top_k = _TopK(
            query_batch,
            thresholds[rows],
            threshold_ids[rows],
            min(k, len(vector_values)),
        )
        for chunk in chunks:
            query_idx, candidate_idx, approx_scores = prune_and_score(
                query_batch, chunk, top_k.to_beat(chunk)
            )
            eligible = (query_batch.ids[query_idx] != chunk.ids[candidate_idx]) | (
                not shared_ids
            )
            top_k.offer(
                chunk,
                query_idx[eligible],
                candidate_idx[eligible],
                approx_scores[eligible],
            )
        tables.append(top_k.table())
    return pa.concat_tables(tables)


class ColumnarVectors:
    """Integer vectors in columnar layout, split into ``blocks`` of dimensions at ``block_offsets``.

    ``masses[b]`` holds each vector's residual norm from block b onward. The last entry is zero.
    """

    def __init__(
        self, ids: np.ndarray, values: np.ndarray, block_offsets: np.ndarray
    ) -> None:
        self.ids, self.values = ids, values
        transposed = np.ascontiguousarray(values.T, np.float64)
        self.blocks = [transposed[start:end] for start, end in pairwise(block_offsets)]
        squared_norms = [
            *(np.square(block).sum(0) for block in self.blocks),
            np.zeros(len(ids)),
        ]
        self.masses = np.sqrt(np.cumsum(squared_norms[::-1], axis=0)[::-1])


def prune_and_score(
    queries: ColumnarVectors, candidates: ColumnarVectors, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return query index, candidate index and float score for pairs that may exceed ``thresholds``."""
    max_scores = queries.masses[0] * candidates.masses[0].max()
    tolerance = (queries.values.shape[1] + 8) * 2.0**-50 * max_scores
    # Scores are integers, so a candidate that cannot exceed the threshold by 0.5 can at best tie.
    cutoffs = thresholds + 0.5 - tolerance

    active_idx = np.arange(len(candidates.ids))
    partial_scores = 0.0
    block_pairs = iter(enumerate(zip(queries.blocks, candidates.blocks), 1))
    for next_block, (query_block, candidate_block) in block_pairs:
        partial_scores = partial_scores + query_block.T @ candidate_block[:, active_idx]
        upper_bound = np.outer(
            queries.masses[next_block], candidates.masses[next_block, active_idx]
        )
        upper_bound += partial_scores
        is_viable = upper_bound >= cutoffs[:, None]
        if np.count_nonzero(is_viable) <= _SPARSE_THRESHOLD * is_viable.size:
            break
        if not (mask := is_viable.any(axis=0)).all():
            active_idx = active_idx[mask]
            partial_scores = partial_scores[:, mask]
            is_viable = is_viable[:, mask]

    query_idx, col_idx = np.nonzero(is_viable)
    candidate_idx = active_idx[col_idx]
    partial_scores = partial_scores[query_idx, col_idx]
    for next_block, (query_block, candidate_block) in block_pairs:
        partial_scores += np.einsum(
            "dp,dp->p", query_block[:, query_idx], candidate_block[:, candidate_idx]
        )
        upper_bound = (
            partial_scores
            + queries.masses[next_block, query_idx]
            * candidates.masses[next_block, candidate_idx]
        )
        is_viable = upper_bound >= cutoffs[query_idx]
        query_idx = query_idx[is_viable]
        candidate_idx = candidate_idx[is_viable]
        partial_scores = partial_scores[is_viable]
    return query_idx, candidate_idx, partial_scores


class _TopK:
    """Running top ``k`` candidates for a batch of queries. Empty slots hold the query's threshold."""

    def __init__(
        self,
        queries: ColumnarVectors,
        thresholds: np.ndarray,
        threshold_ids: np.ndarray,
        k: int,
    ) -> None:
        self._queries = queries
        self._bars = thresholds[:, None]
        self._bar_ids = threshold_ids[:, None]
        self._scores, self._ids = self._bars.repeat(k, axis=1), self._bar_ids.repeat(
            k, axis=1
        )

    def to_beat(self, chunk: ColumnarVectors) -> np.ndarray:
        """Return the score a candidate must exceed, lowered by 1 if a smaller id could win a tie."""
        kth_score = self._scores[:, -1]
        return np.where(
            kth_score == _NO_SCORE,
            -np.inf,
            kth_score - (chunk.ids.min() < self._ids[:, -1]),
        )

    def offer(
        self,
        chunk: ColumnarVectors,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
        approx_scores: np.ndarray,
    ) -> None:
        # A sum that fits in 64 bits is correct even if intermediate terms overflow.
        exact_scores = np.einsum(
            "pd,pd->p", self._queries.values[query_idx], chunk.values[candidate_idx]
        )
        if (np.abs(approx_scores - exact_scores) > 2.0**63).any():
            raise OverflowError("A score does not fit 64 bits; choose a smaller scale")

        num_queries, k = self._scores.shape
        query_rows = np.r_[np.arange(num_queries).repeat(k), query_idx]
        scores = np.r_[self._scores.ravel(), exact_scores]
        ids = np.r_[self._ids.ravel(), chunk.ids[candidate_idx]]
        order = np.lexsort((ids, ~scores, query_rows))
        top = order[
            concat_ranges(
                np.searchsorted(query_rows[order], np.arange(num_queries)),
                np.full(num_queries, k),
            )
        ]
        self._scores, self._ids = scores[top].reshape(num_queries, k), ids[top].reshape(
            num_queries, k
        )

    def table(self) -> pa.Table:
        is_filled = (self._scores != self._bars) | (self._ids != self._bar_ids)
        query_idx, slot_idx = filled_slots = np.nonzero(is_filled)
        ids = {
            "query_id": self._queries.ids[query_idx],
            "vec_id": self._ids[query_idx, slot_idx],
        }
        return pa.table(ids | {"score": self._scores[filled_slots]})


def _growing_slices(count: int, k: int) -> list[slice]:
    """Return slices that start small and grow, since pruning needs ``k`` known scores."""
    chunks, start = [], 0
    while start < count:
        size = min(max(2 * start, 4 * k), _CANDIDATE_BATCH_SIZE)
        chunks.append(slice(start, start + size))
        start += size
    return chunks
