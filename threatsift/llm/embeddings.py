"""Find near-duplicate embeddings with an exact similarity join, tiled along the principal axes.

Unit vectors are rotated so that the leading dimensions carry most of their norm. The remainder of a
partial dot product is bounded by the product of the two suffix norms, so most comparisons terminate
early. Vectors are also partitioned into tiles along the leading axes, and distant tile pairs are
pruned. For isotropic data, almost no tile pairs can be pruned and the total cost is quadratic,
though the work per task stays bounded. Each vector is shuffled once per tile pair it belongs to, so
the tile count is kept as low as task memory and the number of cores allow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.links import (
    LINK_COUNTS_SCHEMA,
    LinkAccumulator,
    with_link_components,
)
from threatsift.llm.tables import materialize_lookup_table, deduplicate_by_id
from threatsift.operators.groups import GroupTable
from threatsift.operators.ordering import number_rows
from threatsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_scoped,
)

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> nvl(abs(x) < double('Infinity'), false))"
    " AND exists(embedding, x -> x != 0)"
)
# Identify exact duplicates by a 128-bit hash, so grouping them does not shuffle the vectors.
_DIGEST = "struct(xxhash64(0, embedding) AS high, xxhash64(1, embedding) AS low)"
# Bucket vector lengths by power of two and search each bucket once, for at most 31 searches.
_WIDTH_BAND = "length(bin(width))"
_TILING_AXES = ("x", "y", "z")
_COMPARISON_BLOCK_SIZE = 512
_TILE_PAIRS_PER_CORE = 2
# Bounds are computed in single precision, so relax them by more than the rounding error.
_PRUNING_TOLERANCE = 1e-3


@dataclass(frozen=True)
class CosineJoin:
    """Links vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    and neither are vectors of different dimensions. Rows with a null ``vec_id`` are dropped, and
    the rest are deduplicated by id, keeping the greatest vector. Other columns are ignored.
    ``values_per_tile`` limits memory per task and does not affect results.
    """

    threshold: float = 0.95
    values_per_tile: int = 1 << 22

    def classes(self, vectors_df: DataFrame) -> DataFrame:
        """Return each ``vec_id`` with its ``n_links``, ``component_id`` and ``kept`` flag.

        Each connected component is identified by its smallest id, and only that vector is marked
        as kept. Empty input returns no rows.
        """
        deduplicated_df = deduplicate_by_id(
            vectors_df.select("vec_id", "embedding"), "vec_id", "embedding"
        )
        return materialize_scoped(
            vectors_df.sparkSession, lambda: self._classes(deduplicated_df)
        )

    def vectors_per_tile(self, num_vectors: int, width: int, cores: int) -> int:
        """Return the largest balanced tile size that fits a task and yields pairs for all cores."""
        max_tile_size = max(self.values_per_tile // max(width, 64), 1)
        num_tiles = max(
            num_vectors / max_tile_size, math.sqrt(2 * _TILE_PAIRS_PER_CORE * cores)
        )
        return math.ceil(num_vectors / math.ceil(num_tiles))

    def _classes(self, df: DataFrame) -> DataFrame:
        df = df.selectExpr("bigint(vec_id) AS vec_id", "embedding")
        digests_df, row_count = materialize_with_count(
            df.selectExpr(
                "vec_id",
                f"IF({_IS_VALID_EMBEDDING}, size(embedding), 0) AS width",
                f"{_DIGEST} AS digest",
            )
        )
        by_digest = digests_df.filter("width > 0").groupBy("width", "digest")
        aggregates = F.min("vec_id").alias("node"), F.count("*").alias("copies")
        groups = GroupTable(
            by_digest.agg(*aggregates), ["width", "digest"], "copies", row_count
        )
        representatives_df = materialize_lookup_table(groups.table.drop("digest"))
        vectors_df = materialize(
            df.toDF("node", "embedding").join(representatives_df, "node")
        )
        bands_df = groups.table.groupBy(F.expr(_WIDTH_BAND)).agg(
            F.max("width"), F.count("*")
        )
        link_count_dfs = (
            self._tallies(
                vectors_df.filter(f"{_WIDTH_BAND} = {band}"), width, num_vectors
            )
            for band, width, num_vectors in bands_df.collect()
            if num_vectors > 1
        )
        empty_df = groups.table.selectExpr(
            "node", "node AS root", "copies AS links"
        ).filter("false")
        components_df = with_link_components(
            groups.table, reduce(DataFrame.union, link_count_dfs, empty_df)
        )
        labeled_df = groups.hand_out(
            digests_df, components_df, ["n_links", "component_id"], "left"
        )
        return labeled_df.selectExpr(
            "vec_id",
            "nvl(n_links, 0) AS n_links",
            "nvl(component_id, vec_id) AS component_id",
            "nvl(component_id, vec_id) = vec_id AS kept",
        )

    def _tallies(
        self, vectors_df: DataFrame, width: int, num_vectors: int
    ) -> DataFrame:
        sc = vectors_df.sparkSession.sparkContext
        broadcast_axes = sc.broadcast(compute_principal_axes(vectors_df, width))
        threshold, radius = self.threshold, self._radius

        @F.arrow_udf(", ".join(f"{axis} double" for axis in _TILING_AXES))
        def project_embeddings(embeddings: pa.Array) -> pa.Array:
            leading_axes = broadcast_axes.value[:, np.arange(len(_TILING_AXES)) % width]
            coordinates = (
                _l2_normalize(_to_scaled_matrix(embeddings, width)) @ leading_axes
            ).T
            coordinates[width:] = 0
            return pc.make_struct(*coordinates, field_names=_TILING_AXES)

        projected_df = vectors_df.withColumn("place", project_embeddings("embedding"))
        projected_df = materialize(projected_df.select("node", "place.*"))
        band_keys = [F.floor(F.col(axis) / self._radius) for axis in _TILING_AXES[:-1]]
        ranked_df = number_rows(
            projected_df, [*band_keys, _TILING_AXES[-1], "node"], "rank", start=0
        )
        tile_id = F.expr(
            f"rank DIV {self.vectors_per_tile(num_vectors, width, sc.defaultParallelism)}"
        )
        tiled_df = materialize(ranked_df.withColumn("tile", tile_id))
        tile_pairs_df = self._tile_pairs(tiled_df).selectExpr(
            "low", "high", "explode(array_distinct(array(low, high))) AS tile"
        )
        return (
            vectors_df.join(
                materialize_lookup_table(tiled_df.select("node", "tile")), "node"
            )
            .join(tile_pairs_df, "tile")
            .repartition(_get_partition_count(vectors_df), "low", "high")
            .groupBy("low", "high")
            .applyInArrow(
                lambda tile_pair: _compare(
                    tile_pair, broadcast_axes.value, threshold, radius
                ),
                LINK_COUNTS_SCHEMA,
            )
        )

    @property
    def _radius(self) -> float:
        """The maximum Euclidean distance between two linked unit vectors, including tolerance."""
        return math.sqrt(max(2 - 2 * self.threshold, 0)) + _PRUNING_TOLERANCE

    def _tile_pairs(self, tiled_df: DataFrame) -> DataFrame:
        """Pair tiles with bounding boxes within the radius, using a band join on the first axis."""
        bound_exprs = [
            f"{agg}({axis}) AS {agg}_{axis}"
            for axis in _TILING_AXES
            for agg in ("min", "max")
        ]
        boxes_df = tiled_df.groupBy("tile").agg(*map(F.expr, bound_exprs))
        radius_sql = f"{self._radius}D"
        # Tiles are numbered in band order, so a later tile never starts in an earlier band.
        bands_sql = f"explode(sequence(floor(min_x / {radius_sql}), floor(max_x / {radius_sql}) + 1)) AS band"
        sq_dist_sql = " + ".join(
            f"pow(greatest(a.min_{axis} - b.max_{axis}, b.min_{axis} - a.max_{axis}, 0), 2)"
            for axis in _TILING_AXES
        )
        return (
            boxes_df.selectExpr("*", bands_sql)
            .alias("a")
            .join(
                boxes_df.selectExpr("*", f"floor(min_x / {radius_sql}) AS band").alias(
                    "b"
                ),
                "band",
            )
            .filter(f"a.tile <= b.tile AND sqrt({sq_dist_sql}) <= {radius_sql}")
            .selectExpr("a.tile AS low", "b.tile AS high")
        )


def compute_principal_axes(vectors_df: DataFrame, width: int) -> np.ndarray:
    """Return an orthonormal basis, with columns by decreasing second moment of the unit vectors."""

    def compute_second_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width, width))
        for batch in batches:
            unit_vectors = _l2_normalize(_to_scaled_matrix(batch["embedding"], width))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "value": moments.ravel()}
        )

    partial_sums_df = vectors_df.select("embedding").mapInArrow(
        compute_second_moments, "cell long, value double"
    )
    totals = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return np.linalg.eigh(totals["value"].to_numpy().reshape(width, width))[1][
        :, ::-1
    ].copy()


def _get_partition_count(df: DataFrame) -> int:
    """Return an explicit partition count, since tiles cost far more than their size suggests."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _compare(
    tile_pair: pa.Table, axes: np.ndarray, threshold: float, radius: float
) -> pa.Table:
    vectors = _to_scaled_matrix(tile_pair["embedding"], len(axes))
    stages = _build_pruning_stages(_l2_normalize(vectors) @ axes)
    sq_norms = np.einsum("ij,ij->i", vectors, vectors)
    widths = tile_pair["width"].to_numpy()
    accumulator = LinkAccumulator(
        tile_pair["node"].to_numpy(), tile_pair["copies"].to_numpy()
    )
    tile_ids = tile_pair["tile"].to_numpy()
    low_tile = tile_pair["low"][0].as_py()
    high_tile = tile_pair["high"][0].as_py()
    coordinates = vectors @ axes[:, : len(_TILING_AXES)] / np.sqrt(sq_norms)[:, None]
    left_blocks, right_blocks = (
        _split_tile(np.flatnonzero(tile_ids == tile), coordinates, radius)
        for tile in (low_tile, high_tile)
    )
    within_radius = (
        _bounding_box_distances(left_blocks, right_blocks, coordinates) <= radius
    )
    for i, j in np.argwhere(
        np.triu(within_radius) if low_tile == high_tile else within_radius
    ):
        left, right = _prune_candidates(
            stages, left_blocks[i], right_blocks[j], threshold - _PRUNING_TOLERANCE
        )
        if len(left):
            similarities = (
                vectors[left]
                @ vectors[right].T
                / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            )
            is_linked = (similarities >= threshold) & (
                ((low_tile, i) != (high_tile, j)) | (left[:, None] < right)
            )
            rows, columns = np.nonzero(
                is_linked & (widths[left, None] == widths[right])
            )
            accumulator.add(left[rows], right[columns])
    return accumulator.table()


def _split_tile(
    indices: np.ndarray, coordinates: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Split a tile into comparison blocks, using the same sort order as the tiling."""
    *banded_axes, last_axis = coordinates[indices].T
    order = np.lexsort([last_axis, *(axis // radius for axis in reversed(banded_axes))])
    return np.array_split(
        indices[order], math.ceil(len(indices) / _COMPARISON_BLOCK_SIZE)
    )


def _bounding_box_distances(
    left_blocks: list[np.ndarray],
    right_blocks: list[np.ndarray],
    coordinates: np.ndarray,
) -> np.ndarray:
    """Return the pairwise distances between the bounding boxes of the left and right blocks."""
    (left_min, left_max), (right_min, right_max) = (
        np.array(
            [
                [agg(coordinates[block], axis=0) for block in blocks]
                for agg in (np.min, np.max)
            ]
        )
        for blocks in (left_blocks, right_blocks)
    )
    gaps = np.maximum(left_min[:, None] - right_max, right_min - left_max[:, None])
    return np.linalg.norm(gaps.clip(min=0), axis=2)


def _to_scaled_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    """Zero-pad the vectors and scale them by powers of two to prevent overflow when squaring."""
    matrix = np.zeros((len(embeddings), width))
    has_value = np.arange(width) < np.asarray(pc.list_value_length(embeddings))[:, None]
    matrix[has_value] = pc.list_flatten(embeddings).to_numpy()
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_pruning_stages(rotated: np.ndarray) -> list[np.ndarray]:
    """Split the dimensions into two quarters and a half, appending the suffix norm to each."""
    width = rotated.shape[1]
    stages = (
        np.column_stack(
            [rotated[:, start:end], np.linalg.norm(rotated[:, end:], axis=1)]
        )
        for start, end in pairwise(sorted({0, width // 4, width // 2, width}))
    )
    return [stage.astype(np.float32) for stage in stages]


def _prune_candidates(
    stages: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices on each side that could still reach ``threshold`` with the other side."""
    partial_dots = None
    for stage in stages:
        upper_bounds = stage[left] @ stage[right].T
        if partial_dots is not None:
            upper_bounds += partial_dots
        row_mask = upper_bounds.max(axis=1) >= threshold
        upper_bounds = upper_bounds[row_mask]
        column_mask = (upper_bounds >= threshold).any(axis=0)
        left, right = left[row_mask], right[column_mask]
        if not len(left):
            break
        partial_dots = upper_bounds[:, column_mask] - np.outer(
            stage[left, -1], stage[right, -1]
        )
    return left, right
