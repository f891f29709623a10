"""Cosine similarity search over sparse unit vectors.

Vectors are compared only with those that share a signature. Buckets with no candidate pair are
dropped before any vector is shuffled. Small buckets are packed together and large ones are split
into tiles, so that every unit of work, a cell, is one matrix product of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators import signatures
from threatsift.operators.graph import connected_components, label_local_components
from threatsift.sources.scratch import materialize, materialize_with_metrics

# Turns a cell and the pairs found in it (left rows, right rows, cosines) into result rows.
Reducer = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]

_SMALL_BUCKET_SIZE = 64
_PACKED_CELL_SIZE = 192
_HOT_BUCKET_TILES = 4
_MEDIUM_TERM_RANGE = range(32, 64)
_ROUNDING_TOLERANCE = 1e-12
_PAIR_SCHEMA = "a long, b long, cosine double, copies_a long, copies_b long"


@dataclass(frozen=True)
class _BucketLayout:
    """Signature entries with ``is_left`` and ``is_right`` flags, and their buckets' tiling."""

    entries: DataFrame
    buckets: DataFrame
    packed_cells: int
    is_crowded: bool


@dataclass(frozen=True)
class NeighbourSearch:
    """A search over distinct non-zero vectors: ``id``, ``copies``, ``terms`` and ``weights``.

    Vector tables are read several times, so they should be materialized. ``size`` is the
    approximate vector count; like ``tile_size`` and ``max_signatures``, it affects performance but
    never the result of an exact search.
    """

    vectors: DataFrame
    size: int
    min_cosine: float
    tile_size: int = 1_024
    max_signatures: int = signatures.MAX_SIGNATURES

    def pairs(self) -> DataFrame:
        """Return each neighbour pair once, with ids ``a < b``, ``cosine`` and both copy counts."""
        return self._compare(self._own_layout(), _pairs, _PAIR_SCHEMA)

    def likely_pairs(self) -> DataFrame:
        """Approximate :meth:`pairs`, finding most of them at a bounded cost per vector.

        An exact search is expensive because every vector must emit short, unselective signatures
        to match a few long vectors. This omits those signatures and sketches the long vectors
        instead. Medium-length vectors use both schemes so that they can match either kind.
        """
        short_vectors = self.vectors.filter(f"size(terms) <= {_MEDIUM_TERM_RANGE.stop}")
        long_vectors = self.vectors.filter(f"size(terms) >= {_MEDIUM_TERM_RANGE.start}")
        sketches = signatures.compute_sketch_signatures(
            long_vectors, signatures.choose_key_length(self.size)
        )
        entries = _prepare_self_join(
            self._signatures(short_vectors).filter("is_deepest").union(sketches)
        )
        pairs = self._compare(self._lay_out_sparingly(entries), _pairs, _PAIR_SCHEMA)
        return pairs.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))

    def links(self) -> DataFrame:
        """Return a sparse set of edges ``(a, b)`` with the same connected components as all pairs.

        Near-duplicates of one text can fill a bucket, and comparing them all would be quadratic.
        A hot bucket is therefore first compared with just one tile of its members, which connects
        the near-duplicates. Only members outside its largest group are then compared with the rest.
        """
        layout = self._own_layout()
        if not layout.is_crowded:
            return self._connect(layout)
        entries = layout.entries.join(
            layout.buckets.select("bucket", "left_tiles"), "bucket"
        )
        # Without a term bound, a pair is emitted from every bucket that it shares.
        with_pivots = entries.selectExpr(
            "id",
            "xxhash64(bucket) AS bucket",
            "-1 AS term_bound",
            "0 AS shared_terms",
            "-1 AS skipped",
            "is_left AND pmod(xxhash64(id, bucket), left_tiles) = 0 AS is_left",
            "is_right",
        )
        components = materialize(
            connected_components(self._connect(self._lay_out(with_pivots)))
        )
        grouped = entries.filter("left_tiles > 1").join(
            components.toDF("id", "group"), "id", "left"
        )
        remaining_entries = _skip_largest_group_pairs(grouped)
        return self._connect(self._lay_out(remaining_entries)).union(components)

    def density_links(self, min_points: int) -> DataFrame:
        """Return neighbour counts and edges for density clustering, without listing every pair.

        A row with a null ``b`` adds ``nearby`` copies to the neighbourhood of vector ``a``. The
        other rows are edges: every pair involving a vector with fewer than ``min_points`` copies in
        its neighbourhood, plus spanning edges that preserve connectivity among the core points.
        """
        reducer = partial(_density_links, min_points=min_points)
        layout = self._own_layout()
        return self._compare(layout, reducer, "a long, b long, nearby long")

    def matches(self, queries: DataFrame, label: str) -> DataFrame:
        """Return the ``id`` and match summary of each query vector with neighbours in ``vectors``.

        ``matches`` counts the neighbours' copies, ``best_cosine`` is their highest similarity, and
        the column named by ``label`` holds their minimum value in that column.
        """
        # A pair is compared at the deepest signatures of one of its vectors. The queries' shorter
        # signatures go to separate buckets, so that two shorter ones are never compared.
        query_entries = self._signatures(queries).selectExpr(
            "* EXCEPT (bucket)",
            "IF(is_deepest, bucket, ~bucket) AS bucket",
            "true AS is_left",
        )
        index_entries = self._signatures(self.vectors).selectExpr(
            "* EXCEPT (bucket)",
            "explode(IF(is_deepest, array(bucket, ~bucket), array(bucket))) AS bucket",
            "false AS is_left",
        )
        entries = query_entries.union(index_entries).selectExpr(
            "*", "NOT is_left AS is_right"
        )
        layout = self._lay_out_sparingly(entries)
        tagged_vectors = queries.selectExpr("*", "true AS is_left").unionByName(
            self.vectors.selectExpr("*", "false AS is_left"), allowMissingColumns=True
        )
        schema = f"id long, {label} long, matches long, best_cosine double"
        cell_matches = self._compare(
            layout, partial(_aggregate_matches, label=label), schema, tagged_vectors
        )
        return cell_matches.groupBy("id").agg(
            F.min(label).alias(label),
            F.sum("matches").alias("matches"),
            F.max("best_cosine").alias("best_cosine"),
        )

    def _signatures(self, vectors: DataFrame) -> DataFrame:
        key_length = signatures.choose_key_length(self.size)
        return signatures.compute_prefix_signatures(
            vectors, self.min_cosine, key_length, self.max_signatures
        )

    def _own_layout(self) -> _BucketLayout:
        return self._lay_out_sparingly(
            _prepare_self_join(self._signatures(self.vectors))
        )

    def _connect(self, layout: _BucketLayout) -> DataFrame:
        return self._compare(layout, _spanning_links, "a long, b long")

    def _lay_out_sparingly(self, entries: DataFrame) -> _BucketLayout:
        """Build the bucket layout, pruning redundant comparisons if any bucket is hot.

        Near-duplicates share many buckets. In all but one, most of them skipped the same term.
        """
        layout = self._lay_out(entries)
        if not layout.is_crowded:
            return layout
        candidates = entries.join(layout.buckets, "bucket", "left_semi")
        grouped = candidates.withColumn("group", F.expr("nullif(skipped, -1)"))
        return self._lay_out(_skip_largest_group_pairs(grouped))

    def _lay_out(self, entries: DataFrame) -> _BucketLayout:
        """Find the buckets that can hold a pair, and how many cells they need."""
        bucket_stats = entries.groupBy("bucket").agg(
            F.expr(f"ceil(count_if(is_left) / {self.tile_size}) AS left_tiles"),
            F.expr(f"ceil(count_if(is_right) / {self.tile_size}) AS right_tiles"),
            F.expr("count(*) AS size"),
            F.expr(
                f"count(*) <= {min(_SMALL_BUCKET_SIZE, self.tile_size)} AS is_small"
            ),
            F.expr("min(skipped) = max(skipped) AND min(skipped) >= 0 AS is_redundant"),
        )
        buckets, metrics = materialize_with_metrics(
            bucket_stats.filter(
                "size > 1 AND left_tiles > 0 AND right_tiles > 0 AND NOT is_redundant"
            ),
            packed_cells=F.expr(
                f"nvl(sum(IF(is_small, size, 0)), 0) DIV {_PACKED_CELL_SIZE} + 1"
            ),
            is_crowded=F.expr(
                f"count_if(least(left_tiles, right_tiles) > {_HOT_BUCKET_TILES}) > 0"
            ),
        )
        return _BucketLayout(entries, buckets, **metrics)

    def _compare(
        self,
        layout: _BucketLayout,
        reducer: Reducer,
        schema: str,
        tagged_vectors: DataFrame | None = None,
    ) -> DataFrame:
        """Compare the left entries of every bucket with its right entries, cell by cell."""
        min_cosine = self.min_cosine

        def process_cell(cell: pa.Table) -> pa.Table:
            return reducer(cell, *_find_neighbour_pairs(cell, min_cosine))

        vectors = self.vectors if tagged_vectors is None else tagged_vectors
        join_keys = [name for name in ("id", "is_left") if name in vectors.columns]
        # Tiles are in row-major order. Replicate left entries across a row, right down a column.
        tile_expr = """explode(array_union(
            IF(is_left, sequence(row * right_tiles, (row + 1) * right_tiles - 1), array()),
            IF(is_right, sequence(column, left_tiles * right_tiles - 1, right_tiles), array())))"""
        return (
            layout.entries.join(layout.buckets, "bucket")
            .join(vectors, join_keys)
            .selectExpr(
                "*",
                "IF(is_left, pmod(xxhash64(id), left_tiles), -1) AS row",
                "IF(is_right, pmod(xxhash64(id), right_tiles), -1) AS column",
            )
            .selectExpr("*", f"{tile_expr} AS tile")
            .selectExpr(
                *vectors.drop("is_left").columns,
                "bucket",
                "term_bound",
                "shared_terms",
                "tile DIV right_tiles = row AS is_left",
                "tile % right_tiles = column AS is_right",
                "is_left AND is_right AS on_both_sides",
                f"IF(is_small, pmod(bucket, {layout.packed_cells}), bucket) AS cell",
                "tile",
            )
            .groupBy("cell", "tile")
            .applyInArrow(process_cell, schema)
        )


def _prepare_self_join(entries: DataFrame) -> DataFrame:
    return entries.selectExpr("*", "is_deepest AS is_left", "true AS is_right")


def _skip_largest_group_pairs(entries: DataFrame) -> DataFrame:
    """Rebucket entries to keep all comparisons but those within a bucket's largest ``group``."""
    entries = materialize(entries)
    group_sizes = entries.filter("group IS NOT NULL").groupBy("bucket", "group").count()
    largest_groups = group_sizes.groupBy("bucket").agg(
        F.expr("max_by(group, count) AS largest")
    )
    # Left entries outside the largest group are compared with all right entries. Left entries
    # inside it are compared with the outside entries that are not on the left.
    split_expr = """stack(2,
        xxhash64(bucket, 0), is_left AND NOT is_inside, is_right,
        xxhash64(bucket, 1), is_left AND is_inside, NOT is_left AND NOT is_inside
    ) AS (bucket, is_left, is_right)"""
    return (
        entries.join(materialize(largest_groups), "bucket", "left")
        .withColumn("is_inside", F.expr("nvl(group = largest, false)"))
        .selectExpr("id", "term_bound", "shared_terms", "skipped", split_expr)
        .filter("is_left OR is_right")
    )


def _find_neighbour_pairs(
    cell: pa.Table, min_cosine: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left rows, right rows and cosines of the pairs that only this cell must emit."""
    ids = cell["id"].to_numpy()
    bucket = cell["bucket"].to_numpy()
    terms, column = np.unique(
        pc.list_flatten(cell["terms"]).to_numpy(), return_inverse=True
    )
    row = np.repeat(np.arange(len(ids)), pc.list_value_length(cell["terms"]).to_numpy())
    matrix = np.zeros((len(ids), len(terms)))
    matrix[row, column] = pc.list_flatten(cell["weights"]).to_numpy()

    left_rows, right_rows = (
        np.flatnonzero(cell[side].to_numpy()) for side in ("is_left", "is_right")
    )
    cosines = matrix[left_rows] @ matrix[right_rows].T
    i, j = np.nonzero(cosines >= min_cosine - _ROUNDING_TOLERANCE)
    left, right = left_rows[i], right_rows[j]

    prefix_mask = (matrix > 0) & (terms <= cell["term_bound"].to_numpy()[:, None])
    prefix_mask = prefix_mask[:, prefix_mask.any(axis=0)].astype(np.float32)
    prefix_overlap = (prefix_mask[left_rows] @ prefix_mask[right_rows].T)[i, j]
    should_emit = (
        (bucket[left] == bucket[right])
        & (prefix_overlap == cell["shared_terms"].to_numpy()[left])
        & ((ids[left] < ids[right]) | ~cell["on_both_sides"].to_numpy()[right])
    )
    return left[should_emit], right[should_emit], cosines[i, j][should_emit]


def _pairs(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, cosine: np.ndarray
) -> pa.Table:
    ids = cell["id"].to_numpy()
    copies = cell["copies"].to_numpy()
    a, b = np.where(ids[left] < ids[right], [left, right], [right, left])
    return pa.table(
        {
            "a": ids[a],
            "b": ids[b],
            "cosine": cosine,
            "copies_a": copies[a],
            "copies_b": copies[b],
        }
    )


def _spanning_links(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    ids = cell["id"].to_numpy()
    root = label_local_components(left, right, len(ids))
    is_non_root = root != np.arange(len(ids))
    return pa.table({"a": ids[is_non_root], "b": ids[root[is_non_root]]})


def _density_links(
    cell: pa.Table,
    left: np.ndarray,
    right: np.ndarray,
    cosine: np.ndarray,
    min_points: int,
) -> pa.Table:
    ids = cell["id"].to_numpy()
    copies = cell["copies"].to_numpy()
    neighbour_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    matched_rows = np.flatnonzero(neighbour_counts)

    # Vectors that qualify as core points from this cell alone only need a spanning forest.
    is_core = neighbour_counts + copies >= min_points
    is_core_pair = is_core[left] & is_core[right]
    parts = [
        _spanning_links(
            cell, left[is_core_pair], right[is_core_pair], cosine[is_core_pair]
        ),
        pa.table({"a": ids[left[~is_core_pair]], "b": ids[right[~is_core_pair]]}),
        pa.table(
            {
                "a": ids[matched_rows],
                "nearby": neighbour_counts[matched_rows].astype(np.int64),
            }
        ),
    ]
    return pa.concat_tables(parts, promote_options="default")


def _aggregate_matches(
    cell: pa.Table, left: np.ndarray, right: np.ndarray, cosine: np.ndarray, label: str
) -> pa.Table:
    matches = cell.select([label, "copies"]).take(right)
    matches = matches.append_column("id", cell["id"].take(left)).append_column(
        "cosine", [cosine]
    )
    aggregated = matches.group_by("id", use_threads=False).aggregate(
        [(label, "min"), ("copies", "sum"), ("cosine", "max")]
    )
    return aggregated.rename_columns(
        {f"{label}_min": label, "copies_sum": "matches", "cosine_max": "best_cosine"}
    )
