"""Compress vectors with product quantization (Jégou et al., 2011), in exact integer arithmetic.

Each vector is split into subvectors, and Lloyd's algorithm trains one codebook per subspace.
Subvectors are sorted once along a Hilbert curve and stored in flat blocks, each with a bounding box
and precomputed sums. Each iteration uses box-to-centroid distances to prune centroids that cannot
be nearest to any subvector in the block (Kanungo et al., 2002). If one candidate remains, the whole
block is assigned to it using the stored sums; otherwise an integer kernel compares each subvector
with the candidates.

Only the codebooks and their sums are collected to the driver, and their size is independent of the
row count.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    ByteStrings,
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from threatsift.llm.hilbert import hilbert_keys
from threatsift.llm.vectors import (
    SCALE,
    split_batches,
    quantize,
    filter_valid_embeddings,
)
from threatsift.sources import folders
from threatsift.sources.scratch import materialize

_BLOCK_SCHEMA = (
    "part int, low binary, high binary, sums binary, ids binary, points binary"
)
_CODEBOOK_SCHEMA = "shape array<int>, components array<long>, count long, scale double"
_VALUES_PER_BATCH = 1 << 20
_KEY_BITS = 64


@dataclass(frozen=True)
class QuantizedVectors:
    """The ``codes`` of ``count`` vectors, with ``codebooks`` of shape (parts, entries, width).

    Each row of ``codes`` has a ``vec_id``, one centroid index per subvector in ``entries``, and the
    total squared ``error``. Codebooks and errors use integer units, with vector components
    multiplied by ``scale``.
    """

    codebooks: np.ndarray
    codes: DataFrame
    count: int
    scale: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QuantizedVectors:
        """Load the latest version saved in ``folder``."""
        path = folders.resolve_read_path(spark, folder)
        shape, components, count, scale = spark.read.parquet(
            f"{path}/codebooks"
        ).first()
        codebooks = np.array(components, np.int64).reshape(shape)
        return cls(codebooks, spark.read.parquet(f"{path}/codes"), count, scale)

    def save(self, folder: str) -> None:
        """Publish codes and codebooks atomically, so readers never see one without the other."""
        spark = self.codes.sparkSession
        codebooks = self.codebooks
        codebook_row = (
            list(codebooks.shape),
            codebooks.ravel().tolist(),
            self.count,
            float(self.scale),
        )

        def write(path: str) -> None:
            self.codes.write.parquet(f"{path}/codes")
            spark.createDataFrame([codebook_row], _CODEBOOK_SCHEMA).write.parquet(
                f"{path}/codebooks"
            )

        folders.publish_version(spark, folder, write)

    def digest(self) -> str:
        """Return the SHA-256 of all codebook components, serialized as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.codebooks.flat)).encode()
        ).hexdigest()

    def decoded(self) -> DataFrame:
        """Return each ``vec_id`` with the integer ``vector`` reconstructed from its code."""
        codebooks = self.codebooks
        num_parts, _, width = codebooks.shape

        @F.arrow_udf("array<long>")
        def decode(codes: pa.Array) -> pa.Array:
            vectors = codebooks[
                np.arange(num_parts), codes.flatten().to_numpy().reshape(-1, num_parts)
            ]
            return to_list_array(
                vectors.ravel(), np.arange(len(codes) + 1) * num_parts * width
            )

        return self.codes.select("vec_id", decode("entries").alias("vector"))


def code_to_hex(code: Column | str) -> Column:
    """Format a code as a string with two lowercase hexadecimal digits per subvector."""
    hex_bytes = F.transform(code, lambda entry: F.lpad(F.hex(entry), 2, "0"))
    return F.lower(F.array_join(hex_bytes, ""))


@dataclass(frozen=True)
class ProductQuantizer:
    """Encodes a vector as one byte for each of ``parts`` equal-length, contiguous subvectors.

    Each component x is quantized to ``floor(scale * x)``. Codebooks are initialized from the
    ``entries`` vectors with the smallest ids, or from all vectors if there are fewer. Each of the
    ``rounds`` iterations assigns every subvector to its nearest centroid (ties go to the lowest
    index), then updates each centroid to the floor of its cluster mean. Centroids of empty clusters
    are unchanged. ``block_size`` only affects performance.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector; identical vectors with different ids are all
    kept. Vectors are zero-padded to the maximum length, rounded up to a multiple of ``parts``.
    Other columns are ignored, and empty input produces empty codebooks. An exception is raised if a
    sum or squared error overflows 64 bits.
    """

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: float = SCALE
    block_size: int = 128

    def __post_init__(self) -> None:
        if (
            min(self.parts, self.block_size) < 1
            or self.rounds < 0
            or not 0 < self.entries <= 256
        ):
            raise ValueError(
                "parts and block_size must be positive, and entries from 1 to 256"
            )

    def compress(self, embeddings_df: DataFrame) -> QuantizedVectors:
        """Train codebooks on all ``(vec_id, embedding)`` rows and encode each vector."""
        valid_df = filter_valid_embeddings(embeddings_df)
        layout, count = self._measure(valid_df)
        seed_vectors = (
            valid_df.orderBy("vec_id").limit(self.entries).toArrow()["embedding"]
        )
        codebooks = layout.cut(seed_vectors).transpose(1, 0, 2)
        blocks_df = materialize(_blocks(valid_df, layout))
        for _ in range(self.rounds if count else 0):
            codebooks = _update_codebooks(blocks_df, layout, codebooks)
        return QuantizedVectors(
            codebooks, _assign_codes(blocks_df, layout, codebooks), count, self.scale
        )

    def encode(
        self, embeddings_df: DataFrame, codebooks: np.ndarray
    ) -> QuantizedVectors:
        """Encode new rows using ``codebooks`` trained by :meth:`compress` at the same scale.

        The codebooks are not updated, so old and new codes can share a table. Shorter vectors are
        zero-padded. Raises ``ValueError`` if a vector is too long or the codebooks are empty.
        """
        valid_df = filter_valid_embeddings(embeddings_df)
        (layout, count), (num_parts, num_centroids, width) = (
            self._measure(valid_df),
            codebooks.shape,
        )
        if num_parts != self.parts or width < layout.width or not num_centroids:
            raise ValueError(
                f"Codebooks of shape {codebooks.shape} cannot encode {self.parts} parts"
                f" of {layout.width} components"
            )
        layout = replace(layout, width=width)
        codes_df = _assign_codes(_blocks(valid_df, layout), layout, codebooks)
        return QuantizedVectors(codebooks, codes_df, count, self.scale)

    def _measure(self, vectors_df: DataFrame) -> tuple[_BlockLayout, int]:
        """Return a block layout that fits all vectors, along with the vector count."""
        count, max_length, *bounds = vectors_df.selectExpr(
            "count(*)",
            "greatest(max(size(embedding)), 1)",
            "least(double(min(array_min(embedding))), 0)",
            "greatest(double(max(array_max(embedding))), 0)",
        ).first()
        low, high = (math.floor(self.scale * bound) for bound in bounds)
        if count * max(-low, high) >= 2**63:
            raise OverflowError("The sums may not fit 64 bits; choose a smaller scale")
        width = math.ceil(max_length / self.parts)
        return (
            _BlockLayout(self.parts, width, self.scale, low, high, self.block_size),
            count,
        )


@dataclass(frozen=True)
class _BlockLayout:
    """Block storage format for subvectors of ``width`` integers in the range ``[low, high]``."""

    parts: int
    width: int
    scale: float
    low: int
    high: int
    block_size: int

    @property
    def _kind(self) -> np.dtype:
        """The smallest dtype that can store points as offsets from ``low``."""
        return np.min_scalar_type(self.high - self.low)

    def cut(self, embeddings: pa.Array) -> np.ndarray:
        quantized = quantize(embeddings, self.parts * self.width, self.scale)
        return quantized.reshape(len(quantized), self.parts, self.width)

    def points(self, data: bytes) -> np.ndarray:
        return (
            np.frombuffer(data, self._kind).reshape(-1, self.width).astype(np.int64)
            + self.low
        )

    def keyed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = min(max(_KEY_BITS // self.width, 2), 16)
        for batch in split_batches(
            batches, _VALUES_PER_BATCH // (self.parts * self.width) + 1
        ):
            points = self.cut(batch["embedding"]).reshape(-1, self.width)
            offsets = (points - self.low).astype(self._kind)
            grid_coords = np.minimum(
                offsets * (2**bits / (self.high - self.low + 1)), 2**bits - 1
            )
            yield pa.record_batch(
                {
                    "part": np.tile(np.arange(self.parts, dtype=np.int32), len(batch)),
                    "key": _to_binary_rows(hilbert_keys(grid_coords, bits)),
                    "vec_id": batch["vec_id"].to_numpy().repeat(self.parts),
                    "point": _to_binary_rows(offsets),
                }
            )

    def packed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = ByteStrings.of(batch["point"]).data
            part_ids = batch["part"].to_numpy()
            block_starts, block_sizes = runs(
                part_ids, concat_ranges(0, runs(part_ids)[1]) // self.block_size
            )
            points = self.points(data)
            offsets = lengths_to_offsets(block_sizes)
            yield pa.record_batch(
                {
                    "part": part_ids[block_starts],
                    "low": _to_binary_rows(np.minimum.reduceat(points, block_starts)),
                    "high": _to_binary_rows(np.maximum.reduceat(points, block_starts)),
                    "sums": _to_binary_rows(np.add.reduceat(points, block_starts)),
                    "ids": to_binary_array(batch["vec_id"].to_numpy(), offsets),
                    "points": to_binary_array(
                        data.view(self._kind), offsets * self.width
                    ),
                }
            )


def find_candidate_centroids(
    low: np.ndarray, high: np.ndarray, codebook: np.ndarray
) -> np.ndarray:
    """Return the sorted indices of centroids that could be nearest to a point in a bounding box.

    The centroid with the smallest maximum distance to the box provides an upper bound. A centroid
    is pruned if its minimum distance exceeds that bound, or if it ties and has a higher index.
    """
    min_deltas = np.maximum(np.maximum(low - codebook, codebook - high), 0)
    max_deltas = np.maximum(high - codebook, codebook - low)
    dtype = _narrowest_int_type(int(max_deltas.max()) ** 2 * len(low))
    min_sq_dists, max_sq_dists = (
        np.square(deltas.astype(dtype)).sum(axis=1)
        for deltas in (min_deltas, max_deltas)
    )
    best_index = max_sq_dists.argmin()
    is_candidate = min_sq_dists < max_sq_dists[best_index]
    is_candidate[: best_index + 1] = (
        min_sq_dists[: best_index + 1] <= max_sq_dists[best_index]
    )
    return np.flatnonzero(is_candidate)


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest centroid index (lowest on ties) and squared distance to it."""
    max_delta = int(np.abs(points).max()) + int(np.abs(centroids).max())
    dtype = _narrowest_int_type(max_delta**2 * points.shape[1])
    points = points.astype(dtype)
    centroids_t = np.ascontiguousarray(centroids.T, dtype)
    distances = np.einsum("pd,de->pe", points, -2 * centroids_t)
    distances += np.square(centroids_t).sum(axis=0, dtype=dtype)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(points)), nearest] + np.square(points).sum(
        axis=1
    )


def _blocks(vectors_df: DataFrame, layout: _BlockLayout) -> DataFrame:
    # Include vec_id so identical subvectors can span multiple partitions, avoiding skew.
    sort_keys = "part", "key", "vec_id"
    keyed_df = vectors_df.mapInArrow(
        layout.keyed, "part int, key binary, vec_id long, point binary"
    )
    sorted_df = keyed_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    return sorted_df.mapInArrow(layout.packed, _BLOCK_SCHEMA)


def _iter_block_candidates(
    batch: pa.RecordBatch, codebooks: np.ndarray
) -> Iterator[tuple[dict, np.ndarray]]:
    for chunk in split_batches([batch], 256):
        for block in chunk.to_pylist():
            low, high = (
                np.frombuffer(block[bound], np.int64) for bound in ("low", "high")
            )
            yield block, find_candidate_centroids(low, high, codebooks[block["part"]])


def _update_codebooks(
    blocks_df: DataFrame, layout: _BlockLayout, codebooks: np.ndarray
) -> np.ndarray:
    """Return the codebooks after one Lloyd iteration, pre-aggregating blocks in each partition."""
    shape = *codebooks.shape[:2], layout.width + 1

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for block, candidates in _iter_block_candidates(batch, codebooks):
                counts = totals[block["part"], :, 0]
                sums = totals[block["part"], :, 1:]
                if len(candidates) == 1:
                    counts[candidates] += len(block["ids"]) // 8
                    sums[candidates] += np.frombuffer(block["sums"], np.int64)
                    continue
                points = layout.points(block["points"])
                assignments = candidates[
                    find_nearest_centroids(
                        points, codebooks[block["part"], candidates]
                    )[0]
                ]
                np.add.at(counts, assignments, 1)
                np.add.at(sums, assignments, points)
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    totals_df = (
        blocks_df.mapInArrow(aggregate_partition, "cell long, total long")
        .groupBy("cell")
        .sum("total")
    )
    flat_indices, values = (column.to_numpy() for column in totals_df.toArrow().columns)
    totals = np.zeros(shape, np.int64)
    totals.ravel()[flat_indices] = values
    counts, sums = totals[..., :1], totals[..., 1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _assign_codes(
    blocks_df: DataFrame, layout: _BlockLayout, codebooks: np.ndarray
) -> DataFrame:
    def encode_block(block: dict, candidates: np.ndarray) -> np.ndarray:
        ids = np.frombuffer(block["ids"], np.int64)
        part = block["part"]
        nearest, errors = find_nearest_centroids(
            layout.points(block["points"]), codebooks[part, candidates]
        )
        return np.stack(
            [ids, np.full(len(ids), part), candidates[nearest], errors.astype(np.int64)]
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.hstack(
                [
                    encode_block(*args)
                    for args in _iter_block_candidates(batch, codebooks)
                ]
            )
            yield pa.record_batch(list(columns), ["vec_id", "part", "entry", "error"])

    entries_sql = ", ".join(
        f"max(IF(part = {part}, int(entry), 0))" for part in range(len(codebooks))
    )
    return (
        blocks_df.mapInArrow(
            encode_partition, "vec_id long, part long, entry long, error long"
        )
        .groupBy("vec_id")
        .agg(F.expr(f"array({entries_sql}) AS entries"), F.sum("error").alias("error"))
    )


def _narrowest_int_type(max_value: int) -> type:
    """Return the smaller of int32 and int64 that fits ``max_value``, or object for Python ints."""
    return np.int32 if max_value < 2**31 else np.int64 if max_value < 2**63 else object


def _to_binary_rows(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])
