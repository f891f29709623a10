"""Quantization of embeddings to integer vectors for exact arithmetic in search and compression."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from threatsift.llm.tables import deduplicate_by_id

SCALE = 1024

# Spark sorts null before, and NaN after, every number.
_IS_VALID_EMBEDDING = """size(embedding) = 0 OR (
    get(sort_array(embedding), 0) > double('-inf') AND array_max(embedding) < double('inf'))"""


def filter_valid_embeddings(embeddings: DataFrame, *columns: str) -> DataFrame:
    """Select ``vec_id``, ``embedding`` and any extra ``columns`` from rows with a valid vector.

    Rows are first deduplicated by id, keeping the greatest vector. Rows with a null id, a null
    vector, or a null or non-finite component are dropped.
    """
    projected = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", *columns)
    return deduplicate_by_id(projected, "vec_id", "embedding").filter(
        _IS_VALID_EMBEDDING
    )


def quantize(
    embeddings: pa.Array | pa.ChunkedArray, dim: int, scale: float
) -> np.ndarray:
    """Return a matrix with one row of ``floor(scale * x)`` per vector, zero-padded to ``dim``."""
    values = np.floor(np.asarray(pc.list_flatten(embeddings), np.float64) * scale)
    if np.abs(values).max(initial=0) >= 2.0**63:
        raise OverflowError(
            "A scaled component does not fit 64 bits; choose a smaller scale"
        )
    matrix = np.zeros((len(embeddings), dim), np.int64)
    matrix[np.arange(dim) < np.asarray(pc.list_value_length(embeddings))[:, None]] = (
        values
    )
    return matrix


def split_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of at most ``max_rows`` rows."""
    for batch in batches:
        for offset in range(0, len(batch), max_rows):
            yield batch.slice(offset, max_rows)
