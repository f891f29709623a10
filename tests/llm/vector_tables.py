"""Helpers for building and quantizing small synthetic embedding tables."""

import math

import numpy as np
import pyarrow as pa

from tests.llm.corpus import with_conflicting_columns

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0] * 12,
    [0.5, -0.25],
    [0.1, None, 0.3],
    [0.1, math.nan],
    [math.inf, 0.2],
    [0.2, -math.inf],
    [-1e-9] * 12,
]


def generate_vectors_with_duplicates(count=400, width=12, seed=0):
    """Return clustered (id, vector) rows, a third duplicates, plus edge cases and repeated and null ids."""
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(5, width))
    vectors = (
        centroids[rng.integers(5, size=count)] + rng.normal(size=(count, width)) / 4
    ).tolist()
    vectors += [vectors[0]] * (count // 2) + EDGE_CASE_VECTORS * 2
    rows = list(zip((3 * rng.permutation(len(vectors)) - 60).tolist(), vectors))
    return [*rows, rows[1], (rows[2][0], [-9.0]), (None, vectors[3])]


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    internal_columns = "score", "shard", "query_id", "part", "point", "entries", "error"
    return with_conflicting_columns(df).selectExpr(
        "*", *(f"0 AS {name}" for name in internal_columns)
    )


def quantize_valid_vectors(rows, scale=1024):
    """Return the valid vectors by id, scaled and floored to integers."""
    vectors_by_id = {}
    for vec_id, vector in rows:
        if vec_id not in vectors_by_id or vector > vectors_by_id[vec_id]:
            vectors_by_id[vec_id] = vector
    return {
        vec_id: [math.floor(scale * x) for x in vector]
        for vec_id, vector in vectors_by_id.items()
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    }
