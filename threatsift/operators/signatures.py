"""Bucket keys for generating candidate pairs of similar sparse unit vectors.

The input is a table of ``id``, ascending ``terms`` and their ``weights``; no vector may be empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Stop extending a vector's prefixes before its signature count would exceed this limit.
MAX_SIGNATURES = 256

_SCHEMA = "id long, bucket long, is_deepest boolean, term_bound int, shared_terms int, skipped int"
# Measured: each additional term in a key reduces random collisions by roughly this factor.
_SELECTIVITY = 30
# Target recall for a pair whose sketches agree on only _SKETCH_AGREEMENT of their samples.
_SKETCH_RECALL = 0.97
_SKETCH_AGREEMENT = 0.7
_END_OF_TERMS = np.iinfo(np.int32).max
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def choose_key_length(vector_count: int) -> int:
    """Return the number of terms per key that keeps random collisions linear in the input size."""
    return max(2, math.ceil(math.log(max(vector_count, 1), _SELECTIVITY)))


def compute_prefix_signatures(
    vectors: DataFrame,
    min_cosine: float,
    key_length: int,
    max_signatures: int = MAX_SIGNATURES,
) -> DataFrame:
    """Generate keys that guarantee a shared bucket for pairs with similarity >= ``min_cosine``.

    This is prefix filtering (Bayardo, Ma and Srikant, WWW 2007) with multi-term keys. The terms
    that two such vectors share account for at least ``min_cosine`` squared of each vector's squared
    weight. So every possible prefix of a vector's first ``key_length`` shared terms can be
    enumerated: the sequences that skip no more than the remaining weight.

    Long vectors would produce too many prefixes and stop at a shorter length. Every vector also
    emits its shorter prefixes, so a pair collides at the length where one side ``is_deepest``.
    Among a pair's buckets of that length, exactly one holds its actual first shared terms: the one
    where they have exactly ``shared_terms`` terms in common up to ``term_bound``. It cannot be one
    where both have the same first ``skipped`` term; that column is -1 if no term was skipped.
    """
    slack = 1 - min_cosine**2 + 1e-9

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _prefixes(batch, slack, key_length, max_signatures)

    return vectors.select("id", "terms", "weights").mapInArrow(
        generate_signatures, _SCHEMA
    )


def compute_sketch_signatures(vectors: DataFrame, key_length: int) -> DataFrame:
    """Generate a fixed number of LSH keys per vector of any size; most similar pairs share one.

    Each key hashes ``key_length`` terms, sampled in proportion to squared weight with seeds shared
    by all vectors (Moulton and Jiang, ICDM 2018). A pair may collide in several buckets.
    """
    num_bands = math.ceil(
        math.log(1 - _SKETCH_RECALL) / math.log(1 - _SKETCH_AGREEMENT**key_length)
    )

    def generate_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sketch_batch(batch, key_length, num_bands)

    return vectors.select("id", "terms", "weights").mapInArrow(
        generate_signatures, _SCHEMA
    )


def _prefixes(
    batch: pa.RecordBatch, slack: float, key_length: int, max_signatures: int
) -> Iterator[pa.RecordBatch]:
    ids, sizes, terms, sq_weights = _unpack_vectors(batch)
    # Append a zero-weight sentinel term so a prefix can encode "no more shared terms".
    terms = np.insert(terms, np.cumsum(sizes), _END_OF_TERMS)
    sq_weights = np.insert(sq_weights, np.cumsum(sizes), 0.0)
    sentinel_idx = np.cumsum(sizes + 1) - 1
    cum_weights = np.concatenate([[0.0], np.cumsum(sq_weights)[:-1]])

    # One element per current prefix: its vector, and the start and weight limit for its next term.
    vector_idx = np.arange(len(ids))
    start = sentinel_idx - sizes
    weight_limit = cum_weights[start] + slack
    keys = np.zeros(len(ids), np.uint64)
    shared_terms = np.zeros(len(ids), np.int32)
    term_idx = start
    skipped = np.full(len(ids), -1, np.int32)
    for depth in range(key_length + 1):
        fanout = (
            np.minimum(
                np.searchsorted(cum_weights, weight_limit, "right"),
                sentinel_idx[vector_idx] + 1,
            )
            - start
        )
        if depth:
            exceeds_limit = np.bincount(vector_idx, fanout, len(ids)) > max_signatures
            is_deepest = exceeds_limit[vector_idx] | (depth == key_length)
            yield _to_signature_batch(
                ids[vector_idx],
                keys,
                is_deepest,
                terms[term_idx],
                shared_terms,
                skipped,
            )
            fanout[is_deepest] = 0
        fanout = np.maximum(fanout, 0)
        parent = np.repeat(np.arange(len(vector_idx)), fanout)
        term_idx = (
            start[parent]
            + np.arange(len(parent))
            - (np.cumsum(fanout) - fanout)[parent]
        )
        vector_idx = vector_idx[parent]
        start = start[parent]
        skipped = skipped[parent]
        skipped = np.where((skipped < 0) & (term_idx > start), terms[start], skipped)
        start = np.minimum(term_idx + 1, sentinel_idx[vector_idx])
        weight_limit = weight_limit[parent] + sq_weights[term_idx]
        keys = _hash_combine(keys[parent], terms[term_idx])
        shared_terms = shared_terms[parent] + (term_idx != sentinel_idx[vector_idx])


def _sketch_batch(
    batch: pa.RecordBatch, key_length: int, num_bands: int
) -> Iterator[pa.RecordBatch]:
    ids, sizes, terms, sq_weights = _unpack_vectors(batch)
    offsets = np.cumsum(sizes) - sizes
    zeros = np.zeros(len(ids), np.int32)
    for band in range(num_bands):
        keys = np.full(len(ids), band, np.uint64) * _HASH_MULTIPLIER
        for sample_idx in range(key_length):
            term_hashes = np.random.default_rng([band, sample_idx]).exponential(
                size=terms.max() + 1
            )
            weighted_hashes = term_hashes[terms] / sq_weights
            is_min = weighted_hashes == np.repeat(
                np.minimum.reduceat(weighted_hashes, offsets), sizes
            )
            keys = _hash_combine(keys, np.maximum.reduceat(terms * is_min, offsets))
        yield _to_signature_batch(
            ids, keys, np.ones(len(ids), bool), zeros - 1, zeros, zeros - 1
        )


def _unpack_vectors(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return the ids, per-vector term counts, and flattened terms and squared weights."""
    terms = batch["terms"]
    weights = batch["weights"].flatten().to_numpy()
    sizes = terms.value_lengths().to_numpy().astype(np.int64)
    return batch["id"].to_numpy(), sizes, terms.flatten().to_numpy(), weights * weights


def _hash_combine(keys: np.ndarray, terms: np.ndarray) -> np.ndarray:
    mixed = (keys + terms.astype(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
    return mixed ^ (mixed >> np.uint64(32))


def _to_signature_batch(
    ids: np.ndarray, keys: np.ndarray, *metadata_cols: np.ndarray
) -> pa.RecordBatch:
    names = [field.split()[0] for field in _SCHEMA.split(",")]
    return pa.record_batch([ids, keys.view(np.int64), *metadata_cols], names)
