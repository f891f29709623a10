"""Compare neighbour search with a brute-force reference, forcing tiling and short signatures."""

from collections import Counter
from itertools import filterfalse

import numpy as np
import pyarrow as pa
import pytest

from tests.brute_force import rules
from tests.support import assert_same_rows, rows_of
from threatsift.operators.neighbours import NeighbourSearch

MIN_COSINE = 0.955
TUNING_CONFIGS = [
    dict(size=100),
    dict(size=10**9, tile_size=16),
    dict(size=10**6, tile_size=16, max_signatures=6),
]
SMALL_TILE_CONFIG = dict(size=10**6, tile_size=8, max_signatures=6)


def generate_near_duplicates(seed):
    """Return perturbed copies of vectors with 1 to 60 terms; a third share one base vector."""
    base_rng = np.random.default_rng(0)
    noise_rng = np.random.default_rng(seed)
    rows = []
    copies_by_length = {12: 80} | dict.fromkeys((1, 2, 3, 5, 8, 13, 21, 30, 45, 60), 16)
    for length, copies in copies_by_length.items():
        base = np.bincount(
            base_rng.choice(80, length, replace=False),
            base_rng.exponential(size=length) + 0.2,
            80,
        )
        for _ in range(copies):
            keep_mask = noise_rng.random(80) > 0.04
            rows.append(
                base * keep_mask
                + (noise_rng.random(80) < 0.02) * 0.4
                + (base == base.max()) * noise_rng.random()
            )
    return np.array([row / np.linalg.norm(row) for row in rows])


def get_duplicate_count(index):
    return 1 + index % 3


def matrix_to_df(spark, matrix):
    rows = [
        dict(
            id=n,
            copies=get_duplicate_count(n),
            terms=np.flatnonzero(row).astype(np.int32),
            weights=row[row > 0],
        )
        for n, row in enumerate(matrix)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows)).coalesce(2)


def brute_force_similar_pairs(matrix):
    return [
        (int(a), int(b))
        for a, b in zip(*np.nonzero(np.triu(matrix @ matrix.T >= MIN_COSINE, 1)))
    ]


@pytest.mark.parametrize("tuning", [*TUNING_CONFIGS, SMALL_TILE_CONFIG])
def test_every_pair_is_found_exactly_once(spark, tuning):
    matrix = generate_near_duplicates(1)
    expected = [
        dict(
            a=a,
            b=b,
            cosine=matrix[a] @ matrix[b],
            copies_a=get_duplicate_count(a),
            copies_b=get_duplicate_count(b),
        )
        for a, b in brute_force_similar_pairs(matrix)
    ]
    assert len(expected) > 1_000
    assert_same_rows(
        rows_of(
            NeighbourSearch(
                matrix_to_df(spark, matrix), min_cosine=MIN_COSINE, **tuning
            ).pairs()
        ),
        expected,
    )


@pytest.mark.parametrize("lengths", [(1, 30), (30, 70), (70, 400)])
def test_likely_pairs_have_high_recall_across_document_lengths(spark, lengths):
    rng, rows = np.random.default_rng(4), []
    for length in rng.integers(*lengths, size=150):
        base = np.bincount(rng.choice(1_000, length), rng.random(length) + 0.5, 1_000)
        for _ in range(3):
            noise = np.bincount(rng.choice(1_000, length // 30), minlength=1_000)
            rows.append(
                base * (rng.random(1_000) > 0.02) + noise + (base == base.max())
            )
    matrix = np.array([row / np.linalg.norm(row) for row in rows])
    search = NeighbourSearch(matrix_to_df(spark, matrix), 10**6, MIN_COSINE)
    approx_pairs = [(row["a"], row["b"]) for row in rows_of(search.likely_pairs())]
    exact_pairs = set(brute_force_similar_pairs(matrix))
    assert len(exact_pairs) > 50 and set(approx_pairs) <= exact_pairs
    assert len(set(approx_pairs)) == len(approx_pairs) >= 0.95 * len(exact_pairs)


@pytest.mark.parametrize("max_signatures", [256, 6])
def test_oversized_buckets_preserve_connected_components(spark, max_signatures):
    matrix = generate_near_duplicates(1)
    search = NeighbourSearch(
        matrix_to_df(spark, matrix), 100, MIN_COSINE, 3, max_signatures
    )
    edges = [(row["a"], row["b"]) for row in rows_of(search.links())]
    nodes = range(len(matrix))
    assert rules.components(nodes, edges) == rules.components(
        nodes, brute_force_similar_pairs(matrix)
    )


@pytest.mark.parametrize("tuning", TUNING_CONFIGS[::2])
def test_density_links_preserve_neighbour_counts_and_connectivity_with_fewer_edges(
    spark, tuning
):
    matrix = generate_near_duplicates(1)
    min_points = 8
    pairs = brute_force_similar_pairs(matrix)
    rows = rows_of(
        NeighbourSearch(
            matrix_to_df(spark, matrix), min_cosine=MIN_COSINE, **tuning
        ).density_links(min_points)
    )
    edges = {
        tuple(sorted((row["a"], row["b"]))) for row in rows if row["b"] is not None
    }
    neighbour_counts = Counter(
        row["a"] for row in rows for _ in range(row["nearby"] or 0)
    )
    assert neighbour_counts == Counter(
        a
        for pair in pairs
        for a, b in (pair, pair[::-1])
        for _ in range(get_duplicate_count(b))
    )

    core_points = {
        n
        for n in range(len(matrix))
        if neighbour_counts[n] + get_duplicate_count(n) >= min_points
    }
    assert set(filterfalse(core_points.issuperset, edges)) == set(
        filterfalse(core_points.issuperset, pairs)
    )
    assert len(edges) < len(pairs) / 2
    components = rules.components(core_points, filter(core_points.issuperset, edges))
    assert components == rules.components(
        core_points, filter(core_points.issuperset, pairs)
    )


@pytest.mark.parametrize("tuning", [*TUNING_CONFIGS[::2], SMALL_TILE_CONFIG])
def test_query_vectors_match_each_neighbour_once(spark, tuning):
    indexed_vectors = generate_near_duplicates(1)
    query_vectors = generate_near_duplicates(2)
    labelled_df = matrix_to_df(spark, indexed_vectors).selectExpr(
        "*", "id + 10 AS label"
    )
    expected = [
        dict(
            id=n,
            label=int(neighbour_ids[0]) + 10,
            matches=int(get_duplicate_count(neighbour_ids).sum()),
            best_cosine=cosines.max(),
        )
        for n, cosines in enumerate(query_vectors @ indexed_vectors.T)
        if len(neighbour_ids := np.flatnonzero(cosines >= MIN_COSINE))
    ]
    search = NeighbourSearch(labelled_df, min_cosine=MIN_COSINE, **tuning)
    assert_same_rows(
        rows_of(search.matches(matrix_to_df(spark, query_vectors), "label")), expected
    )
