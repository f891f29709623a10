import hashlib
from itertools import product

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.vector_tables import (
    EDGE_CASE_VECTORS,
    quantize_valid_vectors,
    embeddings,
    generate_vectors_with_duplicates,
)
from threatsift.llm.codes import (
    QuantizedVectors,
    ProductQuantizer,
    find_nearest_centroids,
    find_candidate_centroids,
)
from threatsift.llm.hilbert import hilbert_keys


def quantize_reference(rows, quantizer):
    """Return reference codebooks and, per vector ID, each subvector's (error, centroid index)."""
    vectors = dict(sorted(quantize_valid_vectors(rows).items()))
    sub_dim = -(-max(map(len, vectors.values()), default=1) // quantizer.parts)
    codebooks = []
    codes = {vec_id: [] for vec_id in vectors}

    def assign_centroid(point, codebook):
        distances = (
            sum((x - y) ** 2 for x, y in zip(point, centroid)) for centroid in codebook
        )
        return min(zip(distances, range(len(codebook))))

    for start in range(0, quantizer.parts * sub_dim, sub_dim):
        points = [
            (vector[start:] + [0] * sub_dim)[:sub_dim] for vector in vectors.values()
        ]
        codebook = points[: quantizer.entries]
        for _ in range(quantizer.rounds):
            clusters = [[] for _ in codebook]
            for point in points:
                clusters[assign_centroid(point, codebook)[1]].append(point)
            means = (
                [sum(values) // len(cluster) for values in zip(*cluster)]
                for cluster in clusters
            )
            codebook = [mean or centroid for mean, centroid in zip(means, codebook)]
        codebooks.append(codebook)
        for code, point in zip(codes.values(), points):
            code.append(assign_centroid(point, codebook))
    return codebooks, codes


@pytest.mark.parametrize(
    "quantizer, rows",
    [
        (ProductQuantizer(), generate_vectors_with_duplicates(200)),
        (
            ProductQuantizer(parts=5, entries=16, rounds=2, block_size=4),
            generate_vectors_with_duplicates(),
        ),
        (
            ProductQuantizer(rounds=1),
            list(enumerate([*EDGE_CASE_VECTORS, [1e9, -1e9], [1e9, 5.0]])),
        ),
        (ProductQuantizer(), []),
    ],
)
def test_codes_and_codebooks_match_reference_kmeans(spark, many_tasks, quantizer, rows):
    codebooks, codes = quantize_reference(rows, quantizer)
    compressed = quantizer.compress(embeddings(spark, rows))
    assert compressed.codebooks.tolist() == codebooks
    serialized = ",".join(
        str(value)
        for codebook in codebooks
        for centroid in codebook
        for value in centroid
    )
    assert compressed.digest() == hashlib.sha256(serialized.encode()).hexdigest()

    actual = corpus.collect_by_id(compressed.codes, "vec_id")
    decoded = corpus.collect_by_id(compressed.decoded(), "vec_id")
    assert actual.keys() == codes.keys()
    for vec_id, code in codes.items():
        errors, centroid_ids = zip(*code)
        assert (actual[vec_id]["entries"], actual[vec_id]["error"]) == (
            list(centroid_ids),
            sum(errors),
        )
        assert decoded[vec_id]["vector"] == [
            x for codebook, i in zip(codebooks, centroid_ids) for x in codebook[i]
        ]


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    assert len(set(keys)) == len(cells)
    sorted_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (np.abs(np.diff(sorted_cells, axis=0)).sum(axis=1) == 1).all()


def test_hilbert_sorted_blocks_prune_candidates_without_losing_nearest_centroids():
    rng = np.random.default_rng(0)
    points = rng.integers(32, size=(8_192, 2))
    codebook = rng.integers(32, size=(64, 2)).repeat(2, axis=0)
    points = points[np.lexsort(hilbert_keys(points, 5).T[::-1])]
    candidate_counts = []
    for block in np.split(points, 512):
        candidates = find_candidate_centroids(
            block.min(axis=0), block.max(axis=0), codebook
        )
        distances = np.square(block[:, None] - codebook).sum(axis=2)
        nearest, errors = find_nearest_centroids(block, codebook[candidates])
        assert np.array_equal(
            [candidates[nearest], errors], [distances.argmin(1), distances.min(1)]
        )
        candidate_counts.append(len(candidates))
    assert np.mean(candidate_counts) < 6
    # Identical points get one candidate and need no distance kernel, even with duplicate centroids.
    assert find_candidate_centroids(codebook[6], codebook[6], codebook).tolist() == [6]


def test_encode_assigns_nearest_centroids_without_changing_codebooks(spark):
    quantizer = ProductQuantizer(entries=16, rounds=1)
    codebooks, _ = quantize_reference(generate_vectors_with_duplicates(60), quantizer)
    rows = [
        *generate_vectors_with_duplicates(60, width=7, seed=1),
        (9_000, [300.0, -300.0]),
    ]
    encoded = quantizer.encode(embeddings(spark, rows), np.array(codebooks))
    assert encoded.codebooks.tolist() == codebooks

    actual = corpus.collect_by_id(encoded.codes, "vec_id")
    assert actual.keys() == quantize_valid_vectors(rows).keys()
    for vec_id, vector in quantize_valid_vectors(rows).items():
        distances = np.square(
            np.reshape((vector + [0] * 12)[:12], (4, 1, 3)) - codebooks
        ).sum(axis=2)
        assert actual[vec_id]["entries"] == distances.argmin(axis=1).tolist()
        assert actual[vec_id]["error"] == distances.min(axis=1).sum()
    assert (
        quantizer.encode(embeddings(spark, []), np.array(codebooks)).codes.count() == 0
    )


def test_save_and_load_round_trip_codes_and_codebooks(spark, tmp_path):
    for rows, scale in [(generate_vectors_with_duplicates(20), 100), ([], 7)]:
        saved = ProductQuantizer(entries=8, rounds=1, scale=scale).compress(
            embeddings(spark, rows)
        )
        saved.save(str(tmp_path))
        loaded = QuantizedVectors.load(spark, str(tmp_path))
        assert np.array_equal(loaded.codebooks, saved.codebooks)
        assert (loaded.count, loaded.scale) == (
            len(quantize_valid_vectors(rows)),
            scale,
        )
        assert corpus.collect_by_id(loaded.codes, "vec_id") == corpus.collect_by_id(
            saved.codes, "vec_id"
        )


@pytest.mark.parametrize("shape", [(4, 2, 1), (2, 2, 4), (4, 0, 2)])
def test_encode_rejects_incompatible_codebook_shapes(spark, shape):
    with pytest.raises(ValueError, match="cannot encode"):
        ProductQuantizer().encode(
            embeddings(spark, [(1, [0.5] * 8)]), np.zeros(shape, np.int64)
        )
