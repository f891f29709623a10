import re

import numpy as np
import pytest

from tests.llm import corpus
from threatsift.llm.embeddings import CosineJoin


def classes(spark, rows, join=CosineJoin(), kind="float"):
    vectors_df = spark.createDataFrame(
        rows, f"vec_id long, embedding array<{kind}>"
    ).coalesce(2)
    actual = corpus.collect_by_id(
        join.classes(corpus.with_conflicting_columns(vectors_df)), "vec_id"
    )
    assert all(row["kept"] == (row["component_id"] == i) for i, row in actual.items())
    return {i: (row["component_id"], row["n_links"]) for i, row in actual.items()}


@pytest.mark.parametrize("width, tile", [(64, 1 << 19), (24, 64 * 150), (3, 64 * 40)])
def test_components_and_edge_counts_match_brute_force(spark, many_tasks, width, tile):
    rng = np.random.default_rng(width)
    centres = rng.normal(size=(300, width))[
        rng.integers(0, 300, 1300) * (rng.random(1300) > 0.3)
    ]
    vectors = (centres + rng.normal(size=centres.shape) * 0.22).astype(np.float32)
    vectors[-200:] = vectors[0]
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    pairs = np.argwhere(np.triu(unit_vectors @ unit_vectors.T >= 0.95, 1)).tolist()
    actual = classes(
        spark, list(enumerate(vectors.tolist())), CosineJoin(values_per_tile=tile)
    )
    assert actual == corpus.find_connected_components(range(len(vectors)), pairs)


@pytest.mark.parametrize("width", [3, 8])
def test_large_tiles_find_all_pairs_across_sub_blocks(spark, width):
    vectors = (
        np.random.default_rng(width).normal(size=(12_000, width)).astype(np.float32)
    )
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    threshold = 0.9998 if width == 3 else 0.95
    pairs = [
        (a, b)
        for a, unit_vector in enumerate(unit_vectors)
        for b in np.flatnonzero(unit_vectors[:a] @ unit_vector >= threshold).tolist()
    ]
    actual = classes(spark, list(enumerate(vectors.tolist())), CosineJoin(threshold))
    assert len(pairs) > 1000 and actual == corpus.find_connected_components(
        range(len(vectors)), pairs
    )


def test_tile_size_scales_with_table_up_to_task_limit():
    join = CosineJoin()
    assert [n // join.vectors_per_tile(n, 64, cores=16) for n in (8_000, 400_000)] == [
        8,
        8,
    ]
    assert (
        0.99
        < join.vectors_per_tile(10**9, 768, cores=16) * 768 / join.values_per_tile
        <= 1
    )


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (21, [-1.0, 5.0]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0]),
        (24, [3.0]),
        (None, [1.0, 1.0]),
    ]
    expected_valid = {20: (20, 1), 21: (20, 1), 22: (22, 0), 23: (23, 1), 24: (23, 1)}
    assert (
        classes(spark, rows, kind="double")
        == {i: (i, 0) for i in range(len(invalid_vectors))} | expected_valid
    )


def test_vectors_are_shuffled_only_by_tile(spark, many_tasks, written_plans):
    assert classes(spark, [(1, [1.0, 0.0]), (2, [1.0, -0.0]), (3, [1.0, 0.1])])[3] == (
        1,
        2,
    )
    exchange_pattern = (
        r"\) Exchange\nInput \[\d+\]: .*embedding#.*\nArguments: \w+\((\w+)"
    )
    assert set(re.findall(exchange_pattern, "".join(written_plans))) == {"tile", "low"}


def test_empty_input_returns_no_components(spark):
    assert classes(spark, []) == {}


def test_vectors_of_different_lengths_share_one_search_but_never_match(
    spark, monkeypatch
):
    searched_widths = []
    original_tallies = CosineJoin._tallies

    def spy_tallies(join, vectors, width, count):
        searched_widths.append(width)
        return original_tallies(join, vectors, width, count)

    monkeypatch.setattr(CosineJoin, "_tallies", spy_tallies)
    rows = [(n, [1.0, n % 2 / 10] + [0.0] * (n // 2 - 2)) for n in range(32, 64)]
    assert classes(spark, rows) == {n: (n - n % 2, 1) for n in range(32, 64)}
    assert searched_widths == [31]
