import numpy as np
import pytest
from pyspark.errors import PythonException

from tests.llm import corpus
from tests.llm.vector_tables import (
    EDGE_CASE_VECTORS,
    quantize_valid_vectors,
    embeddings,
    generate_vectors_with_duplicates,
)
from threatsift.llm.search import ColumnarVectors, ExactSearch, prune_and_score
from threatsift.sources.scratch import materialize_with_count


def brute_force_search(queries, vectors, k, shared_ids=True):
    queries, vectors = quantize_valid_vectors(queries), quantize_valid_vectors(vectors)
    for query_id, query in sorted(queries.items()):
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not shared_ids
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


def assert_matches_brute_force(spark, search, queries, vectors):
    actual_df = search.search(embeddings(spark, queries), embeddings(spark, vectors))
    expected = brute_force_search(queries, vectors, search.k, search.shared_ids)
    assert sorted(map(tuple, actual_df.collect())) == list(expected)
    return actual_df


@pytest.mark.parametrize(
    "search", [ExactSearch(), ExactSearch(k=3, blocks=20, values_per_tile=1_500)]
)
def test_all_pairs_search_matches_brute_force(spark, search):
    rows = generate_vectors_with_duplicates()
    actual_df = assert_matches_brute_force(spark, search, rows, rows)
    assert "Cartesian" not in corpus.get_executed_plan(
        actual_df
    ) and "NestedLoop" not in corpus.get_executed_plan(actual_df)


def test_search_handles_small_and_empty_inputs(spark):
    rows = list(enumerate(EDGE_CASE_VECTORS))
    for queries, vectors in [([(100, [1.0])], rows), (rows, []), ([], rows), ([], [])]:
        assert_matches_brute_force(spark, ExactSearch(), queries, vectors)


def test_query_matches_vector_with_same_id_when_ids_are_not_shared(spark):
    queries = [(1, [1.0, 0.0])]
    rows = [(1, [0.9, 0.1]), (2, [0.1, 0.9])]
    actual_df = assert_matches_brute_force(
        spark, ExactSearch(k=1, shared_ids=False), queries, rows
    )
    assert [row.vec_id for row in actual_df.collect()] == [1]


def test_scores_beyond_double_precision_are_ranked_exactly(spark):
    rows = [(vec_id, [2.0**20, vec_id * 7 % 300 / 1024]) for vec_id in range(3_000)]
    assert_matches_brute_force(spark, ExactSearch(), [(-1, [2.0**20, 1 / 1024])], rows)


def test_int64_score_overflow_raises(spark):
    vectors_df = embeddings(spark, [(1, [1e9]), (2, [1e9])])
    with pytest.raises(PythonException, match="does not fit 64 bits"):
        ExactSearch().search(vectors_df, vectors_df).collect()


def test_low_scoring_candidates_are_pruned_before_reading_remaining_dimensions():
    rng = np.random.default_rng(0)
    values = (rng.normal(size=(2_000, 16)) * np.repeat([1000, 10], 8)).astype(np.int64)
    queries, candidates = (
        ColumnarVectors(np.arange(n), values[:n], [0, 8, 16]) for n in (4, 2_000)
    )
    scores = values[:4] @ values.T
    thresholds = np.sort(scores)[:, -11]
    accessed_indices = []

    class AccessTrackingArray(np.ndarray):
        def __getitem__(self, index):
            accessed_indices.extend(index[1])
            return np.asarray(self)[index]

    candidates.blocks[1] = candidates.blocks[1].view(AccessTrackingArray)
    query_indices, candidate_indices, _ = prune_and_score(
        queries, candidates, thresholds
    )
    assert np.array_equal(
        [query_indices, candidate_indices], np.nonzero(scores > thresholds[:, None])
    )
    assert len(accessed_indices) < 60


def test_tile_size_stays_bounded_as_tables_grow():
    search = ExactSearch()
    for num_vectors in (10**4, 10**7, 10**10):
        num_groups, num_shards = search.grid(
            num_vectors // 100, num_vectors, 64, cores=100
        )
        assert num_groups * num_shards >= 100
        assert (
            64 * max(num_vectors / num_shards, num_vectors / 100 / num_groups)
            <= search.values_per_tile
        )


@pytest.mark.parametrize("k, queries", [(3, slice(None, None, 7)), (700, slice(2))])
def test_waves_match_brute_force_with_threshold_ties_or_fewer_than_k_results(
    spark, monkeypatch, k, queries
):
    def plan_three_waves(search, groups, shards, cores):
        return [range(1), range(1, 3), range(3, shards)]

    monkeypatch.setattr(ExactSearch, "waves", plan_three_waves)
    rows = generate_vectors_with_duplicates()
    query_rows = [*rows[queries], (-1_000, [0.0]), (-1_001, [-x for x in rows[0][1]])]
    assert_matches_brute_force(
        spark, ExactSearch(k, values_per_tile=1_500), query_rows, rows
    )


def test_later_waves_emit_only_candidates_above_earlier_thresholds(spark, monkeypatch):
    results_per_shard = []
    original_search_wave = ExactSearch._search_wave

    def spy_search_wave(search, queries, vectors, groups, shards, width):
        wave_df = original_search_wave(search, queries, vectors, groups, shards, width)
        materialized_df, count = materialize_with_count(wave_df)
        results_per_shard.append(count / len(shards))
        return materialized_df

    monkeypatch.setattr(ExactSearch, "_search_wave", spy_search_wave)
    num_shards = 4 * spark.sparkContext.defaultParallelism
    rows = list(
        enumerate(np.random.default_rng(0).normal(size=(50 * num_shards, 8)).tolist())
    )
    assert_matches_brute_force(
        spark, ExactSearch(k=2, values_per_tile=400, growth=2), rows[:40], rows
    )
    first_wave, second_wave = results_per_shard
    assert first_wave == 40 * 2 and second_wave < 3 * first_wave / num_shards


def test_every_shard_is_scheduled_once_in_few_waves():
    assert ExactSearch().waves(groups=1, shards=100, cores=8) == [range(100)]
    waves = ExactSearch().waves(groups=3_000, shards=300_000, cores=4_000)
    assert [shard for wave in waves for shard in wave] == list(range(300_000))
    assert len(waves) == 5
