import random

import numpy as np
import pytest

from tests.llm import corpus
from threatsift.llm.jaccard import JaccardJoin, sparse_product


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(entries_per_group=9_000, rows_per_block=32),
        JaccardJoin(words=2, percent=40, entries_per_group=20_000, rows_per_block=100),
    ],
)
def test_components_and_edge_counts_match_brute_force(spark, many_tasks, join):
    texts = corpus.generate_texts_with_duplicates()
    shingles = {
        doc_id: corpus.get_shingles(text, join.words) for doc_id, text in texts.items()
    }
    actual = corpus.collect_by_id(join.classes(corpus.documents(spark, texts)))
    assert {i: row["n_shingles"] for i, row in actual.items()} == {
        i: len(shingles[i]) for i in shingles
    }
    assert {i: (row["component_id"], row["n_links"]) for i, row in actual.items()} == (
        corpus.find_connected_components(
            texts, corpus.similar_pairs(shingles, join.percent)
        )
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = {
        1: "a b c d e f g h",
        2: "A b c d e f g",
        3: "q r s t u v w",
        4: "q r s t u v",
    }
    actual = corpus.collect_by_id(JaccardJoin().classes(corpus.documents(spark, texts)))
    assert [actual[doc_id]["component_id"] for doc_id in texts] == [1, 1, 3, 4]


def test_deduplicate_keeps_all_columns_and_one_row_per_id(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (None, "c"),
        (2, "B"),
        (3, "a"),
        (4, None),
        (5, None),
    ]
    docs_df = corpus.documents(spark, rows)
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts = {
        doc_id: row["text"]
        for doc_id, row in corpus.collect_by_id(deduplicated_df).items()
    }
    assert texts == {1: "b", 3: "a", 4: None, 5: None}


def test_deduplicate_dense_clusters_keeps_min_id_per_component(spark, many_tasks):
    rng = random.Random(1)
    # Two dense clusters whose outliers match few other documents, or none.
    base_text = corpus.generate_text(rng, 100)
    originals = [base_text, corpus.edited(rng, base_text, 2)]
    texts = [corpus.edited(rng, text, rng.randrange(1, 5)) for text in originals * 200]
    texts += [corpus.edited(rng, text, 2) for text in texts[::4]]
    texts = dict(enumerate(texts + corpus.EDGE_CASE_TEXTS))
    shingles = {doc_id: corpus.get_shingles(text) for doc_id, text in texts.items()}
    expected_ids = {
        min_id
        for min_id, _ in corpus.find_connected_components(
            texts, corpus.similar_pairs(shingles)
        ).values()
    }
    deduplicated_df = JaccardJoin(rows_per_block=12).deduplicate(
        corpus.documents(spark, texts)
    )
    assert (
        20 < len(expected_ids) < 400
        and corpus.collect_by_id(deduplicated_df).keys() == expected_ids
    )


def test_deduplicate_variants_of_one_text_uses_few_tiles_per_block(spark, monkeypatch):
    tile_counts = []
    original_tallies = JaccardJoin._tallies

    def spy_tallies(join, rows, block_pairs_df):
        tile_counts.append(block_pairs_df.count())
        return original_tallies(join, rows, block_pairs_df)

    monkeypatch.setattr(JaccardJoin, "_tallies", spy_tallies)
    text = corpus.generate_text(random.Random(0), 100)
    num_blocks = 100
    variants_df = corpus.documents(
        spark, {i: f"{text} {i}" for i in range(20 * num_blocks)}
    )
    assert corpus.collect_by_id(
        JaccardJoin(rows_per_block=20).deduplicate(variants_df)
    ).keys() == {0}
    assert sum(tile_counts) < 3 * num_blocks


def test_common_footer_does_not_skew_groups_with_small_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    texts = {
        i: f"page{i // 2} footer of each and every page {i % 2 * 'too'}"
        for i in range(3_000)
    }
    group_sizes = corpus.capture_group_sizes(monkeypatch)
    join = JaccardJoin(entries_per_group=800)
    actual = corpus.collect_by_id(join.components(corpus.documents(spark, texts)))
    assert all(actual[i]["component_id"] == i - i % 2 for i in texts)
    assert 0 < max(group_sizes) <= 2 * 800


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().classes(corpus.documents(spark, {})).count() == 0


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(0)
    density = rng.choice([0.01, 0.5], 1500)
    left = rng.random((200, 1500)) < density
    right = rng.random((150, 1500)) < density
    weights = rng.integers(1, 9, 1500).astype(float)
    product = sparse_product(np.nonzero(left), np.nonzero(right), weights, (200, 150))
    assert np.array_equal(product, left * weights @ right.T)
