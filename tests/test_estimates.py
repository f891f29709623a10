"""Accuracy and reproducibility tests for approximate queries and ML models."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import analysis, campaigns, channels, hunting, scoring
from tests.brute_force.rules import group
from tests.brute_force.world import ReferenceContext
from tests.odd_rows import record
from tests.support import assert_same_rows, rows_of, run_queries, create_input_df
from threatsift.jobs.classifier import run_classifier
from threatsift.operators import learning
from threatsift.operators.clustering import Corpus

RANDOMISED_QUERIES = [
    "similar_message_pairs_approx",
    "message_topics",
    "channel_communities",
]
OTHER_ESTIMATE_QUERIES = [
    "high_threat_classifier",
    "learn_term_valences",
    "score_quantiles_approx",
    "distinct_iocs_approx",
]


@pytest.fixture(scope="module")
def sample(data_root):
    return ReferenceContext(data_root / "sf0.01")


@pytest.fixture(scope="module")
def estimates(spark, sample):
    return run_queries(
        spark, sample.folder, RANDOMISED_QUERIES + OTHER_ESTIMATE_QUERIES
    )


def test_approximate_pairs_have_high_recall_and_no_false_positives(
    estimates, sample, results, world
):
    for get_rows, context in ((estimates, sample), (results, world)):
        exact = {
            (row["row_a"], row["row_b"]): row["cosine"]
            for row in campaigns.similar_message_pairs(context)
        }
        approx = {
            (row["row_a"], row["row_b"]): row["cosine"]
            for row in get_rows("similar_message_pairs_approx")
        }
        assert len(approx) == len(get_rows("similar_message_pairs_approx"))
        assert approx == pytest.approx({pair: exact[pair] for pair in approx})
        assert len(exact) - len(approx) <= math.ceil(len(exact) / 10)


def test_quantile_rank_error_is_within_one_percent(estimates, sample):
    scores = analysis.get_stored_scores_by_channel(sample)
    for row in estimates("score_quantiles_approx"):
        values = scores[row["channel_name"]]
        for percentile in (10, 50, 90):
            value = row[f"p{percentile}"]
            tolerance = len(values) / 100 + 1
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(values)
                <= max_rank + tolerance
            )


def test_distinct_counts_are_within_five_percent(estimates, sample):
    values = hunting.group_values_by_month_and_kind(sample)
    for row in estimates("distinct_iocs_approx"):
        values_to_date = [
            monthly_values
            for (month, kind), monthly_values in values.items()
            if kind == row["kind"] and month <= row["month"]
        ]
        assert row["distinct_values"] == pytest.approx(
            len(set(values[row["month"], row["kind"]])), 0.05, 2
        )
        assert row["distinct_to_date"] == pytest.approx(
            len(set().union(*values_to_date)), 0.05, 2
        )


def compute_holdout_auc(rows):
    holdout = group(
        [row for row in rows if not row["is_training"]], lambda row: row["label"]
    )
    positives, negatives = (
        np.array([row["probability"] for row in holdout[label]]) for label in (1, 0)
    )
    return (positives[:, None] > negatives).mean()


def test_classifier_meets_minimum_holdout_auc(estimates):
    assert compute_holdout_auc(estimates("high_threat_classifier")) >= 0.8


def test_classifier_meets_higher_auc_with_large_training_set(
    spark, data_root, tmp_path
):
    messages_df = spark.read.parquet(f"{data_root}/sf0.1/stored_messages.parquet")
    rows = rows_of(run_classifier(messages_df, str(tmp_path)))
    assert sum(row["is_training"] for row in rows) >= 10_000
    assert compute_holdout_auc(rows) >= 0.85


def test_classifier_ignores_holdout_scores_and_reuses_saved_model(
    spark, world, results, tmp_path
):
    def get_probabilities(rows):
        return {row["row_id"]: row["probability"] for row in rows}

    def classify(rows):
        return get_probabilities(
            rows_of(
                run_classifier(
                    create_input_df(spark, "stored_messages", rows), str(tmp_path)
                )
            )
        )

    expected = pytest.approx(
        get_probabilities(results("high_threat_classifier")), abs=2e-5
    )
    assert (
        classify(
            row | {"compound": -0.9} if row["date_text"] >= "2024-10" else row
            for row in world.dated
        )
        == expected
    )
    assert classify(row | {"compound": None} for row in world.dated) == expected


def test_learned_valences_minimise_ridge_loss(estimates, sample):
    training_rows = scoring.training_rows(sample)
    features = np.array([sample.space.vectors[row["row_id"]] for row in training_rows])
    scores = np.array([row["compound"] for row in training_rows])
    centred = features - features.mean(axis=0)
    coefficients = np.linalg.solve(
        centred.T @ centred + np.eye(centred.shape[1]), centred.T @ scores
    )

    rows = estimates("learn_term_valences")
    assert {row["term"]: row["coefficient"] for row in rows} == pytest.approx(
        dict(zip(sample.space.terms, coefficients)), abs=1e-6
    )
    assert rows[0]["intercept"] == pytest.approx(
        scores.mean() - features.mean(axis=0) @ coefficients, abs=1e-6
    )


def test_topics_are_compact_and_report_correct_centroid_distances(estimates, sample):
    rows = estimates("message_topics")
    points = np.array([sample.space.vectors[row["row_id"]] for row in rows])
    labels = np.array([row["topic"] for row in rows])
    assert set(labels) == set(range(8))
    distances = np.array(
        [
            np.linalg.norm(points - points[labels == n].mean(axis=0), axis=1)
            for n in range(8)
        ]
    )
    assigned_distances = distances[labels, np.arange(len(rows))]
    assert [row["distance"] for row in rows] == pytest.approx(
        assigned_distances, abs=1e-6
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.96 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("words", [3, 8])
def test_up_to_k_distinct_vectors_get_separate_topics(spark, words):
    texts = [f"word{n} " * repeats for n in range(words) for repeats in (1, 2, 3)] + [
        "word0"
    ] * 500
    documents_df = create_input_df(
        spark, "stored_messages", (record(n, text) for n, text in enumerate(texts))
    )
    rows = rows_of(
        learning.cluster_topics(
            Corpus(documents_df, create_input_df(spark, "stop_words", []))
        )
    )
    assignments = {(texts[row["row_id"]].split()[0], row["topic"]) for row in rows}
    assert len(assignments) == len({topic for _, topic in assignments}) == words


def test_communities_have_high_modularity(estimates, sample):
    rows = estimates("channel_communities")
    for name, members in group(rows, lambda row: row["community"]).items():
        assert name == min(row["handle"] for row in members)
        assert {row["channels"] for row in members} == {len(members)}

    community = {row["handle"]: row["community"] for row in rows}
    weights = channels.links(sample)
    total, volumes = sum(weights.values()), Counter()
    for edge, weight in weights.items():
        volumes.update([community[node] for node in edge] * weight)
    internal_weight = sum(
        weight for (a, b), weight in weights.items() if community[a] == community[b]
    )
    assert (
        internal_weight / total
        - sum((volume / 2 / total) ** 2 for volume in volumes.values())
        >= 0.65
    )


def test_randomised_queries_are_reproducible(spark, world, results):
    rerun_results = run_queries(spark, world.folder, RANDOMISED_QUERIES)
    for name in RANDOMISED_QUERIES:
        assert_same_rows(rerun_results(name), results(name))
