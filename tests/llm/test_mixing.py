import math
import random
from collections import Counter

import pytest

from tests.llm import corpus
from threatsift.llm.mixing import Mixer, assign_cyclic_weights

SOURCE_SIZES = {"big": 900, "Z": 200, "é": 150, "tiny": 5, None: 120, "nearly": 95}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    texts = [
        (source, "w " * int(rng.lognormvariate(3.5, 0.8)))
        for source, count in SOURCE_SIZES.items()
        for _ in range(count)
    ]
    texts += [("big", text) for text in corpus.EDGE_CASE_TEXTS] + [
        ("blank", None),
        ("Z", "w " * 9_000),
    ]
    return [(i, text, None, source, None) for i, (source, text) in enumerate(texts)]


def table(spark, rows):
    return corpus.with_conflicting_columns(
        spark.createDataFrame(rows, corpus.DOCUMENTS_SCHEMA).coalesce(2)
    )


def compute_target_sizes(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            source
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped:
            targets[source] = 3 * sizes[source]
            del weights[source]


@pytest.mark.parametrize("per_word", [False, True])
def test_tilted_sampling_rates_and_rounded_copies_meet_targets(
    spark, many_tasks, rows, per_word
):
    docs_df = table(spark, rows)
    plan = corpus.collect_by_id(
        Mixer(per_word=per_word).plan(
            docs_df, assign_cyclic_weights(docs_df, [1, 2, 3])
        )
    )
    sizes = Counter()
    for doc_id, text, _, source, _ in rows:
        assert plan[doc_id]["size"] == len(corpus.split_words(text))
        sizes[source] += plan[doc_id]["size"]
    for source, target in compute_target_sizes(sizes).items():
        source_rows = [plan[row[0]] for row in rows if row[3] == source]
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(row["target"] == pytest.approx(target) for row in source_rows)
        assert all(
            abs(row["copies"] - row["rate"]) < 1 and row["copies"] <= 3
            for row in source_rows
        )
        assert sum(row["rate"] * row["size"] for row in source_rows) == pytest.approx(
            target, rel=2e-4
        )
        assert sum(row["taken"] for row in source_rows) == pytest.approx(
            target, rel=0.005
        )
        log_rates = [
            math.log(row["rate"]) / (1 if per_word else row["size"])
            for row in source_rows
            if 1e-100 < row["rate"] < 3
        ]
        assert log_rates == pytest.approx(log_rates[:1] * len(log_rates))


def test_mix_matches_planned_copies_regardless_of_partitioning(spark, rows):
    docs_df = table(spark, [*rows, rows[0], (None, "no id", None, "big", 5)])
    weights_df = spark.createDataFrame(
        [("big", 1.0), (None, 1.0)], "source string, weight double"
    )
    mixer = Mixer(share=0.2)
    mixed_df = mixer.mix(docs_df.repartition(5), weights_df)
    assert mixed_df.columns == docs_df.columns
    actual = mixed_df.collect()
    assert {row.source for row in actual} == {"big", None}
    planned_copies = {
        row.doc_id: row.copies
        for row in mixer.plan(docs_df, weights_df).collect()
        if row.copies
    }
    assert Counter(row.doc_id for row in actual) == planned_copies


@pytest.mark.parametrize("few", [[], [(1, None, None, None, None)]])
def test_plan_samples_nothing_when_input_has_no_words(spark, few):
    docs_df = table(spark, few)
    plan_df = Mixer().plan(docs_df, assign_cyclic_weights(docs_df, [1, 2, 3]))
    assert [(row.target, row.taken) for row in plan_df.collect()] == [(0, 0)] * len(few)
