import random
from itertools import groupby, product

import pytest
import regex
from pyspark.sql import functions as F

from tests.llm import corpus
from threatsift.llm.spot_signatures import SpotSigs, fingerprint, jaccard_similarity
from threatsift.operators.groups import HotKeys


def compute_expected_signatures(text, spot):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_positions = [
        pos for pos, word in enumerate(words) if word not in spot.anchors
    ]
    anchored = [
        n
        for n, pos in enumerate(content_positions)
        if pos and words[pos - 1] in spot.anchors
    ]
    signatures = set()
    for start in anchored or range(len(content_positions)):
        chain = content_positions[start : start + spot.chain * spot.distance][
            spot.distance - 1 :
        ]
        antecedent = (
            words[content_positions[start] - 1] if content_positions[start] else None
        )
        signatures.add((antecedent, *(words[pos] for pos in chain[:: spot.distance])))
    tokens = regex.findall(r"[\p{L}\p{M}\p{N}]+|[\n\t|•·]", (text or "").lower())
    for is_boundary, run in groupby(
        tokens, lambda token: token in (*spot.anchors, *"\n\t|•·")
    ):
        if len(run := list(run)) >= spot.stretch and not is_boundary:
            window_size = spot.chain * spot.distance + 1
            signatures |= {
                (0, *run[i : i + window_size : spot.distance]) for i in range(len(run))
            }
    return signatures or {text or ""}


@pytest.mark.parametrize(
    "spot", [SpotSigs(), SpotSigs(chain=2, distance=2, percent=44)]
)
def test_clusters_match_brute_force(spark, spot):
    texts = corpus.generate_texts_with_duplicates()
    signatures = {
        doc_id: compute_expected_signatures(text, spot)
        for doc_id, text in texts.items()
    }
    rows = [*texts.items(), (None, "no id"), next(iter(texts.items()))]
    actual = corpus.collect_by_id(spot.classes(corpus.documents(spark, rows)))
    expected = corpus.find_connected_components(
        texts, corpus.similar_pairs(signatures, spot.percent)
    )
    assert {
        i: (row["n_signatures"], row["component_id"]) for i, row in actual.items()
    } == {i: (len(signatures[i]), expected[i][0]) for i in texts}


def test_large_near_duplicate_cluster_uses_salted_joins(spark, salted_joins):
    rng = random.Random(0)
    article = corpus.generate_text(rng, 300)
    texts = {i: corpus.edited(rng, article, 2) for i in range(60)} | {
        60: corpus.generate_text(rng, 300)
    }
    actual = corpus.collect_by_id(SpotSigs().classes(corpus.documents(spark, texts)))
    assert [actual[i]["component_id"] for i in texts] == [0] * 60 + [60]
    assert salted_joins >= {"signature", "band", "a", "b"}


@pytest.mark.parametrize("with_template", [False, True])
def test_shared_template_does_not_cause_all_pairs_comparison(
    spark, monkeypatch, with_template
):
    # Synthetic pages that each match the bare template, but not one another.
    template = " ".join(f"the fixed{n} w x y" for n in range(40))
    texts = {
        i: template + "".join(f" the own{i}n{n} w x y" for n in range(10))
        for i in range(60)
    }
    texts |= {60: template} if with_template else {}
    pair_counts, original_of = [], HotKeys.of

    def record_pair_count(df, total, *keys):
        pair_counts.append(total if keys == ("a", "b") else 0)
        return original_of(df, total, *keys)

    monkeypatch.setattr(HotKeys, "of", record_pair_count)
    actual = corpus.collect_by_id(SpotSigs().classes(corpus.documents(spark, texts)))
    assert [actual[i]["component_id"] for i in texts] == [
        0 if with_template else i for i in texts
    ]
    assert sum(pair_counts) == (60 if with_template else 0)


class StubSignatureExtractor(SpotSigs):
    """Parses signatures from JSON text so that tests can control their order."""

    def signatures(self, text):
        return F.from_json(text, "array<long>")


@pytest.mark.parametrize("percent", [10, 75, 100])
def test_finds_borderline_matches_sharing_only_trailing_signatures(spark, percent):
    set_sizes = product(
        [1, 2, 3, 6, 7, 18, 19, 24, 25, 54], [0, 1, 2, 6, 8, 9, 18], [0, 1, 2, 9]
    )
    signatures = {}
    for pair_id, (shared_count, *unique_counts) in enumerate(set_sizes):
        for side in (0, 1):
            values = [
                *range(20 * side, 20 * side + unique_counts[side]),
                *range(40, 40 + shared_count),
            ]
            signatures[2 * pair_id + side] = {100 * pair_id + value for value in values}
    texts = {doc_id: str(sorted(values)) for doc_id, values in signatures.items()}
    actual = corpus.collect_by_id(
        StubSignatureExtractor(percent=percent).classes(corpus.documents(spark, texts))
    )
    expected = corpus.find_connected_components(
        signatures, corpus.similar_pairs(signatures, percent)
    )
    assert {i: row["component_id"] for i, row in actual.items()} == {
        i: expected[i][0] for i in signatures
    }


def test_signatures_are_robust_to_navigation_menus(spark):
    rng, spot = random.Random(0), SpotSigs()
    article = corpus.generate_text(rng, 200)
    other_article = corpus.generate_text(rng, 200)
    menu = " | ".join(f"Link{n}" for n in range(300))
    rows = [
        (article, f"{menu} {article.upper()} {menu}"),
        (article, other_article),
        (None, ""),
        ("?", "!"),
    ]
    a, b = (spot.signatures(F.col(name)) for name in "ab")
    comparison_df = spark.createDataFrame(rows, "a string, b string").select(
        jaccard_similarity(a, b), spot.matches(a, b), fingerprint(a) == fingerprint(b)
    )
    assert not corpus.uses_python_udf(comparison_df)
    menu_result, *other_results = map(tuple, comparison_df.collect())
    assert menu_result[0] > 0.8 and menu_result[1]
    assert other_results == [(0, False, False), (1, True, True), (0, False, False)]


def test_shared_footer_does_not_cluster_texts_without_other_anchors(spark):
    # Two synthetic Russian sentences and one very long text.
    weather = "Вчера в городе прошёл сильный дождь, и многие улицы оказались под водой."
    recipe = "Для пирога нужно взять муку, яйца, сахар и немного тёплого молока."
    long_text = " ".join(f"слово{n}" for n in range(30_000))
    texts = [
        f"{text} Powered by WordPress"
        for text in (weather, recipe, weather.upper(), long_text)
    ]
    actual = corpus.collect_by_id(
        SpotSigs().classes(corpus.documents(spark, dict(enumerate(texts))))
    )
    assert [actual[doc_id]["component_id"] for doc_id in range(4)] == [0, 1, 0, 3]


def test_empty_input_returns_no_clusters(spark):
    assert SpotSigs().classes(corpus.documents(spark, {})).count() == 0
