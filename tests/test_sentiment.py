"""Tests for sentiment scoring rules and lexicon loading. All texts are synthetic."""

import ast

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.brute_force import rules, scoring, streams
from tests.odd_rows import make_raw_message
from tests.support import assert_same_rows, rows_of, create_input_df
from threatsift.functions import sentiment
from threatsift.functions.words import split_words
from threatsift.operators.messages import enrich
from threatsift.operators.scoring import SCORE_COLUMNS, LexiconScorer
from threatsift.sources import word_lists
from threatsift.streaming.trackers import track_batch_timeline

VALENCES = {
    "base": {
        "good": 1.9,
        "bad": -2.5,
        "kind": 2.4,
        "meh": 0.2,
        "no": -1.2,
        ":)": 2.0,
        "οδος": 1.0,
    },
    "booster": {"very": 0.293, "barely": -0.293},
    "negator": {"not": -0.74, "never": -0.74, "no": -0.74},
}
LEXICON_ENTRIES = [
    dict(token=token, kind=kind, valence=valence)
    for kind, words in VALENCES.items()
    for token, valence in words.items()
]
WORDS = [
    entry["token"] for entry in LEXICON_ENTRIES
] + "but so this of least at isn't a other 42".split()
AFFIXES = st.sampled_from(["", "", "", "", "!", "??", "!!!!", ",", "'", "(", "?!?!"])
TOKENS = st.builds(
    lambda prefix, word, case_fn, suffix, separator: prefix
    + case_fn(word)
    + suffix
    + separator,
    AFFIXES,
    st.sampled_from([*WORDS, "never so", "kind of", "at least"]),
    st.sampled_from([str, str, str.upper, str.title]),
    AFFIXES,
    st.sampled_from([" ", " ", "\n", "\u00a0"]),
)
TEXTS = st.lists(
    st.none() | st.lists(TOKENS, max_size=12).map("".join), min_size=1, max_size=5
)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, st.booleans())
def test_vectorized_scores_match_per_text_reference(texts, phrase_rules):
    scores = sentiment.polarity_scores(
        pa.array(texts, pa.string()), pa.array(LEXICON_ENTRIES), phrase_rules
    )
    reference = rules.Lexicon(LEXICON_ENTRIES, security=False)
    assert scores.to_pylist() == [
        pytest.approx(reference.scores(text, phrase_rules)) for text in texts
    ]


def test_split_words_ignores_bytes_past_end_of_text():
    sliced_array = pa.array([b"very good ", b"\x80"]).slice(0, 1).view(pa.string())
    assert split_words(sliced_array)[2].to_pylist() == ["very", "good"]


def test_lexicon_file_produces_expected_scores(spark, tmp_path):
    # Synthetic entries in the file format of the published VADER lexicon.
    (tmp_path / "lexicon.txt").write_text(
        "secure\t1.4\t0.5\t[1]\nzorb\t-1.0\t0.1\t[1]\n\nzorb\t1.0\t0.1\t[1]\n"
    )
    scorer = LexiconScorer(
        word_lists.read_vader_lexicon(spark, str(tmp_path)), security_terms=True
    )
    expected = {
        "ransomware breach": -0.9001,
        "hack": -0.4588,
        "hack!!": -0.555,
        "HACK today": -0.5766,
        "not secure": -0.4973,
        "very secure": 0.6478,
        "patch but breach": -0.7906,
        "vulnerability patch": 0.7184,
        "hackers": 0.0,
        "zorb": 0.25,
    }
    scored_df = scorer(spark.createDataFrame(pa.table({"message": list(expected)})))
    assert {row["message"]: row["compound"] for row in rows_of(scored_df)} == expected


def test_idioms_apply_only_with_phrase_rules(spark, tmp_path):
    (tmp_path / "lexicon.txt").write_text("bomb\t-2.2\nkiss\t1.8\ngood\t1.9\n")
    lexicon_df = word_lists.read_vader_lexicon(spark, str(tmp_path))
    scorer = LexiconScorer(lexicon_df)
    expected_valences = {
        "that tool is the bomb": (-2.2, 3.0),
        "that tool is THE bomb": (-2.2, -2.2),
        "it was the kiss of death": (1.8, -1.5),
        "it is sort of good": (1.9, 1.607),
    }
    messages_df = spark.createDataFrame(pa.table({"message": list(expected_valences)}))
    for phrase_rules in (False, True):
        for row in rows_of(scorer.explain(messages_df, phrase_rules)):
            [entry] = row["valences"]
            assert entry["valence"] == pytest.approx(
                expected_valences[row["message"]][phrase_rules]
            )


def test_large_lexicon_matches_reference_in_batch_and_streaming(
    inputs, world, tmp_path
):
    padding_df = inputs.spark.range(200_001).selectExpr(
        "'unused' || id", "'base'", "1D"
    )
    scorer = LexiconScorer(inputs.table("lexicon").union(padding_df))
    assert_same_rows(rows_of(scorer(inputs.stored())), scoring.message_sentiment(world))
    timeline_df = track_batch_timeline(
        inputs.spark, inputs.batch_folder(), scorer, str(tmp_path)
    )
    assert_same_rows(rows_of(timeline_df), streams.stream_batch_folder_timeline(world))


def test_rejects_lexicon_too_large_to_broadcast(inputs):
    with pytest.raises(ValueError, match="more than 10 entries"):
        LexiconScorer(inputs.table("lexicon"), max_entries=10)


def test_enrich_accepts_custom_scorer(spark):
    def score_by_length(df):
        return df.withColumns(dict.fromkeys(SCORE_COLUMNS, F.length("message") / 10))

    [row] = rows_of(
        enrich(
            create_input_df(spark, "raw_messages", [make_raw_message(text="hack")]),
            score_by_length,
        )
    )
    assert row["compound"] == 0.4


def test_saved_batches_contain_rounded_scores(results, world):
    for row in results("write_message_batches"):
        scores = ast.literal_eval(row["sentiment"])
        assert row["sentiment"] == str(scores)
        assert scores == pytest.approx(
            world.security.scores(row["message"]), abs=0.00050001
        )
        assert scores["compound"] == row["compound"]
        assert all(
            scores[key] == round(scores[key], 3) for key in ("neg", "neu", "pos")
        )


def test_default_stop_words(spark):
    assert {"word": "the"} in rows_of(word_lists.english_stop_words(spark))
