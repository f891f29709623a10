"""Tests for literal, case-insensitive keyword matching with watch lists of any size."""

import random

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import TEXTS, make_raw_message
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    create_input_df,
    write_table,
)
from threatsift.functions.literals import MAX_SEPARATE_SEARCHES
from threatsift.operators.keywords import (
    keyword_matches,
    with_keywords_found,
    with_match_flag,
)
from threatsift.sources.tables import read_keywords
from threatsift.sources.word_lists import DEFAULT_KEYWORDS
from threatsift.streaming.runner import run_stream, stream_messages

KEYWORDS = [
    "hack",
    "HACK",
    "hack!!",
    "x",
    "👍",
    "\r\nboth",
    "οδος",
    "C++ loader",
    "absent",
    None,
]


@pytest.mark.parametrize("keywords", [KEYWORDS, DEFAULT_KEYWORDS, [""], []])
@pytest.mark.parametrize("unused", [0, 5_000])
def test_matches_are_independent_of_keyword_list_size(spark, keywords, unused):
    normalised = sorted({word.lower() for word in keywords if word is not None})
    expected = [
        [word for word in normalised if text and word in text.lower()] for text in TEXTS
    ]
    rows = [
        make_raw_message(message_id=n, text=text) for n, text in enumerate(TEXTS)
    ] * 2
    fetches_df = create_input_df(spark, "raw_messages", rows)
    keywords = [*keywords, *(f"{n:x} (\\E unused.*" for n in range(unused))]

    for row in rows_of(with_keywords_found(fetches_df, keywords)):
        assert sorted(row["found"]) == expected[row["message_id"]]
    matches_df = keyword_matches(fetches_df, keywords)
    assert matches_df.columns == fetches_df.columns
    assert_same_rows(
        rows_of(matches_df), [row for row in rows if expected[row["message_id"]]]
    )


def test_read_keywords_rejects_oversized_watch_list(spark, world):
    with pytest.raises(ValueError, match="more than 3 keywords"):
        read_keywords(spark, world.folder, at_most=3)


@pytest.mark.parametrize("count", [MAX_SEPARATE_SEARCHES, MAX_SEPARATE_SEARCHES + 1])
def test_matches_overlapping_and_nested_keywords(spark, count):
    rng, keywords = random.Random(count), set()

    def generate_text(length):
        return "".join(rng.choices("aB.*Я𝐀 ", k=length))

    while len(keywords) < count:
        keywords.add(generate_text(rng.randrange(2, 5)).lower())
    rows = [
        make_raw_message(message_id=n, text=generate_text(rng.randrange(8)))
        for n in range(500)
    ]
    result_df = with_keywords_found(
        with_match_flag(create_input_df(spark, "raw_messages", rows), list(keywords)),
        list(keywords),
    )
    assert "RLIKE" not in get_physical_plan(result_df)
    for row in rows_of(result_df):
        assert row["found"] == sorted(
            word for word in keywords if word in row["text"].lower()
        )
        assert row["is_match"] is bool(row["found"])


def test_large_keyword_list_filters_stream_with_invalid_utf8(spark, tmp_path):
    write_table(
        tmp_path / "a.parquet",
        "raw_messages",
        [make_raw_message(text="HACK"), make_raw_message(text="other")],
    )
    # Append an invalid UTF-8 byte to simulate malformed text.
    malformed_text = F.expr("string(binary(text) || X'FF')")
    stream_df = stream_messages(spark, str(tmp_path / "*.parquet")).withColumn(
        "text", malformed_text
    )
    counts = []
    keywords = ["hack", *(f"unused{n}" for n in range(100))]
    matches_df = keyword_matches(stream_df, keywords)
    run_stream(
        matches_df, str(tmp_path), lambda batch_df, _: counts.append(batch_df.count())
    )
    assert counts == [1]
