import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threatsift.llm import tables
from threatsift.llm.arrays import ByteStrings
from threatsift.llm.repeats import RepeatFinder
from threatsift.llm.run_index import RunIndex, suffix_array
from threatsift.sources.scratch import materialize

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from([0, 97, 98, 255]), max_size=150).map(
    bytes
)


def make_byte_strings(*values):
    return ByteStrings.of(pa.array(values, pa.binary()))


def collect_spans(finder, docs_df):
    marked = corpus.collect_by_id(finder.mark(docs_df))
    return {
        i: [(span["start"], span["end"]) for span in row["spans"]]
        for i, row in marked.items()
    }


@settings(deadline=None)
@given(
    SMALL_ALPHABET_BYTES.filter(len),
    st.lists(SMALL_ALPHABET_BYTES, min_size=1, max_size=3),
)
def test_matching_statistics_returns_longest_matches(text, patterns):
    suffixes = suffix_array(make_byte_strings(text))
    assert suffixes.tolist() == sorted(
        range(len(text) + 1), key=lambda start: text[start:]
    )
    matches = zip(
        *RunIndex(make_byte_strings(text), suffixes).matching_statistics(
            make_byte_strings(*patterns)
        )
    )
    pattern_suffixes = (
        pattern[start:] for pattern in patterns for start in range(len(pattern))
    )
    for suffix, (length, position) in zip(pattern_suffixes, matches, strict=True):
        assert text[position : position + length] == suffix[:length]
        assert length == len(suffix) or suffix[: length + 1] not in text


def test_repeating_text_does_not_increase_run_count():
    passage = corpus.generate_text(random.Random(0), 50).encode()
    texts = (make_byte_strings(passage * copies) for copies in (3, 200))
    short_index, long_index = (RunIndex(text, suffix_array(text)) for text in texts)
    assert long_index.run_count == short_index.run_count


@pytest.mark.parametrize(
    "finder",
    [
        RepeatFinder(),
        RepeatFinder(anchors_per_group=9_000, segments_per_index=200),
        RepeatFinder(min_bytes=17, anchors_per_group=50_000, segments_per_index=5_000),
    ],
)
def test_spans_match_brute_force(spark, many_tasks, finder):
    texts = corpus.generate_texts_with_duplicates()
    texts |= {
        10_001: "é" * 5_000,
        10_002: "ab" + "é" * 40 + "-" * 9_000,
        -999: "-" * 60 + "x",
    }
    expected = corpus.find_repeated_spans(texts, finder.min_bytes)
    assert collect_spans(finder, corpus.documents(spark, texts)) == expected


def test_spans_match_brute_force_when_every_anchor_is_a_hot_key(spark, many_tasks):
    rng = random.Random(1)
    texts = {i: "".join(rng.choices("ab", k=rng.randrange(80))) for i in range(300)}
    finder = RepeatFinder(min_bytes=13, segments_per_index=100)
    assert collect_spans(
        finder, corpus.documents(spark, texts)
    ) == corpus.find_repeated_spans(texts, 13)


def test_common_footer_does_not_skew_groups_with_small_batches(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "10"})
    footer = corpus.generate_text(random.Random(0), 12)
    texts = {i: f"{i * 7919 % 3_001} {footer}" for i in range(3_000)}
    group_sizes = corpus.capture_group_sizes(monkeypatch)
    finder = RepeatFinder(50, 800, 800)
    assert collect_spans(
        finder, corpus.documents(spark, texts)
    ) == corpus.find_repeated_spans(texts)
    assert 0 < max(group_sizes) <= 2.5 * 800


def test_joins_do_not_shuffle_text_of_large_corpus(
    spark, many_tasks, written_plans, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
    texts = corpus.generate_texts_with_duplicates()
    marked = corpus.collect_by_id(
        materialize(RepeatFinder().mark(corpus.documents(spark, texts)))
    )
    actual = {
        i: [tuple(span.values()) for span in row["spans"]] for i, row in marked.items()
    }
    assert actual == corpus.find_repeated_spans(texts)
    plans = "".join(written_plans)
    shuffle_inputs = re.findall(
        r"Exchange\nInput \[\d+\]: (.*)\nArguments: hashpartitioning\(doc_id", plans
    )
    assert len(shuffle_inputs) >= 3 and not re.search(
        r"\b(text|doc)#", " ".join(shuffle_inputs)
    )
    assert (
        "Broadcast" not in plans
        and spark.catalog.listTables(pattern="documents_*") == []
    )


def test_remove_keeps_text_valid_and_preserves_other_columns(spark):
    passage = "".join(chr(ord("A") + offset) for offset in range(50))
    rows = [
        (1, f"é{passage}é"),
        (2, f"x©{passage}èy"),
        (2, "a smaller text under the same id"),
        (3, passage),
        (4, passage[1:]),
        (5, None),
        (6, ""),
        (7, passage[::-1] * 2),
        (None, passage),
    ]
    docs_df = corpus.documents(spark, rows)
    deduplicated_df = RepeatFinder().remove(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = corpus.collect_by_id(deduplicated_df)
    assert {row["spans"] for row in actual.values()} == {"other"}
    expected = {doc_id: text for doc_id, text in rows if doc_id not in (3, None)} | {
        2: "xy"
    }
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == expected


def test_empty_input_returns_no_spans(spark):
    assert collect_spans(RepeatFinder(), corpus.documents(spark, {})) == {}
