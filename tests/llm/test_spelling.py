import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from threatsift.llm.spelling import ReducedWords, VariantGrouper, extract_words


def generate_single_edits(word, alphabet):
    """Return all strings within edit distance 1 of a word, including the word itself."""
    splits = [(word[:pos], word[pos:]) for pos in range(len(word) + 1)]
    return {
        prefix + letter + suffix[skip:]
        for prefix, suffix in splits
        for letter in (word[:0], *alphabet)
        for skip in (0, 1)
    }


def compute_expected_groups(occurrences, grouper=VariantGrouper()):
    counts = Counter(
        word for word in occurrences if len(word or "") >= grouper.min_length
    )
    vocab = {
        word: count for word, count in counts.items() if count >= grouper.min_count
    }
    alphabet = set("".join(vocab))
    neighbours = {
        word: {
            other for other in generate_single_edits(word, alphabet) if other in vocab
        }
        - {word}
        for word in vocab
    }
    parents = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates, key=lambda other: (-vocab[other], other), default=word
        )
        parents[word] = (
            most_frequent
            if vocab[most_frequent] >= grouper.dominance * vocab[word]
            else None
        )

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return {
        (
            w,
            parents[w],
            find_root(w),
            vocab[w],
            len(neighbours[w]),
            vocab.get(parents[w]),
        )
        for w in vocab
    }


def collect_groups(spark, grouper, occurrences):
    words_df = spark.createDataFrame(
        pa.table({"word": pa.array(occurrences, pa.string())})
    )
    conflicting_df = corpus.with_conflicting_columns(words_df).selectExpr(
        "*", "0 AS n", "0 AS root", "0 AS a"
    )
    rows = [tuple(row) for row in grouper.group(conflicting_df).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


@pytest.mark.parametrize(
    "grouper",
    [
        VariantGrouper(),
        VariantGrouper(
            min_length=1, min_count=1, dominance=1.5, symbols=2, words_per_lane=5
        ),
    ],
)
def test_groups_match_brute_force(spark, many_tasks, salted_joins, grouper):
    # Use a small alphabet to get many repeated letters, frequency ties and words one edit apart.
    rng = random.Random(0)
    words = ["".join(rng.choices("aaiibé𝐀", k=rng.randrange(8))) for _ in range(1_500)]
    occurrences = [
        word for word in words for _ in range(rng.choice([1, 3, 3, 6, 7, 12]))
    ] + [None]
    assert collect_groups(spark, grouper, occurrences) == compute_expected_groups(
        occurrences, grouper
    )
    assert "root" in salted_joins


def test_handles_long_variant_chains_and_very_long_words(spark):
    chain = [f"word{'s' * step}" for step in range(1, 12) for _ in range(3 << step)]
    long_word = "".join(random.Random(0).choices("abé", k=20_000))
    variants = [
        long_word[:-1],
        f"x{long_word[1:]}",
        f"{long_word[:900]}i{long_word[900:]}",
        f"{long_word[:-2]}xx",
    ]
    actual = collect_groups(
        spark, VariantGrouper(), chain + [long_word] * 6 + variants * 3
    )
    assert actual == compute_expected_groups(chain) | {
        (long_word, None, long_word, 6, 3, None),
        *((word, long_word, long_word, 3, 1, 6) for word in variants[:3]),
        (variants[3], None, variants[3], 3, 0, None),
    }


def test_extract_words_returns_whole_words_and_lowercases_only_ascii(spark):
    rows = [(1, "ÉTÉ d'Été, straße×2 Ωx"), (1, "A"), (None, "b"), (2, None)]
    docs_df = corpus.documents(spark, rows)
    word_counts = Counter(row.word for row in extract_words(docs_df).collect())
    assert word_counts == Counter(["ÉtÉ", "d", "Été", "straße×", "x", "a", "b"])


def test_empty_input_returns_no_groups(spark):
    assert collect_groups(spark, VariantGrouper(), []) == set()


@settings(deadline=None)
@given(
    st.sets(st.lists(st.integers(1, 3), min_size=1, max_size=7).map(bytes), min_size=1)
)
def test_neighbourhood_contains_each_string_within_one_edit_exactly_once(words):
    def get_key(word):
        return ReducedWords(pa.array([word]), 3).keys[0]

    batches = ReducedWords(pa.array(list(words)), 3).neighbourhoods()
    expected = (
        product(
            [get_key(word)],
            map(get_key, generate_single_edits(word, [b"\1", b"\2", b"\3"])),
        )
        for word in words
    )
    assert sorted(pair for batch in batches for pair in zip(*batch)) == sorted(
        pair for pairs in expected for pair in pairs
    )
