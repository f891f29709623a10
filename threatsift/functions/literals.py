"""Match literal keywords in lowercased text without regular expressions.

Short lists use one substring search per keyword in generated code. Each search scans the text, so
long lists use an Aho-Corasick automaton instead, which matches all keywords in a single pass.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SEPARATE_SEARCHES = 32


def contains_any(lower_text: Column, keywords: Iterable[str | None]) -> Column:
    """Check whether the text is non-empty and contains any lowercased keyword; never null.

    Null keywords are ignored, and an empty keyword matches any non-empty text.
    """
    words = _normalize_keywords(keywords)
    if "" in words:
        has_match = F.octet_length(lower_text) > 0
    elif len(words) <= MAX_SEPARATE_SEARCHES:
        # Skip keywords that contain another keyword: "hack" already matches "hacker".
        search_terms = [
            word for word in words if sum(other in word for other in words) == 1
        ]
        has_match = reduce(
            or_, (lower_text.contains(word) for word in search_terms), F.lit(False)
        )
    else:
        automaton = _build_automaton(words)

        @F.arrow_udf("boolean")
        def has_keyword(texts: pa.Array) -> pa.Array:
            hits = (any(automaton.iter(text or "")) for text in texts.to_pylist())
            return pa.array(hits, pa.bool_())

        has_match = has_keyword(F.make_valid_utf8(lower_text))
    return F.coalesce(has_match, F.lit(False))


def find_matching_keywords(
    lower_text: Column, keywords: Iterable[str | None]
) -> Column:
    """Return the distinct matching keywords, lowercased and sorted; empty text has no matches."""
    words = _normalize_keywords(keywords)
    empty_array = F.array().cast("array<string>")
    if len(words) <= MAX_SEPARATE_SEARCHES:
        hits = (
            F.when(lower_text.contains(word), F.lit([word])).otherwise(empty_array)
            for word in words
        )
        matches = F.concat(empty_array, *hits)
    else:
        automaton = _build_automaton(words)
        always_matched = {""}.intersection(words)

        @F.arrow_udf("array<string>")
        def match_keywords(texts: pa.Array) -> pa.Array:
            hits = (
                {word for _, word in automaton.iter(text or "")}
                for text in texts.to_pylist()
            )
            return pa.array(
                (sorted(row_hits | always_matched) for row_hits in hits),
                pa.list_(pa.string()),
            )

        matches = match_keywords(F.make_valid_utf8(lower_text))
    return F.when(F.octet_length(lower_text) > 0, matches).otherwise(empty_array)


def _normalize_keywords(keywords: Iterable[str | None]) -> list[str]:
    return sorted({word.lower() for word in keywords if word is not None})


def _build_automaton(words: list[str]):
    # Import lazily because only long keyword lists need this package.
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word in words:
        automaton.add_word(word, word)
    automaton.make_automaton()
    return automaton
