"""Case-insensitive literal substring matching of watchlist keywords in the ``text`` of fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.literals import find_matching_keywords, contains_any

Keywords = Sequence[str]


def keyword_matches(fetches: DataFrame, keywords: Keywords) -> DataFrame:
    """Return the rows whose text is non-empty and contains a keyword.

    The filter is not pushed down below earlier joins, so rows that they drop are never searched.
    """
    df, lower_text = _with_lowercase_text(fetches)
    return df.filter(contains_any(lower_text, keywords)).drop(lower_text)


def with_match_flag(fetches: DataFrame, keywords: Keywords) -> DataFrame:
    """Add ``is_match``: whether :func:`keyword_matches` would keep the row."""
    df, lower_text = _with_lowercase_text(fetches)
    return df.withColumn(
        "is_match", _evaluate_once(contains_any(lower_text, keywords))
    ).drop(lower_text)


def mask_irrelevant(fetches: DataFrame, keywords: Keywords) -> DataFrame:
    """Add ``is_match`` and null out non-matching text so that downstream steps skip it."""
    return with_match_flag(fetches, keywords).withColumn(
        "text", F.expr("IF(is_match, text, NULL)")
    )


def with_keywords_found(fetches: DataFrame, keywords: Keywords) -> DataFrame:
    """Add ``found``: the distinct lowercased keywords in the text."""
    df, lower_text = _with_lowercase_text(fetches)
    return df.withColumn("found", find_matching_keywords(lower_text, keywords)).drop(
        lower_text
    )


def _with_lowercase_text(fetches: DataFrame) -> tuple[DataFrame, Column]:
    df = fetches.withColumn("lowered_text", _evaluate_once(F.lower("text")))
    return df, df["lowered_text"]


def _evaluate_once(expr: Column) -> Column:
    """Wrap ``expr`` in a one-row generator so Spark does not inline it at each use in a filter."""
    return F.stack(F.lit(1), expr)
