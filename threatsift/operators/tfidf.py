"""Vectorize messages as L2-normalized TF-IDF weights over the most frequent terms.

A term is a word of two or more characters in the cleaned text. Each sparse vector is stored as
three parallel arrays: ``terms`` (term indices in ascending order), ``counts`` and ``weights``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions.expressions import constant_array
from threatsift.functions.text import clean_text
from threatsift.functions.words import split_words

VOCABULARY_SIZE = 1_000


def to_clean_text(messages_df: DataFrame) -> DataFrame:
    """Replace ``message`` with ``clean_text``, the input column for the rest of this module."""
    return messages_df.withColumn("clean_text", clean_text("message")).drop("message")


def count_terms(texts_df: DataFrame, marked: str = "false") -> DataFrame:
    """Compute ``total_count``, ``doc_count`` and ``marked_count`` for each ``term``.

    ``marked_count`` counts only documents that satisfy the SQL predicate ``marked``. Every document
    is treated as containing a null term, so that row holds the document totals. Each batch is
    pre-aggregated map-side, so only term counts are shuffled rather than full texts.
    """
    count_cols = ("total_count", "doc_count", "marked_count")
    schema = ", ".join(["term string", *(f"{name} long" for name in count_cols)])
    partial_df = texts_df.selectExpr("clean_text", marked).mapInArrow(
        _count_terms_in_batches, schema
    )
    return partial_df.groupBy("term").agg(
        *(F.expr(f"sum({name}) AS {name}") for name in count_cols)
    )


def remove_stop_words(counts_df: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop rows whose ``term`` matches a ``word`` in the stop word table."""
    return counts_df.join(stop_words.selectExpr("word AS term"), "term", "left_anti")


def fit_vocabulary(
    texts_df: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return the ``size`` most frequent terms with ``total_count``, ``doc_count`` and ``idf``."""
    idf_expr = "ln((1 + documents) / (1 + doc_count)) + 1 AS idf"
    return (
        remove_stop_words(count_terms(texts_df), stop_words)
        .orderBy(F.isnotnull("term"), F.desc("total_count"), "term")
        .limit(size + 1)
        .selectExpr("max(doc_count) AS documents", "collect_list(struct(*)) AS entries")
        .selectExpr("documents", "inline(entries)")
        .filter("term IS NOT NULL")
        .selectExpr("term", "total_count", "doc_count", idf_expr)
    )


class Vectorizer:
    """A fitted vocabulary that converts cleaned texts to TF-IDF vectors without a shuffle.

    Terms are indexed by ascending document frequency. The neighbour search relies on this order
    for performance, but not for correctness.
    """

    def __init__(
        self, texts_df: DataFrame, stop_words: DataFrame, size: int = VOCABULARY_SIZE
    ) -> None:
        vocabulary = fit_vocabulary(texts_df, stop_words, size).collect()
        vocabulary.sort(key=lambda entry: (entry.doc_count, entry.term))
        self.terms = [entry.term for entry in vocabulary]
        self._idf = np.array([entry.idf for entry in vocabulary])

    def count(self, texts_df: DataFrame) -> DataFrame:
        """Replace ``clean_text`` with its vocabulary indices (``terms``) and their ``counts``."""
        vocabulary = pa.array(self.terms, pa.string())

        def count_batch_terms(texts: pa.Array) -> pa.Array:
            row_ids, word_ids, words = _tokenize(texts)
            term_ids = pc.index_in(words, vocabulary).fill_null(-1).to_numpy()[word_ids]
            stride = len(vocabulary) + 1
            keys, counts = np.unique(
                (row_ids * stride + term_ids)[term_ids >= 0], return_counts=True
            )
            sizes = np.bincount(keys // stride, minlength=len(texts))
            columns = [
                _to_list_array(values.astype(np.int32), sizes)
                for values in (keys % stride, counts)
            ]
            return pa.StructArray.from_arrays(columns, ["terms", "counts"])

        term_counts = F.arrow_udf(
            count_batch_terms, "struct<terms: array<int>, counts: array<int>>"
        )("clean_text")
        return texts_df.select("*", F.inline(F.array(term_counts))).drop("clean_text")

    def weigh(self, counts_df: DataFrame) -> DataFrame:
        """Add a ``weights`` column of L2-normalized TF-IDF values."""
        idf = self._idf

        def compute_weights(indices: pa.Array, counts: pa.Array) -> pa.Array:
            sizes = indices.value_lengths().to_numpy()
            row_ids = np.repeat(np.arange(len(sizes)), sizes)
            tfidf = idf[indices.flatten().to_numpy()] * counts.flatten().to_numpy()
            return _to_list_array(
                tfidf / np.sqrt(np.bincount(row_ids, tfidf * tfidf))[row_ids], sizes
            )

        return counts_df.withColumn(
            "weights", F.arrow_udf(compute_weights, "array<double>")("terms", "counts")
        )

    def term(self, index_col: str) -> Column:
        """Look up the vocabulary term for the vector index in ``index_col``."""
        return F.get(constant_array(self.terms, "string"), index_col)

    def weight_rows(self, texts_df: DataFrame) -> DataFrame:
        """Return ``term_count`` and ``weight``, one row per ``row_id`` and vocabulary ``term``."""
        exploded_df = self.weigh(self.count(texts_df)).selectExpr(
            "row_id",
            "inline(arrays_zip(terms, counts, weights)) AS (index, uses, weight)",
        )
        return exploded_df.select(
            "row_id",
            self.term("index").alias("term"),
            F.expr("bigint(uses) AS term_count"),
            "weight",
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    # Apart from words and spaces, cleaned text can only contain the combining dot (U+0307)
    # produced by lowercasing U+0130.
    return split_words(pc.replace_substring(texts, "\u0307", " "))


def _count_terms_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_ids, word_ids, words = _tokenize(batch[0])
        is_marked = batch[1].to_numpy(zero_copy_only=False)
        stride = len(words) + 1
        keys = np.sort(row_ids * stride + word_ids)
        doc_ids, term_ids = np.divmod(keys[np.diff(keys, prepend=-1) > 0], stride)
        yield pa.record_batch(
            {
                "term": pa.concat_arrays([words, pa.nulls(1, words.type)]),
                "total_count": np.bincount(word_ids, minlength=stride),
                "doc_count": np.append(np.bincount(term_ids), len(is_marked)),
                "marked_count": np.append(
                    np.bincount(term_ids[is_marked[doc_ids]], minlength=len(words)),
                    is_marked.sum(),
                ),
            }
        )


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(sizes)).astype(np.int32), values
    )
