"""Document toxicity scoring using ordinal regression on sparse text features.

Terms are lowercased words and their stems, so inflected forms share features. Each binary feature
indicates that a term occurs at least once, twice or four times. Term weights are non-negative, so
polite words cannot offset an insult.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    ASCII_SPACE,
    ByteStrings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    iter_row_slices,
)
from threatsift.llm.expressions import let
from threatsift.llm.ordinal import DesignMatrix, fit_cumulative_link
from threatsift.llm.tables import materialize_lookup_table, deduplicate_by_id
from threatsift.sources.scratch import materialize, scope

_SEPARATORS = ASCII_SPACE + string.punctuation.encode()
# Non-ASCII characters other than letters, marks and numbers are also word separators.
_WIDE_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]+"
_STEM_BYTES = (4, 5, 6, 8)
_TERM_COUNT_THRESHOLDS = np.array([1, 2, 4])
# Document frequency and z-score thresholds for candidate terms.
_MIN_EXAMPLES = 4
_MIN_STANDARD_ERRORS = 3
_BYTES_PER_BATCH = 1 << 20
_VALID_TEXT = "make_valid_utf8(string(text))"


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with shared ``weights`` for the term features and ``thresholds`` between grades.

    Grade 0 is harmless. The last weight applies to text length, which controls for how often an
    ambiguous word is expected to occur in its harmless sense.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        grades: DataFrame,
        max_examples: int = 20_000,
        penalty: float = 1.0,
    ) -> SeverityModel:
        """Fit on documents that have a ``(doc_id, grade)`` label, using the highest grade of each.

        Up to ``max_examples`` documents are sampled by id hash. Only their features are collected
        to the driver, covering all terms associated with high grades; the regularization
        ``penalty`` selects among those terms. With fewer than two distinct grades, the model
        always predicts the only observed grade, or 0 if there is none.
        """
        with scope(docs.sparkSession):
            examples = _sample_examples(docs, grades, max_examples)
            terms = _select_informative_terms(examples)

            def featurize(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for batch in split_batches(batches, _BYTES_PER_BATCH):
                    rows, features, lengths = _extract_features(batch["text"], terms)
                    offsets = lengths_to_offsets(
                        np.bincount(rows, minlength=len(batch))
                    )
                    feature_lists = to_list_array(features.astype(np.int32), offsets)
                    featurized = batch.drop_columns("text").append_column(
                        "features", feature_lists
                    )
                    yield featurized.append_column("length", pa.array(lengths))

            schema = "doc_id long, grade double, features array<int>, length double"
            table = examples.mapInArrow(featurize, schema).toArrow().sort_by("doc_id")

        classes, ranks = np.unique(table["grade"].to_numpy(), return_inverse=True)
        num_term_features = len(terms) * len(_TERM_COUNT_THRESHOLDS)
        if len(classes) < 2:
            return cls(
                np.r_[classes, 0.0][:1],
                np.zeros(0),
                terms,
                np.zeros(num_term_features + 1),
            )
        features = pc.list_flatten(table["features"]).to_numpy()
        row_indices = (
            pc.list_parent_indices(table["features"]).cast(pa.int32()).to_numpy()
        )
        design = DesignMatrix(
            np.r_[row_indices, np.arange(len(table), dtype=np.int32)],
            np.r_[features, np.full(len(table), num_term_features, np.int32)],
            np.r_[np.ones(len(features)), table["length"].to_numpy()],
        )
        is_term_feature = np.arange(num_term_features + 1) < num_term_features
        weights, thresholds = fit_cumulative_link(
            design, ranks, is_term_feature, penalty
        )
        term_weights = weights[:-1].reshape(-1, len(_TERM_COUNT_THRESHOLDS))
        active = term_weights.any(axis=1)
        return cls(
            classes,
            thresholds,
            terms[active],
            np.r_[term_weights[active].ravel(), weights[-1]],
        )

    def score(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Add or replace the ``severity``, ``p_toxic`` and ``toxic`` columns.

        ``severity`` is the expected grade, ``p_toxic`` is the probability of a grade above 0, and
        ``toxic`` is ``p_toxic >= cutoff``. Texts are never truncated, and null is treated as empty.
        Each row is scored on its text alone, even if its id is null or duplicated. Empty input
        produces empty output.
        """
        linear_score = self._linear_score()
        p_toxic = self._expectation(linear_score, self.grades > 0)
        return docs.withColumns(
            {
                "severity": self._expectation(linear_score, self.grades),
                "p_toxic": p_toxic,
                "toxic": p_toxic >= cutoff,
            }
        )

    def keep_harmless(self, docs: DataFrame, cutoff: float = 0.5) -> DataFrame:
        """Return the rows that :meth:`score` classifies as non-toxic, unchanged."""
        return docs.filter(
            self._expectation(self._linear_score(), self.grades > 0) < cutoff
        )

    def _linear_score(self) -> Column:
        terms, weights = self.terms, self.weights

        @F.arrow_udf("double")
        def linear_score(texts: pa.Array) -> pa.Array:
            scores = np.zeros(len(texts))
            for row_slice in iter_row_slices(texts, max_bytes=_BYTES_PER_BATCH):
                rows, features, lengths = _extract_features(texts[row_slice], terms)
                term_scores = np.bincount(rows, weights[features], len(lengths))
                scores[row_slice] = term_scores + weights[-1] * lengths
            return pa.array(scores)

        return linear_score(F.expr(_VALID_TEXT))

    def _expectation(self, linear_score: Column, grade_values: np.ndarray) -> Column:
        steps = zip(
            np.diff(grade_values.astype(float)).tolist(), self.thresholds.tolist()
        )
        base = F.lit(float(grade_values[0]))
        return let(
            linear_score,
            lambda x: sum(
                (delta / (1 + F.exp(threshold - x)) for delta, threshold in steps), base
            ),
        )


def _sample_examples(
    docs: DataFrame, grades: DataFrame, max_examples: int
) -> DataFrame:
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{_VALID_TEXT} AS text")
    labels = grades.selectExpr("doc_id", "double(grade) AS grade").dropna()
    max_grades = labels.groupBy("doc_id").agg(F.max("grade").alias("grade"))
    matched = max_grades.join(texts.select("doc_id"), "doc_id", "left_semi")
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    return deduplicate_by_id(
        materialize(texts.join(materialize_lookup_table(sampled), "doc_id"))
    )


def _hash_terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes, first for whole words and then for each stem length."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), _WIDE_SEPARATORS, " ")
    strings = ByteStrings.of(normalized)
    starts, lengths, counts = strings.words(_SEPARATORS)
    rows = np.repeat(np.arange(len(texts)), counts)
    yield rows, strings.hashes(starts, lengths).view(np.int64)
    prefixes = strings.octets[starts].view(np.int64)
    for stem_bytes in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= stem_bytes)
        rows = rows[eligible]
        prefixes = prefixes[eligible]
        lengths = lengths[eligible]
        yield rows, prefixes << 8 * (8 - stem_bytes)


def _extract_features(
    texts: pa.Array, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and feature indices of all nonzero features, and each text's log length."""
    matches, lengths = [], None
    for rows, hashes in _hash_terms(texts):
        if lengths is None:
            lengths = np.log((np.bincount(rows, minlength=len(texts)) + 256) / 512)
        term_indices = pc.index_in(pa.array(hashes), pa.array(terms))
        in_vocab = term_indices.is_valid().to_numpy(zero_copy_only=False)
        matches.append(rows[in_vocab] << 32 | term_indices.drop_null().to_numpy())
    pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
    levels = np.searchsorted(_TERM_COUNT_THRESHOLDS, counts, "right")
    features = concat_ranges((pairs & 0xFFFFFFFF) * len(_TERM_COUNT_THRESHOLDS), levels)
    return np.repeat(pairs >> 32, levels), features, lengths


def _select_informative_terms(examples: DataFrame) -> np.ndarray:
    """Select terms whose documents have a significantly elevated toxicity rate or mean grade."""
    targets = {"toxic": "double(grade > 0)", "severe": "grade"}

    def compute_term_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_PER_BATCH):
            for rows, hashes in _hash_terms(batch["text"]):
                encoded = pa.array(hashes).dictionary_encode()
                pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
                pairs = pairs[np.diff(pairs, prepend=-1) > 0]
                rows, term_indices = pairs >> 32, pairs & 0xFFFFFFFF
                sums = {
                    name: np.bincount(
                        term_indices, batch[name].to_numpy()[rows]
                    ).astype(float)
                    for name in targets
                }
                doc_frequencies = {
                    "term": encoded.dictionary,
                    "docs": np.bincount(term_indices),
                }
                yield pa.record_batch(doc_frequencies | sums)

    moments = (
        f"array(nvl(avg({x}), 0), nvl(stddev_pop({x}), 0))" for x in targets.values()
    )
    standardised = (
        f"nvl(try_divide({target} - {mean!r}D, {stddev!r}D), 0) AS {name}"
        for (name, target), (mean, stddev) in zip(
            targets.items(), examples.selectExpr(*moments).first()
        )
    )
    z_score = "round(greatest(sum(toxic), sum(severe)) / sqrt(sum(docs)), 6) AS excess"
    selected_terms = (
        examples.selectExpr("text", *standardised)
        .mapInArrow(
            compute_term_stats, "term long, docs long, toxic double, severe double"
        )
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"), F.expr(z_score))
        .filter(f"docs >= {_MIN_EXAMPLES} AND excess > {_MIN_STANDARD_ERRORS}")
    )
    return np.sort(selected_terms.select("term").toArrow()["term"].to_numpy())
