"""Group misspellings under their canonical forms using a reduced alphabet (Boytsov, 2011).

Every letter is hashed to one of a few symbols. Two words that are one edit apart then reduce to
strings that are equal or one edit apart, and the alphabet is small enough to enumerate them all.
Each distinct reduced word's neighbourhood is joined with the reduced vocabulary, and the resulting
candidate pairs are verified against their original spellings.

Reduced strings are keyed by a polynomial hash, so generating a neighbour takes constant time.
Hashes are only used to generate candidates: no pair is missed, and every candidate is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    GOLDEN_RATIO_64,
    ByteStrings,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
)
from threatsift.operators.graph import Adjacency
from threatsift.operators.groups import HotKeys
from threatsift.operators.narrowing import KeySet
from threatsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_scoped,
)

# ASCII letters, plus the Latin-1 block that contains the accented letters.
LATIN_WORD = "[A-Za-z\u00c0-\u00ff]+"

_CHARS_PER_BATCH = 1 << 16
_WORDS_PER_TASK = 1 << 16
# Spark's edit distance takes quadratic time even with a threshold.
_MAX_LEVENSHTEIN_LENGTH = 256


def extract_words(docs: DataFrame, pattern: str = LATIN_WORD) -> DataFrame:
    """Return a ``doc_id`` and ``word`` row per match in the full ``text``, lowercasing only A-Z.

    Null and empty texts produce no rows. Rows with null or duplicate ids are still processed.
    """
    matches = F.regexp_extract_all(F.col("text").cast("string"), F.lit(pattern), 0)
    token = F.col("run")
    lowercased = F.when(
        F.octet_length(token) == F.length(token), F.lower(token)
    ).otherwise(F.translate(token, ascii_uppercase, ascii_lowercase))
    tokens = docs.select("doc_id", F.explode(matches).alias("run"))
    return tokens.select("doc_id", lowercased.alias("word"))


def reduced(words: pa.Array, symbols: int) -> pa.Array:
    """Encode each word in the reduced alphabet: one byte from 1 to ``symbols`` per code point."""
    code_points = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4")
    offsets = lengths_to_offsets(pc.utf8_length(words).to_numpy())
    return to_binary_array((code_points % symbols + 1).astype(np.uint8), offsets)


class ReducedWords:
    """Words encoded by :func:`reduced`, with their polynomial hashes in ``keys``."""

    def __init__(self, words: pa.Array, symbols: int) -> None:
        strings = ByteStrings.of(words)
        lengths = strings.lengths
        powers = np.cumprod(np.full(lengths.max(initial=0) + 1, GOLDEN_RATIO_64))
        self._symbols = symbols
        self._digits = strings.data.astype(np.uint64)
        self._weights = powers[concat_ranges(0, lengths)]
        self._end_weights = powers[lengths]

        prefix_sums = np.cumsum(np.r_[np.uint64(0), self._digits * self._weights])
        boundary_sums = prefix_sums[strings.offsets]
        self.keys = np.diff(boundary_sums)
        # For each symbol, the hash of its whole word and of the prefix before it.
        self._wholes = self.keys.repeat(lengths)
        self._heads = prefix_sums[:-1] - boundary_sums[:-1].repeat(lengths)

    def neighbourhoods(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (word keys, neighbour keys) for all strings within one edit, each pair once.

        When several edits in a run of equal symbols give the same string, only the last is emitted.
        """
        word_keys = self._wholes
        prefixes = self._heads
        digits = self._digits
        weights = self._weights
        suffixes = word_keys - prefixes - digits * weights
        deletions = prefixes + suffixes * np.uint64(
            pow(int(GOLDEN_RATIO_64), -1, 1 << 64)
        )
        is_run_end = np.r_[
            (deletions[1:] != deletions[:-1]) | (word_keys[1:] != word_keys[:-1]), True
        ]
        yield self.keys, self.keys
        yield word_keys[is_run_end], deletions[is_run_end]
        for symbol in np.arange(1, self._symbols + 1, dtype=np.uint64):
            differs = digits != symbol
            new_prefixes = prefixes + symbol * weights
            yield word_keys[differs], (new_prefixes + suffixes)[differs]
            yield word_keys[differs], (
                new_prefixes + (word_keys - prefixes) * GOLDEN_RATIO_64
            )[differs]
            yield self.keys, self.keys + symbol * self._end_weights


def one_edit_apart(a: Column, b: Column, max_length: int) -> Column:
    """Check whether ``a`` and ``b`` differ by exactly one inserted, deleted or replaced code point."""
    if max_length <= _MAX_LEVENSHTEIN_LENGTH:
        return F.levenshtein(a, b, 1) == 1
    chars_equal = F.zip_with(
        F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y)
    )
    first_mismatch = F.array_position(chars_equal, False).cast("int")
    suffix_a = F.substr(a, first_mismatch + (F.length(a) >= F.length(b)).cast("int"))
    suffix_b = F.substr(b, first_mismatch + (F.length(b) >= F.length(a)).cast("int"))
    is_short = F.greatest(F.length(a), F.length(b)) <= _MAX_LEVENSHTEIN_LENGTH
    return F.when(is_short, one_edit_apart(a, b, 0)).otherwise(
        (a != b) & (suffix_a == suffix_b)
    )


@dataclass(frozen=True)
class VariantGrouper:
    """Maps each word to a much more frequent word one edit away, and transitively to a root.

    The vocabulary contains words of at least ``min_length`` code points that occur at least
    ``min_count`` times. A word's form is its most frequent neighbour (ties go to the smallest by
    code point), provided it is at least ``dominance`` times as frequent. ``symbols`` is the reduced
    alphabet size: fewer symbols give smaller neighbourhoods but more candidates to verify. Words
    that reduce to the same string are split across tasks in chunks of ``words_per_lane``. Neither
    of these two settings affects the result.

    Null words are ignored, duplicate rows count as separate occurrences, and words may be of any
    length. Other columns are ignored, and empty input produces no rows.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    symbols: int = 8
    words_per_lane: int = 256

    def __post_init__(self) -> None:
        if self.min_length < 1 or not 0 < self.symbols < 256 or self.dominance <= 1:
            raise ValueError(
                "min_length must be positive, symbols 1 to 255, and dominance above 1"
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Group the spelling variants in a DataFrame with one ``word`` per occurrence.

        Returns each vocabulary ``word`` with its ``form`` (or null), the ``root`` of its chain of
        forms, its count ``n``, its neighbour count ``n_near``, and its form's count ``form_n``.
        """
        return materialize_scoped(
            occurrences.sparkSession, lambda: self._group(occurrences)
        )

    def _group(self, occurrences: DataFrame) -> DataFrame:
        vocabulary, metrics = materialize_with_metrics(
            self._vocabulary(occurrences), longest=F.expr("nvl(max(length(word)), 0)")
        )
        is_neighbour = one_edit_apart(F.col("a"), F.col("b"), metrics["longest"])
        pairs = self._candidates(vocabulary).filter(is_neighbour)
        both_directions = (
            "stack(2, a, n_a, b, n_b, b, n_b, a, n_a) AS (word, n, near, near_n)"
        )
        directed_pairs = pairs.selectExpr(both_directions)
        placeholder_rows = vocabulary.selectExpr("word", "n", "NULL", "NULL")
        most_frequent = (
            "min(IF(near IS NULL, NULL, struct(-near_n AS rank, near, near_n))) AS best"
        )
        grouped = directed_pairs.union(placeholder_rows).groupBy("word", "n")
        dominates = f"best.near_n >= {self.dominance} * n"
        word_forms = grouped.agg(
            F.count("near").alias("n_near"), F.expr(most_frequent)
        ).selectExpr(
            *("word", f"IF({dominates}, best.near, NULL) AS form", "n", "n_near"),
            f"IF({dominates}, best.near_n, NULL) AS form_n",
        )
        word_forms = materialize(word_forms)
        return word_forms.join(_roots(word_forms), "word", "left").selectExpr(
            "word", "form", "nvl(root, word) AS root", "n", "n_near", "form_n"
        )

    def _vocabulary(self, occurrences: DataFrame) -> DataFrame:
        symbols = self.symbols

        @F.arrow_udf("symbols binary, key long")
        def reduce_words(words: pa.Array) -> pa.Array:
            strings = reduced(words, symbols)
            keys = ReducedWords(strings, symbols).keys.view(np.int64)
            return pc.make_struct(strings, keys, field_names=["symbols", "key"])

        return (
            occurrences.selectExpr("make_valid_utf8(string(word)) AS word")
            .filter(f"length(word) >= {self.min_length}")
            .groupBy("word")
            .agg(F.count("*").alias("n"))
            .filter(f"n >= {self.min_count}")
            .withColumn("reduced", reduce_words("word"))
            .select("word", "n", "reduced.*")
        )

    def _candidates(self, vocabulary: DataFrame) -> DataFrame:
        """Return word pairs ``a`` and ``b`` whose reductions are neighbours, with their counts."""
        vocabulary_keys = KeySet(
            vocabulary.select("symbols", "key").distinct(), ["key"]
        )
        parallelism = vocabulary.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, vocabulary_keys.size // _WORDS_PER_TASK)
        reduced_words = vocabulary_keys.table.select("symbols").repartition(
            num_partitions, "symbols"
        )
        generate_pairs = partial(_find_neighbour_pairs, symbols=self.symbols)
        matches = vocabulary_keys.screen(
            reduced_words.mapInArrow(generate_pairs, "origin long, key long")
        ).distinct()

        spellings = vocabulary.selectExpr("key AS source", "word AS target", "n")
        words_by_key = Adjacency(spellings, self.words_per_lane)
        partial_pairs = words_by_key.follow(
            matches.withColumnRenamed("key", "source")
        ).selectExpr(
            "origin AS source", "origin = source AS is_alike", "target AS b", "n AS n_b"
        )
        pairs = words_by_key.follow(partial_pairs).filter("NOT is_alike OR target < b")
        return pairs.selectExpr("target AS a", "n AS n_a", "b", "n_b")


def _find_neighbour_pairs(
    batches: Iterator[pa.RecordBatch], symbols: int
) -> Iterator[pa.RecordBatch]:
    for words in (batch["symbols"] for batch in batches):
        for rows in iter_row_slices(words, max_bytes=_CHARS_PER_BATCH):
            for pair in ReducedWords(words[rows], symbols).neighbourhoods():
                origin, key = (hashes.view(np.int64) for hashes in pair)
                # The neighbour relation is symmetric, so emit each pair in one direction only.
                yield pa.record_batch({"origin": origin, "key": key}).filter(
                    origin <= key
                )


def _roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts grow geometrically along a chain, and each iteration halves its remaining length.
    """
    pointers, count = materialize_with_count(
        word_forms.selectExpr("word", "form AS root").dropna()
    )
    while True:
        joined = HotKeys.of(pointers, count, "root").join(
            pointers, pointers.toDF("root", "next"), ["root"], "left"
        )
        next_pointers, metrics = materialize_with_metrics(joined, moves=F.count("next"))
        if not metrics["moves"]:
            return pointers
        pointers = next_pointers.selectExpr("word", "nvl(next, root) AS root")
