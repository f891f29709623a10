"""Filter a large table down to a set of keys before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, TimestampType

from threatsift.operators.groups import HotKeys
from threatsift.sources.scratch import materialize_with_count, materialize_with_metrics

MAX_LISTED_KEYS = 1_000
MAX_BROADCAST_KEYS = 1_000_000
MAX_FILTER_WORDS = 1 << 21

_KEYS_PER_WORD = 4
# Above this many keys per word, a Bloom filter's false positive rate is nearly 90%.
_SATURATED = 128
_PUSHED_STRETCHES = 16
_SLOTS = 1_024


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame for a join, with a broadcast hint if it is small."""
    return broadcast_if_small(*materialize_with_count(keys))


def broadcast_if_small(keys: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame unless ``row_count`` exceeds the threshold."""
    return F.broadcast(keys) if row_count <= MAX_BROADCAST_KEYS else keys


def build_pushdown_filter(rows: DataFrame, column: str, at_most: int) -> Column:
    """Build an IN predicate from a column's distinct values that can be pushed down to a scan.

    The predicate is always true if there are more than ``at_most`` values.
    """
    distinct = rows.select(column).dropna().distinct()
    values = distinct.limit(at_most + 1).toArrow()[column].to_pylist()
    return _is_in(column, values) if len(values) <= at_most else F.lit(True)


class KeySet:
    """A materialized ``table`` of ``size`` rows whose ``keys`` are looked up in far larger tables.

    ``facts`` holds the values of any extra ``metrics``, computed in the pass that wrote the table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], **metrics: Column) -> None:
        self._types = {key: rows.schema[key].dataType for key in keys}
        key_ranges = {
            f"span_of_{key}": F.array(F.min(column), F.max(column))
            for key, column in self._as_integers().items()
        }
        self.table, self.facts = materialize_with_metrics(
            rows, size=F.count("*"), **key_ranges, **metrics
        )
        self.size = self.facts["size"]

    @property
    def is_small(self) -> bool:
        """Whether the key set is small enough to broadcast."""
        return self.size <= MAX_BROADCAST_KEYS

    def screen(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` without a shuffle, keeping all key matches and a few false positives.

        Key ranges are pushed down to the scan, as are the values of a very small set. Rows are then
        semi-joined with the broadcast key hashes or, if there are too many, checked against a
        bounded-size Bloom filter. Rows with equal keys are kept or dropped together. Join with
        ``table`` to remove the false positives.
        """
        if not self.size:
            return rows.limit(0)
        rows = rows.filter(self._scan_filter)
        if self.size <= MAX_LISTED_KEYS and len(self._types) == 1:
            return rows
        key_hash = F.xxhash64(
            *(F.col(key).try_cast(dtype) for key, dtype in self._types.items())
        )
        hashes = self.table.select(key_hash.alias("sought_hash"))
        if self.is_small:
            return rows.join(
                F.broadcast(hashes), key_hash == F.col("sought_hash"), "left_semi"
            )
        return _apply_bloom_filter(rows, key_hash, hashes, self.size)

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows that match a key. Key columns must have the same names and types.

        A small set is broadcast. Otherwise only the rows that pass :meth:`screen` are shuffled,
        and hot keys are spread across all tasks.
        """
        keys = list(self._types)
        lookup = self.table.select(keys)
        if self.is_small:
            return rows.join(F.broadcast(lookup), keys, "left_semi")
        candidates = self.screen(rows)
        return HotKeys.of(candidates, candidates.count(), ", ".join(keys)).join(
            candidates, lookup, keys, "left_semi"
        )

    def with_stored(self, stored: DataFrame) -> DataFrame:
        """Left-join ``table`` to a far larger table, adding the matching row or null as ``stored``.

        A plain outer join would shuffle all of the larger table. If it is sorted by the first key
        and that key is an integer, the scan also skips wide gaps between the lookup values.
        """
        keys = list(self._types)
        if isinstance(self._types[keys[0]], IntegralType):
            stored = stored.filter(self._stretches(keys[0]))
        if self.size > MAX_LISTED_KEYS and len(keys) > 1:
            stored = stored.filter(
                build_pushdown_filter(self.table, keys[0], MAX_LISTED_KEYS)
            )
        candidates = self.screen(stored).selectExpr(*keys, "struct(*) AS stored")
        return self.table.join(candidates, keys, "left").select(
            *self.table.columns, "stored"
        )

    @cached_property
    def _scan_filter(self) -> Column:
        conditions = [F.lit(True)]
        for key in self._as_integers():
            bounds = [
                F.lit(bound).cast("long") for bound in self.facts[f"span_of_{key}"]
            ]
            is_timestamp = isinstance(self._types[key], TimestampType)
            bounds = map(F.timestamp_micros, bounds) if is_timestamp else bounds
            conditions.append(F.col(key).between(*bounds))
        if self.size <= MAX_LISTED_KEYS:
            first_key = next(iter(self._types))
            values = (
                self.table.select(first_key).toArrow()[first_key].drop_null().unique()
            )
            conditions.append(_is_in(first_key, values.to_pylist()))
        return reduce(and_, conditions)

    def _stretches(self, key: str) -> Column:
        """Build a range predicate that skips a key's widest gaps, so outliers add little scan cost.

        The range is split into a fixed number of bins, and only their bounds are collected.
        """
        min_value, max_value = self.facts[f"span_of_{key}"]
        if min_value == max_value:
            return F.lit(True)
        bin_id = F.expr(f"{key} DIV {(max_value - min_value) // _SLOTS + 1}")
        bins = self.table.dropna(subset=key).groupBy(bin_id).agg(F.min(key), F.max(key))
        ranges = sorted((low, high) for _, low, high in bins.collect())
        gaps_by_width = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )
        splits = [0, *sorted(gaps_by_width[: _PUSHED_STRETCHES - 1]), len(ranges)]
        bounds = (
            (ranges[start][0], ranges[stop - 1][1]) for start, stop in pairwise(splits)
        )
        return F.expr(
            " OR ".join(f"{key} >= {low} AND {key} <= {high}" for low, high in bounds)
        )

    def _as_integers(self) -> dict[str, Column]:
        return {
            key: F.unix_micros(key) if isinstance(dtype, TimestampType) else F.col(key)
            for key, dtype in self._types.items()
            if isinstance(dtype, IntegralType | TimestampType)
        }


def _apply_bloom_filter(
    rows: DataFrame, key_hash: Column, hashes: DataFrame, num_keys: int
) -> DataFrame:
    """Apply a blocked Bloom filter (Putze et al., 2007).

    Each key sets a few bits of one 64-bit word.
    """
    num_words = min(num_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    if num_keys > _SATURATED * num_words:
        return rows
    bits_per_key = min(max(round(math.log(2) * 64 * num_words / num_keys), 1), 5)

    def word_index(value: Column) -> Column:
        return F.shiftrightunsigned(value, 32) % num_words

    def bit_mask(value: Column) -> Column:
        shifts = range(0, 6 * bits_per_key, 6)
        positions = (
            F.shiftright(value, shift).bitwiseAND(63).cast("int") for shift in shifts
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in positions
        )
        return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    lookup_hash = F.col("sought_hash")
    bloom = hashes.groupBy(word_index(lookup_hash).alias("bloom_slot")).agg(
        F.bitwise_not(F.bit_or(bit_mask(lookup_hash))).alias("bloom_gaps")
    )
    might_contain = bit_mask(key_hash).bitwiseAND(F.col("bloom_gaps")) == 0
    return rows.join(
        F.broadcast(bloom),
        (word_index(key_hash) == F.col("bloom_slot")) & might_contain,
        "left_semi",
    )


def _is_in(column: str, values: list) -> Column:
    if values and all(isinstance(value, int) for value in values):
        # A SQL string takes one JVM call instead of one per value.
        return F.expr(f"{column} IN ({', '.join(map(str, values))})")
    return F.col(column).isin(values)
