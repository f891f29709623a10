"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's target word count, this finds those closest in
relative entropy to sampling every document once. The dual problem is convex, with one exponential
tilt parameter per source, and a document's rate is ``exp(tilt * size)``, subject to a cap. It is
solved by Newton's method over a per-source histogram of document sizes. No table is collected to
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import ByteStrings, iter_row_slices
from threatsift.llm.tables import materialize_lookup_table, deduplicate_by_id
from threatsift.operators.groups import GroupTable
from threatsift.operators.ordering import number_rows, rank_rows
from threatsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    materialize_scoped,
)

_MAX_NEWTON_STEPS = 100


def _word_count(texts: pa.Array) -> pa.Array:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in iter_row_slices(texts):
        counts[row_slice] = ByteStrings.of(texts[row_slice]).words()[2]
    return pa.array(counts)


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources, num_sources = materialize_with_count(
        docs.selectExpr("string(source) AS source").distinct()
    )
    weight_idx = ((F.col("rank") - 1) % len(weights)).cast("int")
    weight = F.lit([float(weight) for weight in weights])[weight_idx].alias("weight")
    return rank_rows(sources, ["source IS NULL", "source"], num_sources).select(
        "source", weight
    )


@dataclass(frozen=True)
class Mixer:
    """Allocate a budget of ``share`` times the corpus word count across sources by weight.

    No document is sampled more than ``max_copies`` times; a source's shortfall is redistributed to
    the others. Entropy is measured over documents, so long ones are reweighted most. With
    ``per_word`` it is measured over words, which preserves each source's size distribution. The
    solver stops when every source is within ``tolerance`` (relative) or half a word of its target.

    Words are split on ASCII whitespace. Null is treated as a regular source. Sources without a
    weight and documents without words are never sampled. Rows with a null ``doc_id`` are dropped,
    and duplicate ids are deduplicated by keeping the greatest text. Results are deterministic: ties
    between documents of equal length are broken by a hash of the id and ``seed``. Texts of any
    length are counted and sampled in full, and empty input produces empty output.
    """

    share: float = 1.0
    max_copies: int = 3
    per_word: bool = False
    tolerance: float = 1e-4
    seed: int = 0

    def plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the per-document sampling plan for the given ``(source, weight)`` rows.

        The columns are ``doc_id``, ``size``, the source's ``source_size`` and ``target``, ``taken``
        (words sampled), ``rate`` (the tilted sampling rate) and ``copies`` (the rounded rate).
        """
        unique_docs = deduplicate_by_id(docs.select("doc_id", "text", "source"))
        return materialize_scoped(
            docs.sparkSession, lambda: self._plan(unique_docs, weights)
        )

    def mix(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy and all input columns."""
        docs = deduplicate_by_id(docs)
        copy_counts = materialize_scoped(
            docs.sparkSession,
            lambda: self._plan(docs, weights)
            .filter("copies > 0")
            .select("doc_id", "copies"),
        )
        doc_structs = docs.select("doc_id", F.struct("*").alias("doc"))
        sampled = doc_structs.join(materialize_lookup_table(copy_counts), "doc_id")
        return sampled.selectExpr("inline(array_repeat(doc, int(copies)))")

    def _plan(self, docs: DataFrame, weights: DataFrame) -> DataFrame:
        # Wrap the source in a struct to make the join key null-safe.
        source_expr = "struct(string(source) AS name) AS source"
        with_sizes = docs.withColumn(
            "size", F.arrow_udf(_word_count, "long")(F.expr("string(text)"))
        )
        doc_sizes, num_docs = materialize_with_count(
            with_sizes.selectExpr("doc_id", source_expr, "size")
        )
        histogram = materialize(
            doc_sizes.groupBy("source", "size").agg(F.count("*").alias("docs"))
        )
        targets = self._targets(
            histogram, weights.selectExpr(source_expr, "double(weight) AS weight")
        )
        rates = histogram.join(self._tilts(histogram, targets), "source").selectExpr(
            *histogram.columns, "source_size", "target", f"{self._rate} AS rate"
        )
        # A source of n words has fewer than sqrt(2 * n) distinct sizes, so each group is small.
        schema = rates.withColumn("shared_copies", F.col("docs")).schema
        max_copies = self.max_copies
        rounded = rates.groupBy("source").applyInArrow(
            lambda group: _round_sampling_rates(group, max_copies), schema
        )
        quotas = GroupTable(rounded, ["source", "size"], "docs", num_docs)
        sort_keys = [F.xxhash64("doc_id", F.lit(self.seed)), "doc_id"]
        ranked = number_rows(doc_sizes, sort_keys, "turn", ["source", "size"], start=0)
        quota_cols = ["docs", "source_size", "target", "rate", "shared_copies"]
        copies_expr = "shared_copies DIV docs + int(turn < shared_copies % docs)"
        return quotas.hand_out(ranked, quotas.table, quota_cols).selectExpr(
            *(
                "doc_id",
                "size",
                "source_size",
                "target",
                f"size * ({copies_expr}) AS taken",
            ),
            *("rate", f"{copies_expr} AS copies"),
        )

    def _targets(self, histogram: DataFrame, weights: DataFrame) -> DataFrame:
        """Compute each source's target word count by water-filling.

        The words per unit of weight increase until the uncapped sources cover the remaining budget.
        """
        agg_exprs = (
            "nvl(sum(docs * size), 0) AS source_size",
            f"sum(double(docs * size) * {self._exposure}) AS moment",
            "greatest(max(weight), 0) AS weight",
        )
        combined = histogram.unionByName(weights, allowMissingColumns=True)
        sources = materialize(combined.groupBy("source").agg(*map(F.expr, agg_exprs)))
        cap = f"{self.max_copies} * source_size"
        level = 0.0
        while True:
            is_capped = f"{cap} <= weight * {level!r}D"
            remaining = f"{float(self.share)!r}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
            next_level = f"try_divide({remaining}, sum(IF({is_capped}, 0, weight)))"
            next_level = sources.selectExpr(next_level).first()[0]
            if next_level is None or next_level <= level:
                return sources.selectExpr(
                    "*", f"least({cap}, weight * {level!r}D) AS target"
                )
            level = next_level

    @property
    def _exposure(self) -> str:
        return "1" if self.per_word else "size"

    @property
    def _rate(self) -> str:
        return (
            f"IF(size = 0, 0, least({self.max_copies}, exp(tilt * {self._exposure})))"
        )

    def _tilts(self, histogram: DataFrame, targets: DataFrame) -> DataFrame:
        """Solve for each source's tilt by Newton's method on the log word count.

        Falls back to bisection when a step leaves the bracket.
        """
        log_ratio = "ln(try_divide(target, source_size))"
        source_cols = "source", "source_size", "target"
        state = targets.selectExpr(
            *source_cols,
            f"""CASE WHEN target = 0 THEN double('-Infinity')
                WHEN target >= {self.max_copies} * source_size THEN double('Infinity')
                ELSE {log_ratio} * source_size / moment END AS tilt""",
            f"least({log_ratio}, 0) AS low",
            f"ln({self.max_copies}) AS high",
        )
        words = f"docs * size * {self._rate}"
        slope = f"IF({self._rate} < {self.max_copies}, {words} * {self._exposure}, 0)"
        is_converged = (
            f"abs(words - target) <= greatest(0.5, {self.tolerance!r}D * target)"
        )
        for _ in range(_MAX_NEWTON_STEPS):
            evaluated, metrics = materialize_with_metrics(
                histogram.join(state, "source")
                .groupBy(*state.columns)
                .agg(
                    F.expr(f"sum({words}) AS words"), F.expr(f"sum({slope}) AS slope")
                ),
                unmet=F.expr(f"count_if(NOT {is_converged})"),
            )
            if not metrics["unmet"]:
                # Round to single precision to mask differences caused by summation order.
                return evaluated.selectExpr(*source_cols, "double(float(tilt)) AS tilt")
            bracketed = evaluated.selectExpr(
                *source_cols,
                f"IF({is_converged}, tilt, NULL) AS found",
                "tilt + ln(try_divide(target, words)) * try_divide(words, slope) AS step",
                "IF(words < target, tilt, low) AS low",
                "IF(words < target, high, tilt) AS high",
            )
            next_tilt = "nvl(found, IF(low < step AND step < high, step, (low + high) / 2)) AS tilt"
            state = bracketed.selectExpr(*source_cols, next_tilt, "low", "high")
        raise ArithmeticError(
            f"The tilts did not converge in {_MAX_NEWTON_STEPS} steps"
        )


def _round_sampling_rates(histogram: pa.Table, max_copies: int) -> pa.Table:
    """Round one source's rates in descending size order, carrying the rounding error forward.

    Rounds to nearest unless the shorter documents cannot compensate for the error. A rate changes
    by a whole copy or more only if the target would otherwise be missed by over 0.1%.
    """
    histogram = histogram.sort_by([("size", "descending")])
    sizes, doc_counts, rates = (
        histogram[name].to_numpy() for name in ("size", "docs", "rate")
    )
    copy_options = doc_counts * np.array([np.floor(rates), rates, np.ceil(rates)])
    words = copy_options * sizes
    suffix_sums = words.sum(axis=1, keepdims=True) - words.cumsum(axis=1)
    remaining = histogram["target"][0].as_py()
    slack = remaining / 1000
    copies = np.zeros(len(histogram), np.int64)
    for i, size in enumerate(sizes[sizes > 0].tolist()):
        (lower, _, upper), (min_words, expected_words, max_words) = (
            copy_options[:, i],
            suffix_sums[:, i],
        )
        quota = min(max(round((remaining - expected_words) / size), lower), upper)
        min_quota = math.ceil((remaining - max_words) / size)
        max_quota = math.floor((remaining - min_words) / size)
        if min_quota <= max_quota:
            quota = min(max(quota, min_quota), max_quota)
        else:
            quota = round((remaining - (min_words + max_words) / 2) / size)
        if (
            not lower * size + min_words - slack
            <= remaining
            <= upper * size + max_words + slack
        ):
            lower, upper = 0, doc_counts[i] * max_copies
        copies[i] = min(max(quota, lower), upper)
        remaining -= copies[i] * size
    return histogram.append_column("shared_copies", pa.array(copies))
