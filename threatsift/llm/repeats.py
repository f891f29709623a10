"""Remove passages duplicated from earlier documents, using sharded run-length indexes.

A window is a substring of ``min_bytes`` bytes. Its anchor (minimizer) is the smallest hash of any
of its substrings of half that length, so equal windows have equal anchors (Roberts et al., 2004).
Consecutive windows with the same anchor form a segment.

1. Shuffle only the anchors. Segments whose anchor occurs in no other document cannot match and are
   filtered out, leaving the repetitive part of the corpus.
2. Shard the remaining segments by anchor. Each shard indexes the earlier ones, streams the later
   ones through the index, and marks the windows whose matching statistic reaches ``min_bytes``.
3. Salt anchors that are too frequent for one shard across several. Reshard the windows that these
   shards leave unmarked by window hash, and match them in the same way.

Hashes are only used for partitioning. Every match is verified bytewise, and none is missed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.llm import segments
from threatsift.llm.arrays import split_batches
from threatsift.llm.expressions import let
from threatsift.llm.postings import HotKeySalts, estimate_hot_keys, group_count
from threatsift.llm.tables import (
    prepare_for_lookups,
    materialize_lookup_table,
    deduplicate_by_id,
)
from threatsift.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_scoped,
)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the text's UTF-8 bytes without the given sorted, non-overlapping byte ranges."""

    def remove_ranges(data: Column, ranges: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), ranges["end"])
        ends = F.concat(ranges["start"], F.array(F.length(data)))
        parts = F.zip_with(
            starts, ends, lambda a, b: data.substr(a + 1, b - a).cast("string")
        )
        return F.array_join(parts, "").cast("binary")

    return let(
        F.nvl(text, F.lit("")).cast("binary"), lambda data: remove_ranges(data, spans)
    )


def align_spans_to_characters(text: Column, spans: Column) -> Column:
    """Expand byte ranges so that they start and end on UTF-8 character boundaries."""

    def find_boundary(data: Column, offset: Column, step: int) -> Column:
        def is_continuation(pos: Column) -> Column:
            return data.substr(pos + 1, F.lit(1)).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )

        nearby = F.array(*(offset + step * distance for distance in range(4)))
        return F.nvl(
            F.get(F.filter(nearby, lambda pos: (pos >= 0) & ~is_continuation(pos)), 0),
            offset,
        )

    def align_span(data: Column, span: Column) -> Column:
        start = find_boundary(data, span["start"], -1)
        end = find_boundary(data, span["end"], 1)
        return F.struct(start.alias("start"), end.alias("end"))

    return let(
        text.cast("binary"),
        lambda data: F.transform(spans, lambda s: align_span(data, s)),
    )


@dataclass(frozen=True)
class RepeatFinder:
    """Finds bytes covered by a ``min_bytes`` window that also occurs under a smaller ``doc_id``.

    Texts are UTF-8, and null is treated as empty. Repeats within one document are ignored, and all
    matching uses the original input. Rows with a null ``doc_id`` are dropped, and duplicate ids
    keep the greatest text. Empty input returns no rows.

    ``anchors_per_group`` and ``segments_per_index`` bound the data per task, however frequent a
    passage is, and do not affect results. Texts are never split, so a task also needs memory of
    about 20 times the size of the longest text.
    """

    min_bytes: int = 50
    anchors_per_group: int = 1 << 20
    segments_per_index: int = 1 << 15

    def __post_init__(self) -> None:
        if not 2 <= self.min_bytes <= 10_000:
            raise ValueError("min_bytes must lie between 2 and 10,000")

    def mark(self, docs: DataFrame) -> DataFrame:
        """Add a ``spans`` column with each document's maximal repeated byte ranges ``(start, end)``.

        An existing ``spans`` column is replaced.
        """
        marked = self._marked(docs.drop("spans"))
        return marked.select("doc.*", "spans")

    def remove(self, docs: DataFrame) -> DataFrame:
        """Remove repeated passages and drop documents that become empty as a result.

        A character is removed if any of its bytes is, so texts remain valid UTF-8. Other columns
        and texts without repeats, including null and empty ones, are unchanged.
        """
        text = F.col("doc.text").cast("string")
        spans = F.col("spans")
        cleaned = let(
            align_spans_to_characters(text, spans),
            lambda aligned: remove_spans(text, aligned),
        )
        remaining = F.when(F.size(spans) == 0, F.array(text)).otherwise(
            F.array_remove(F.array(cleaned.cast("string")), "")
        )
        deduped = self._marked(docs).select("doc", F.explode(remaining).alias("rest"))
        return deduped.select(
            F.col("doc").withField("text", deduped["rest"]).alias("doc")
        ).select("doc.*")

    def _marked(self, docs: DataFrame) -> DataFrame:
        docs = prepare_for_lookups(deduplicate_by_id(docs))
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
        spans = materialize_scoped(docs.sparkSession, lambda: self._spans(texts))
        return (
            docs.select("doc_id", F.struct("*").alias("doc"))
            .join(materialize_lookup_table(spans, "32 * size(spans)"), "doc_id", "left")
            .selectExpr("doc", "nvl(spans, array()) AS spans")
        )

    def _spans(self, texts: DataFrame) -> DataFrame:
        digests, metrics = materialize_with_metrics(
            texts.filter(f"octet_length(text) >= {self.min_bytes}").selectExpr(
                "doc_id",
                "octet_length(text) AS size",
                "unhex(sha2(text, 256)) AS digest",
            ),
            size=F.expr("nvl(sum(size), 0)"),
        )
        # A later exact duplicate is fully repeated and never holds a window's first occurrence.
        first_ids = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        duplicates = materialize_lookup_table(
            digests.drop("digest").join(first_ids, "doc_id", "left_anti")
        )
        originals = texts.join(duplicates, "doc_id", "left_anti")

        matcher = segments.WindowMatcher(self.min_bytes)
        num_anchors = 2 * metrics["size"] // (matcher.span + 1)
        hot_keys = HotKeySalts()
        if num_anchors > self.anchors_per_group:
            hot_keys = estimate_hot_keys(
                originals, matcher.keys, self.segments_per_index // 4
            )
        segment_ranges = self._shared_segments(originals, num_anchors, hot_keys)
        shared = materialize_lookup_table(segment_ranges, "length(stretches)")
        candidates = texts.join(shared, "doc_id")
        matched = self._matched_spans(
            candidates, shared.agg(F.sum("segments")).first()[0], hot_keys
        )
        return matched.union(
            duplicates.selectExpr("doc_id", "array(struct(0 AS start, size AS end))")
        )

    def _shared_segments(
        self, texts: DataFrame, num_anchors: int, hot_keys: HotKeySalts
    ) -> DataFrame:
        """Return each document's segment ranges (``stretches``) with anchors in other documents."""
        matcher = segments.WindowMatcher(self.min_bytes)
        hot_threshold = self.segments_per_index // 2
        groups = group_count(num_anchors, self.anchors_per_group)
        # Salting depends on batch contents, so sort to get the same batches when a task is retried.
        anchors = texts.sortWithinPartitions("doc_id").mapInArrow(
            lambda batches: (
                matcher.post(batch, groups, hot_keys)
                for batch in split_batches(batches)
            ),
            segments.ANCHOR_SCHEMA,
        )
        shared_anchors = anchors.groupBy("group").applyInArrow(
            lambda packed: segments.find_shared_anchors(packed, groups, hot_threshold),
            segments.SHARED_ANCHOR_SCHEMA,
        )
        return shared_anchors.groupBy("group").applyInArrow(
            segments.stretches, "doc_id long, segments long, stretches binary"
        )

    def _matched_spans(
        self,
        candidates: DataFrame,
        num_shared_segments: int | None,
        hot_keys: HotKeySalts,
    ) -> DataFrame:
        matcher = segments.WindowMatcher(self.min_bytes)
        shards = group_count(num_shared_segments, self.segments_per_index)
        groups = group_count(num_shared_segments, self.anchors_per_group // 4)

        def match(pieces: DataFrame) -> DataFrame:
            return pieces.groupBy("group").applyInArrow(
                lambda packed: matcher.match(packed, shards, groups),
                segments.MATCH_RESULT_SCHEMA,
            )

        pieces = candidates.sortWithinPartitions("doc_id").mapInArrow(
            lambda batches: (
                matcher.cut(batch, shards, hot_keys) for batch in split_batches(batches)
            ),
            segments.PIECE_SCHEMA,
        )
        first_pass = materialize(match(pieces))
        matches = first_pass.filter("bytes IS NULL").union(
            match(first_pass.filter("bytes IS NOT NULL"))
        )
        return matches.groupBy("group").applyInArrow(
            lambda packed: matcher.merge(packed), f"doc_id long, spans {_SPANS_SCHEMA}"
        )
