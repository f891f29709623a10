"""Per-task anchor extraction, segment routing and matching for :mod:`threatsift.llm.repeats`."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from threatsift.llm import postings
from threatsift.llm.arrays import (
    ByteStrings,
    to_binary_array,
    to_list_array,
    mix,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from threatsift.llm.postings import HotKeySalts
from threatsift.llm.run_index import RunIndex, common_prefix_length, suffix_array

_NO_DOC_ID = np.iinfo(np.int64).max
_HASH_BATCH_SIZE = 1 << 15

_SHARED_ANCHOR_TYPES = {"doc": np.int64, "number": np.int32, "crowded": bool}
# A piece is a byte range to match, at offset ``shift`` from the ``start`` of its segment.
_PIECE_TYPES = {
    "doc": np.int64,
    "start": np.int32,
    "shift": np.int16,
    "key": np.uint32,
    "crowded": bool,
    "length": np.int16,
    "bytes": np.uint8,
}
# A segment's first and last matched window. ``origin`` locates an identical segment in its text.
_MATCH_TYPES = {
    "doc": np.int64,
    "start": np.int32,
    "origin": np.int32,
    "low": np.int16,
    "high": np.int16,
}

ANCHOR_SCHEMA = postings.packed_schema("key", "doc", "crowded", "number")
SHARED_ANCHOR_SCHEMA = postings.packed_schema(*_SHARED_ANCHOR_TYPES)
PIECE_SCHEMA = postings.packed_schema(*_PIECE_TYPES)
MATCH_RESULT_SCHEMA = postings.packed_schema(*(_PIECE_TYPES | _MATCH_TYPES))


@dataclass(frozen=True)
class WindowMatcher:
    """Partitions and matches sliding windows of ``min_bytes`` bytes."""

    min_bytes: int

    @property
    def span(self) -> int:
        """The number of candidate anchors per window, and the maximum windows per segment."""
        return self.min_bytes - self.min_bytes // 2 + 1

    def keys(self, texts: pa.Array) -> np.ndarray:
        """Return the anchor key of every segment in ``texts``."""
        return self._segments(ByteStrings.of(texts))[2]

    def post(
        self, batch: pa.RecordBatch, num_groups: int, hot_keys: HotKeySalts
    ) -> pa.RecordBatch:
        """Build the anchor postings of a batch, each with its segment's index within the text."""
        _, _, keys, counts = self._segments(ByteStrings.of(batch["text"]))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
        segment_ids = concat_ranges(0, counts).astype(np.int32)
        return postings.post(
            keys, doc_ids, num_groups, hot_keys, np.uint32, number=segment_ids
        )

    def cut(
        self, batch: pa.RecordBatch, num_shards: int, hot_keys: HotKeySalts
    ) -> pa.RecordBatch:
        """Extract the shared segments of a batch and pack them by destination shard."""
        texts = ByteStrings.of(batch["text"])
        packed_runs = ByteStrings.of(batch["stretches"])
        starts, window_counts, keys, counts = self._segments(texts)
        run_starts, run_lengths, is_hot_run = (
            packed_runs.data.view(np.int32).reshape(-1, 3).T
        )
        rows = np.repeat(np.arange(len(batch)), packed_runs.lengths // 12)
        selected = concat_ranges(
            lengths_to_offsets(counts)[rows] + run_starts, run_lengths
        )
        rows = np.repeat(rows, run_lengths)
        is_hot = np.repeat(is_hot_run > 0, run_lengths)
        starts = starts[selected]
        lengths = window_counts[selected] + self.min_bytes - 1
        keys = keys[selected]

        doc_ids = batch["doc_id"].to_numpy()[rows]
        content_hashes = texts.hashes(starts[is_hot], lengths[is_hot])
        salt_counts = hot_keys.lanes_of(keys[is_hot])
        salts = mix(doc_ids[is_hot]) % salt_counts
        salts[postings.find_batch_hot_keys(content_hashes)[0] & (salt_counts == 1)] = (
            doc_ids[:1].view(np.uint64)
        )
        shard_keys = keys.copy()
        shard_keys[is_hot] = mix(content_hashes + salts)
        piece_cols = (
            doc_ids,
            starts - texts.offsets[rows],
            0 * rows,
            keys,
            is_hot,
            lengths,
        )
        return _pack_by_hash(
            shard_keys,
            num_shards,
            _PIECE_TYPES,
            *piece_cols,
            texts.cut(starts, lengths),
        )

    def match(self, parcels: pa.Table, num_shards: int, num_groups: int) -> pa.Table:
        """Return one shard's matches, plus its unresolved hot-key windows as new pieces."""
        doc_ids, starts, shifts, keys, is_hot, lengths, data = postings.unpack_entries(
            parcels, **_PIECE_TYPES
        )
        encoded = to_binary_array(data, lengths_to_offsets(lengths)).dictionary_encode()
        phrase_ids = encoded.indices.to_numpy()
        order = np.lexsort((starts, doc_ids, phrase_ids))
        run_starts, run_lengths = runs(phrase_ids[order], doc_ids[order])
        unique = order[run_starts]
        window_counts = lengths[unique] - self.min_bytes + 1
        seen = self._seen_earlier(
            encoded.dictionary,
            phrase_ids[unique],
            doc_ids[unique],
            keys[unique],
            window_counts,
        )

        positions = concat_ranges(0, window_counts)
        bounds = lengths_to_offsets(window_counts)[:-1]
        low = np.minimum.reduceat(np.where(seen, positions, self.span), bounds).repeat(
            run_lengths
        )
        high = np.maximum.reduceat(np.where(seen, positions, -1), bounds).repeat(
            run_lengths
        )
        origins = np.where(
            is_hot[order], starts[unique].repeat(run_lengths), starts[order]
        )
        match_cols = (
            doc_ids[order],
            starts[order],
            origins,
            low + shifts[order],
            high + shifts[order],
        )
        match_cols = [
            values[(high >= 0) | (origins != starts[order])] for values in match_cols
        ]

        unresolved = ~seen & is_hot[unique].repeat(window_counts)
        rows = unique.repeat(window_counts)[unresolved]
        positions = positions[unresolved]
        pieces = ByteStrings(data, lengths_to_offsets(lengths))
        windows = pieces.offsets[rows] + positions, np.full(len(rows), self.min_bytes)
        hashes = pieces.hashes(*windows)
        piece_cols = (
            doc_ids[rows],
            starts[rows],
            positions,
            hashes,
            0 * rows,
            windows[1],
            pieces.cut(*windows),
        )
        results = [
            pa.table(_pack_by_hash(hashes, num_shards, _PIECE_TYPES, *piece_cols)),
            pa.table(
                _pack_by_hash(mix(match_cols[0]), num_groups, _MATCH_TYPES, *match_cols)
            ),
        ]
        return pa.concat_tables(results, promote_options="default")

    def merge(self, parcels: pa.Table) -> pa.Table:
        """Merge each document's matches into spans. All windows of a segment overlap."""
        doc_ids, segment_starts, origins, low, high = postings.unpack_entries(
            parcels, **_MATCH_TYPES
        )
        unique_doc_ids, rows = np.unique(doc_ids, return_inverse=True)
        order = np.argsort(rows << 32 | origins)
        run_starts, run_lengths = runs(rows[order], origins[order])
        low = np.minimum.reduceat(low[order], run_starts).repeat(run_lengths)
        high = np.maximum.reduceat(high[order], run_starts).repeat(run_lengths)
        segment_starts = (rows << 32 | segment_starts)[order]
        starts = np.sort((segment_starts + low)[high >= 0])
        ends = np.sort((segment_starts + high + self.min_bytes)[high >= 0])
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        starts = starts[is_gap[:-1]]
        ends = ends[is_gap[1:]]
        run_starts, counts = runs(starts >> 32)
        bounds = starts.astype(np.int32), ends.astype(np.int32)
        span_structs = pc.make_struct(*bounds, field_names=["start", "end"])
        spans = to_list_array(span_structs, lengths_to_offsets(counts))
        return pa.table(
            {"doc_id": unique_doc_ids[starts[run_starts] >> 32], "spans": spans}
        )

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor (minimizer hash) of the window at each position."""
        anchors = np.zeros(len(data), np.uint64)
        for start in range(0, len(data) - self.min_bytes + 1, _HASH_BATCH_SIZE):
            hashes = mix(data[start : start + _HASH_BATCH_SIZE + self.min_bytes - 1])
            steps = _doubling_steps(self.min_bytes // 2)
            for step, factor in zip(steps, mix(np.arange(len(steps))) | 1):
                hashes = hashes[:-step] * factor + hashes[step:]
            for step in _doubling_steps(self.span):
                hashes = np.minimum(hashes[:-step], hashes[step:])
            anchors[start : start + len(hashes)] = hashes
        return anchors

    def _segments(self, texts: ByteStrings) -> tuple[np.ndarray, ...]:
        """Return each segment's start, window count and anchor, and each text's segment count."""
        anchors = self._anchors(texts.data)
        is_boundary = np.zeros(len(anchors) + 1, bool)
        is_boundary[1:-1] = anchors[1:] != anchors[:-1]
        window_limits = np.maximum(
            texts.offsets[1:] - self.min_bytes + 1, texts.offsets[:-1]
        )
        is_boundary[texts.offsets] = is_boundary[window_limits] = True
        bounds = np.flatnonzero(is_boundary)
        split_counts = (np.diff(bounds) - 1) // self.span
        is_boundary[
            np.repeat(bounds[:-1], split_counts)
            + concat_ranges(1, split_counts) * self.span
        ] = True
        bounds = np.flatnonzero(is_boundary)
        first_segments = np.searchsorted(bounds, texts.offsets[:-1])
        counts = np.searchsorted(bounds, window_limits) - first_segments
        segment_indices = concat_ranges(first_segments, counts)
        starts = bounds[segment_indices]
        return (
            starts,
            bounds[segment_indices + 1] - starts,
            mix(anchors[starts]),
            counts,
        )

    def _seen_earlier(
        self,
        phrases: pa.Array,
        phrase_ids: np.ndarray,
        doc_ids: np.ndarray,
        keys: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        """Flag windows found in an earlier document. Rows must be sorted by phrase and document."""
        _, key_ids = np.unique(keys, return_inverse=True)
        earliest = np.full(len(keys), _NO_DOC_ID)
        latest = np.full(len(keys), ~_NO_DOC_ID)
        np.minimum.at(earliest, key_ids, doc_ids)
        np.maximum.at(latest, key_ids, doc_ids)
        is_query = doc_ids > earliest[key_ids]
        seen = is_query.repeat(window_counts)
        if not is_query.any():
            return seen

        sources, _ = runs(phrase_ids)
        sources = sources[doc_ids[sources] < latest[key_ids[sources]]]
        text = ByteStrings.of(phrases.take(phrase_ids[sources]))
        suffixes = suffix_array(text)
        first_doc_ids = self._first_owners(text, suffixes, doc_ids[sources])
        query_phrase_ids, pattern_ids = np.unique(
            phrase_ids[is_query], return_inverse=True
        )
        patterns = ByteStrings.of(phrases.take(query_phrase_ids))
        lengths, positions = RunIndex(text, suffixes).matching_statistics(patterns)

        offsets = concat_ranges(patterns.offsets[pattern_ids], window_counts[is_query])
        query_doc_ids = doc_ids[is_query].repeat(window_counts[is_query])
        seen[seen.copy()] = (lengths[offsets] >= self.min_bytes) & (
            first_doc_ids[positions[offsets]] < query_doc_ids
        )
        return seen

    def _first_owners(
        self, text: ByteStrings, suffixes: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Return the smallest document id containing the window at each indexed position."""
        window_counts = text.lengths - self.min_bytes + 1
        first_doc_ids = np.full(len(suffixes), _NO_DOC_ID)
        first_doc_ids[concat_ranges(text.offsets[:-1], window_counts)] = doc_ids.repeat(
            window_counts
        )
        differs = (
            common_prefix_length(text, suffixes[:-1], suffixes[1:], self.min_bytes)
            < self.min_bytes
        )
        run_starts, sizes = runs(lengths_to_offsets(differs))
        repeated = suffixes[concat_ranges(run_starts[sizes > 1], sizes[sizes > 1])]
        sizes = sizes[sizes > 1]
        min_doc_ids = np.minimum.reduceat(
            first_doc_ids[repeated], lengths_to_offsets(sizes)[:-1]
        )
        first_doc_ids[repeated] = min_doc_ids.repeat(sizes)
        return first_doc_ids


def find_shared_anchors(
    parcels: pa.Table, num_groups: int, hot_threshold: int
) -> pa.Table:
    """Find anchors shared across documents, flagging those seen over ``hot_threshold`` times."""
    keys, doc_ids, is_hot, segment_ids = postings.unpack_entries(
        parcels, key=np.uint32, doc=np.int64, crowded=bool, number=np.int32
    )
    entries, lengths, is_hot_key = postings.shared(keys, doc_ids, is_hot)
    is_hot = np.repeat(is_hot_key | (lengths > hot_threshold), lengths)
    return pa.table(
        _pack_by_hash(
            mix(doc_ids[entries]),
            num_groups,
            _SHARED_ANCHOR_TYPES,
            doc_ids[entries],
            segment_ids[entries],
            is_hot,
        )
    )


def stretches(parcels: pa.Table) -> pa.Table:
    """Run-length encode each document's shared segments as (first index, length, hot-key flag)."""
    doc_ids, segment_ids, is_hot = postings.unpack_entries(
        parcels, **_SHARED_ANCHOR_TYPES
    )
    order = np.lexsort((segment_ids, doc_ids))
    doc_ids = doc_ids[order]
    segment_ids = segment_ids[order]
    is_hot = is_hot[order]
    run_starts, run_lengths = runs(
        doc_ids, segment_ids - np.arange(len(doc_ids)), is_hot
    )
    triples = np.column_stack(
        [segment_ids[run_starts], run_lengths, is_hot[run_starts]]
    ).astype(np.int32)
    rows, counts = runs(doc_ids[run_starts])
    return pa.table(
        {
            "doc_id": doc_ids[run_starts[rows]],
            "segments": np.add.reduceat(run_lengths, rows),
            "stretches": to_binary_array(
                triples.ravel(), 3 * lengths_to_offsets(counts)
            ),
        }
    )


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that grow a window from one position to ``width`` by repeated doubling."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _pack_by_hash(
    hashes: np.ndarray, num_groups: int, dtypes: dict, *columns: np.ndarray
) -> pa.RecordBatch:
    typed_columns = {
        name: values if isinstance(values, pa.Array) else values.astype(dtype)
        for (name, dtype), values in zip(dtypes.items(), columns, strict=True)
    }
    return postings.pack_by_group(
        postings.hash_to_group(hashes, num_groups), **typed_columns
    )
