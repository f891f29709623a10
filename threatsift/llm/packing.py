"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic (Panigrahy et al., 2011): among the pieces
that fit the current sequence, pick the one whose demand best matches the remaining capacity. Each
task packs its own examples, one bounded pool at a time, so token ids are never shuffled.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    to_binary_array,
    to_list_array,
    mix,
    lengths_to_offsets,
    iter_row_slices,
)
from threatsift.llm.tokens import Encoder, Tokenization

_SEGMENT_FIELDS = ("start", "length", "loss_tokens", "doc_tokens", "offset")
# Sequences below this fill ratio on every limit are repacked with the next pool.
_MIN_FILL_RATIO = 0.99
_MAX_CARRIED_SEQUENCES = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence.

    By default only the token limit is binding, so the other limits never force padding.
    """

    tokens: int = 2048
    segments: int = 2048
    loss_tokens: int = 2048

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be positive")


class _Piece(NamedTuple):
    key: tuple[int | None, ...]
    start: int
    length: int
    loss_tokens: int
    doc_tokens: int
    ids: np.ndarray

    def part(self, start: int, end: int) -> _Piece:
        loss_tokens = max(end - max(start, self.length - self.loss_tokens), 0)
        return self._replace(
            start=self.start + start,
            length=end - start,
            loss_tokens=loss_tokens,
            ids=self.ids[start:end],
        )


def place(
    demands: np.ndarray,
    capacity: np.ndarray,
    group_keys: Sequence[Hashable] | None = None,
) -> list[list[int]]:
    """Assign items, the rows of ``demands``, to bins. Each item must fit in an empty bin.

    Resources are weighted by total demand, so the scarcest one dominates. Dot-product ties go to
    the smaller demand, and equal demands are taken in a deterministic pseudorandom order. Items
    with equal ``group_keys`` share a bin only if it cannot be filled otherwise.
    """
    unique_demands, item_types = np.unique(demands, axis=0, return_inverse=True)
    queues, group_keys = [deque() for _ in unique_demands], group_keys or range(
        len(demands)
    )
    for item in np.argsort(mix(np.arange(len(demands)))).tolist():
        queues[item_types[item]].append(item)
    type_demands = unique_demands.T.astype(np.float64)
    first_dim_demands = type_demands[0].copy()
    weighted = (
        type_demands * (demands.sum(axis=0) / capacity.astype(np.float64) ** 3)[:, None]
    )

    def find_best_fit(remaining: np.ndarray, excluded: list[int]) -> int | None:
        if count := first_dim_demands.searchsorted(remaining[0], "right"):
            fits = (type_demands[:, :count] <= remaining[:, None]).all(axis=0)
            fits[[item_type for item_type in excluded if item_type < count]] = False
            best = np.where(fits, remaining @ weighted[:, :count], -1).argmax()
            return best if fits[best] else None
        return None

    def fill_bin(
        remaining: np.ndarray, bin_items: list[int], distinct_keys: bool
    ) -> None:
        seen_keys, excluded = set(), []
        while (item_type := find_best_fit(remaining, excluded)) is not None:
            queue = queues[item_type]
            if distinct_keys and group_keys[queue[0]] in seen_keys:
                excluded.append(item_type)
                continue
            bin_items.append(queue.popleft())
            seen_keys.add(group_keys[bin_items[-1]])
            remaining -= type_demands[:, item_type]
            if not queue:
                type_demands[0, item_type] = np.inf

    bins, num_pending = [], len(demands)
    while num_pending:
        remaining, bin_items = capacity.astype(np.float64), []
        fill_bin(remaining, bin_items, distinct_keys=True)
        if (remaining / capacity).min() > 1 - _MIN_FILL_RATIO:
            fill_bin(remaining, bin_items, distinct_keys=False)
        if not bin_items:
            raise ValueError("An item is larger than a bin")
        bins.append(bin_items)
        num_pending -= len(bin_items)
    return bins


@dataclass(frozen=True)
class Packer:
    """Pack examples, each tokenized as an optional prompt followed by ``text`` and ``end_id``.

    Every non-prompt token contributes to the loss exactly once. Null texts and prompts are treated
    as empty, so an example with neither is just ``end_id``. Every row is an example, even with a
    null or duplicate key, and duplicates go into different sequences where possible. Ties are
    broken as in :func:`place`, so results are deterministic. Other columns are ignored, and empty
    input produces empty output.

    Plain documents of any length are split when they exceed a limit, or to fill a sequence that
    would otherwise have over 1% padding. Every token belongs to exactly one piece.

    With prompts, an example that fits in a sequence is never split. If it exceeds the loss limit,
    it gets its own sequence, flagged ``over_loss_limit``. Longer examples use sliding windows, with
    each chunk of text preceded by as much context as fits.
    """

    tokenization: Tokenization
    end_id: int
    limits: SequenceLimits = SequenceLimits()

    def sequences(
        self,
        docs: DataFrame,
        prompt: str | None = None,
        keys: Sequence[str] = ("doc_id",),
    ) -> DataFrame:
        """Return one row per sequence, with a unique ``sequence_id``. ``prompt`` is a column name.

        ``token_ids`` are little-endian unsigned 32-bit integers, without padding. ``segments``
        describes each piece in order: its example's integer ``keys``, its ``start`` within the
        example's ``doc_tokens``, its ``length``, its ``offset`` in the sequence, and its number of
        trailing ``loss_tokens``.
        """
        encoder = self.tokenization.encoder(docs)
        is_plain = prompt is None
        examples = docs.select(
            F.array(*(F.col(key).cast("long") for key in keys)).alias("key"),
            F.make_valid_utf8(
                (docs[prompt] if prompt else F.lit("")).cast("string")
            ).alias("lead"),
            F.expr("make_valid_utf8(string(text)) AS text"),
        )

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            packed = self._pack(self._pools(batches, encoder.value, is_plain), is_plain)
            return (
                _sequences_to_batch(sequences, keys)
                for sequences in packed
                if sequences
            )

        segment_schema = ", ".join(
            f"{field}: long" for field in (*keys, *_SEGMENT_FIELDS)
        )
        # Sort so that a retried task packs the same sequences.
        packed_df = examples.sortWithinPartitions("key", "lead", "text").mapInArrow(
            pack_partition,
            f"token_ids binary, segments array<struct<{segment_schema}>>",
        )
        return packed_df.selectExpr(
            *("monotonically_increasing_id() AS sequence_id", "*"),
            f"segments[0].loss_tokens > {self.limits.loss_tokens} AS over_loss_limit",
        )

    def _pools(
        self, batches: Iterator[pa.RecordBatch], encoder: Encoder, is_plain: bool
    ) -> Iterator[list[_Piece]]:
        def tokenize(texts: pa.Array) -> list[np.ndarray]:
            ids, counts = encoder.encode(texts)
            return np.split(ids, np.cumsum(counts[:-1]))

        def build_example(key: list, prompt: np.ndarray, text: np.ndarray) -> _Piece:
            ids = np.concatenate([prompt, text, eos])
            return _Piece(tuple(key), 0, len(ids), len(text) + 1, len(ids), ids)

        eos = np.array([self.end_id], np.uint32)
        split_example = self._cut if is_plain else self._windows
        for batch in batches:
            for row_slice in iter_row_slices(batch["lead"], batch["text"]):
                keys, prompts, texts = batch[row_slice].columns
                examples = map(
                    build_example, keys.to_pylist(), tokenize(prompts), tokenize(texts)
                )
                yield list(chain.from_iterable(map(split_example, examples)))

    def _cut(self, document: _Piece) -> list[_Piece]:
        step = min(self.limits.tokens, self.limits.loss_tokens)
        length = document.length
        if length <= step:
            return [document]
        return [
            document.part(start, min(start + step, length))
            for start in range(0, length, step)
        ]

    def _windows(self, example: _Piece) -> Iterator[_Piece]:
        max_tokens = self.limits.tokens
        prompt_tokens = example.length - example.loss_tokens
        if example.length <= max_tokens:
            yield example
            return
        stride = min(self.limits.loss_tokens, (max_tokens + 1) // 2)
        for start in range(prompt_tokens, example.length, stride):
            end = min(start + stride, example.length)
            yield example.part(max(end - max_tokens, 0), end)._replace(
                loss_tokens=end - start
            )

    def _pack(
        self, pools: Iterator[list[_Piece]], allow_split: bool
    ) -> Iterator[list[list[_Piece]]]:
        capacity = np.array(astuple(self.limits))
        carryover = []
        finalize = self._topped_up if allow_split else list
        for new_pieces in pools:
            pool = [*chain.from_iterable(carryover), *new_pieces]
            demands = np.array([(piece.length, 1, piece.loss_tokens) for piece in pool])
            demands[demands[:, 2] > self.limits.loss_tokens] = capacity
            bins = place(demands, capacity, [piece[:3] for piece in pool])
            fill_ratios = np.array(
                [(demands[items].sum(axis=0) / capacity).max() for items in bins]
            )
            packed = [
                [pool[item] for item in bins[index]] for index in fill_ratios.argsort()
            ]
            num_underfilled = np.count_nonzero(fill_ratios < _MIN_FILL_RATIO)
            num_carried = min(num_underfilled, _MAX_CARRIED_SEQUENCES)
            carryover = packed[:num_carried]
            yield finalize(packed[num_carried:num_underfilled]) + packed[
                num_underfilled:
            ]
        yield finalize(carryover)

    def _topped_up(self, sequences: list[list[_Piece]]) -> list[list[_Piece]]:
        """Fill the fullest sequences by moving or splitting pieces from the emptiest ones.

        ``sequences`` must hold plain documents and be sorted by ascending fill ratio.
        """
        pending, completed = deque(sequences), []
        max_tokens = min(self.limits.tokens, self.limits.loss_tokens)
        while pending:
            completed.append(target := pending.pop())
            remaining = max_tokens - sum(piece.length for piece in target)
            while pending and remaining and len(target) < self.limits.segments:
                piece = pending[0].pop()
                if piece.length > remaining:
                    pending[0].append(piece.part(remaining, piece.length))
                    piece = piece.part(0, remaining)
                elif not pending[0]:
                    pending.popleft()
                target.append(piece)
                remaining -= piece.length
        return completed


def _sequences_to_batch(
    sequences: list[list[_Piece]], keys: Sequence[str]
) -> pa.RecordBatch:
    piece_keys, *metadata, ids = zip(*chain.from_iterable(sequences))
    counts = np.array([len(sequence) for sequence in sequences])
    segment_offsets = lengths_to_offsets(counts)
    token_offsets = lengths_to_offsets(np.array([len(part) for part in ids]))
    offsets = token_offsets[:-1] - token_offsets[segment_offsets[:-1]].repeat(counts)
    fields = [
        pa.array(values, pa.int64())
        for values in (*zip(*piece_keys), *metadata, offsets)
    ]
    segments = pa.StructArray.from_arrays(fields, [*keys, *_SEGMENT_FIELDS])
    return pa.record_batch(
        {
            "token_ids": to_binary_array(
                np.concatenate(ids, dtype="<u4"), token_offsets[segment_offsets]
            ),
            "segments": to_list_array(segments, segment_offsets),
        }
    )


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return a manifest with one row per packed piece, including the CRC-32 of its token ids."""
    keys = sequences.schema["segments"].dataType.elementType.names[
        : -len(_SEGMENT_FIELDS)
    ]
    ids_expr = "substr(token_ids, int(4 * piece.offset + 1), int(4 * piece.length))"
    explode_expr = f"inline(transform(segments, piece -> struct(piece, crc32({ids_expr}) AS ids_crc32)))"
    pieces = sequences.selectExpr("*", f"{explode_expr} AS (piece, ids_crc32)")
    return pieces.select("*", "piece.*").select(
        *(*keys, "start", "length", "ids_crc32", "doc_tokens"),
        *("sequence_id", "offset", "loss_tokens", "over_loss_limit"),
    )
