"""Vectorized NumPy helpers for processing a batch of texts without looping over words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 20x the size of the text, so batches are split at this many bytes.
SLICE_BYTES = 4 << 20

ASCII_SPACE = b" \t\n\v\f\r"

# SplitMix64 constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Hash integers to uniformly distributed 64-bit values with the bijective SplitMix64 mixer."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _HASH_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _HASH_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of integers from 0 to 2**31; several times faster than NumPy's."""
    packed = keys.astype(np.int64) << 32 | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at ``offsets``."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from ``values``, split at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets).cast(pa.int32()), values)


def iter_row_slices(
    *columns: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive row slices of about ``max_bytes`` of text, without splitting any text."""
    row_sizes = sum(
        pc.binary_length(column).fill_null(0).to_numpy() + 1 for column in columns
    )
    for start, count in zip(*runs(lengths_to_offsets(row_sizes)[:-1] // max_bytes)):
        yield slice(start, start + count)


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches to limit each one's ``text`` column to about ``max_bytes``."""
    for batch in batches:
        for row_slice in iter_row_slices(batch["text"], max_bytes=max_bytes):
            yield batch[row_slice]


class ByteStrings:
    """Strings in one contiguous buffer; string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray) -> None:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self.data = padded[:-8]
        self.offsets = offsets
        self.lengths = np.diff(offsets)
        # Sliding-window view of the 8 bytes starting at each position, as a little-endian uint64.
        self.octets = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    @classmethod
    def of(cls, strings: pa.Array) -> ByteStrings:
        """Build an instance from an Arrow string or binary array, treating nulls as empty."""
        filled = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data = filled.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[filled.offset :][
            : len(filled) + 1
        ]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract the given byte spans as an Arrow binary array."""
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of each of the given byte spans."""
        first_blocks = self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix(first_blocks + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
        long_spans = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_spans] - 1) >> 3
        span_indices = np.repeat(long_spans, extra_block_counts)
        block_offsets = concat_ranges(1, extra_block_counts) << 3
        blocks = self.octets[starts[span_indices] + block_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[span_indices] - block_offsets, 8)]
        np.add.at(
            hashes,
            span_indices,
            mix(blocks + block_offsets.astype(np.uint64) * _HASH_MULTIPLIERS[0]),
        )
        return hashes

    def words(
        self, separators: bytes = ASCII_SPACE
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize on ``separators``; return word starts, word lengths and word counts per string."""
        lookup_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.tobytes().translate(lookup_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(is_word_byte > continues_word[:-1])
        last_indices = np.flatnonzero(is_word_byte > continues_word[1:])
        return (
            starts,
            last_indices + 1 - starts,
            np.diff(np.searchsorted(starts, self.offsets)),
        )
