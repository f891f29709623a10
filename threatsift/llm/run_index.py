"""Run-length BWT index that each task builds over its shard of repetitive text."""

from __future__ import annotations

import numpy as np

from threatsift.llm.arrays import ByteStrings, lengths_to_offsets, runs, stable_argsort

_START_SENTINEL = 256


def suffix_array(text: ByteStrings) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order, the empty suffix first.

    Uses prefix doubling and re-sorts only the suffixes that are still tied.
    """
    rows = np.arange(len(text.data) + 1)
    suffixes = rows.copy()
    rank = rows.copy()
    tied = rows
    depth = 7
    keys = text.octets.byteswap() >> 8 << 8 | np.minimum(rows[::-1], depth).astype(
        np.uint64
    )
    while len(rows):
        order = np.argsort(keys)
        tied = suffixes[rows] = tied[order]
        run_starts, sizes = runs(keys[order])
        rank[tied] = np.repeat(rows[run_starts], sizes)
        still_tied = np.repeat(sizes > 1, sizes)
        rows, tied = rows[still_tied], tied[still_tied]
        keys = rank[tied] << 32 | rank[tied + depth]
        depth *= 2
    return suffixes


def common_prefix_length(
    text: ByteStrings, a: np.ndarray, b: np.ndarray, limit: np.ndarray | int
) -> np.ndarray:
    """Return the common prefix length of the suffixes at ``a`` and ``b``, up to ``limit`` bytes."""
    limit = np.minimum(limit, len(text.data) - np.maximum(a, b))
    lengths = np.zeros(len(a), np.int64)
    active = np.flatnonzero(limit)
    offset = 0
    while len(active):
        difference = text.octets[a[active] + offset] ^ text.octets[b[active] + offset]
        lengths[active] += np.bitwise_count((difference - 1) & ~difference) >> 3
        offset += 8
        active = active[difference == 0]
        active = active[limit[active] > offset]
    return np.minimum(lengths, limit)


class RunIndex:
    """An r-index (Gagie, Navarro and Prezza, JACM 2020) over a non-empty text.

    Stores the runs of the Burrows-Wheeler transform and samples the suffix array only at the first
    and last row of each run. A bit vector marks the rows where runs start.
    """

    def __init__(self, text: ByteStrings, suffixes: np.ndarray) -> None:
        bwt = text.data[suffixes - 1].astype(np.int16)
        bwt[suffixes == 0] = _START_SENTINEL
        run_starts, lengths = runs(bwt)
        self.run_count = len(run_starts)
        self._text = text
        self._symbols = bwt[run_starts]
        self._end_rows = np.stack([run_starts + lengths - 1, run_starts])
        self._end_samples = suffixes[self._end_rows]

        by_symbol = stable_argsort(self._symbols)
        self._backward = 1 - run_starts
        self._backward[by_symbol] += lengths_to_offsets(lengths[by_symbol])[:-1]
        run_keys = self._symbols[by_symbol].astype(np.int64) << 32 | by_symbol
        self._by_symbol = np.concatenate([[-1 << 32], run_keys])

        is_run_start = np.zeros((len(suffixes) // 64 + 1) * 64, bool)
        is_run_start[run_starts] = True
        self._start_bits = np.packbits(is_run_start, bitorder="little").view("<u8")
        self._runs_before = lengths_to_offsets(np.bitwise_count(self._start_bits)) - 1

    def matching_statistics(
        self, patterns: ByteStrings
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and text position of the longest match starting at each pattern byte.

        All patterns are streamed at once, from right to left (Boucher et al., DCC 2021).
        """
        lengths, positions = np.empty((2, len(patterns.data)), np.int32)
        order = np.argsort(-patterns.lengths)
        cursor = patterns.offsets[1:][order]
        row, length = np.zeros((2, len(order)), np.int64)
        position = np.full(len(order), len(self._text.data))
        steps = np.arange(patterns.lengths.max(initial=0))
        for num_active in np.searchsorted(-patterns.lengths[order], -steps):
            cursor = cursor[:num_active] - 1
            row = row[:num_active]
            position = position[:num_active]
            length = length[:num_active]
            symbol = patterns.data[cursor]
            run = self._run_of(row)
            misses = np.flatnonzero(self._symbols[run] != symbol)
            if len(misses):
                run[misses], row[misses], position[misses], length[misses] = (
                    self._nearest_run_end(
                        symbol[misses].astype(np.int64),
                        run[misses],
                        position[misses],
                        length[misses],
                    )
                )
            row += self._backward[run]
            position -= 1
            length += 1
            lengths[cursor], positions[cursor] = length, position
        return lengths, positions

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._start_bits[word_indices] << (~rows & 63).view(np.uint64)
        return self._runs_before[word_indices] + np.bitwise_count(prefix_bits)

    def _nearest_run_end(
        self,
        symbol: np.ndarray,
        run: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Move each match to the previous or next run of ``symbol``, by longest common prefix."""
        # If the symbol is absent from the text, these defaults give length zero after the next step.
        best = np.array([[0], [0], [len(self._text.data)], [-1]])
        successor = np.searchsorted(self._by_symbol, symbol << 32 | run)
        for side, run_key in enumerate(self._by_symbol[[successor - 1, successor]]):
            neighbor = run_key & 0xFFFFFFFF
            sample = self._end_samples[side, neighbor]
            lcp = common_prefix_length(self._text, position, sample, length)
            is_better = (run_key >> 32 == symbol) & (lcp > best[3])
            best = np.where(
                is_better, [neighbor, self._end_rows[side, neighbor], sample, lcp], best
            )
        return best
