"""Find keys, such as n-gram hashes, that occur in multiple documents.

A corpus has about one such entry per word, and the overhead of a Spark row would far exceed an
entry's few bytes. Each batch therefore packs its entries into one row per group for the shuffle,
with NumPy arrays stored in binary columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.llm.arrays import (
    ByteStrings,
    to_binary_array,
    mix,
    lengths_to_offsets,
    runs,
    split_batches,
    stable_argsort,
)

# A key that occurs this often in one batch may be frequent across the corpus, so it is salted.
HOT_KEY_THRESHOLD = 64
MAX_HOT_KEYS = 1 << 20

# Expected number of sampled occurrences of a key that exactly fills one salt bucket.
_SAMPLES_PER_SALT = 64


class HotKeySalts(NamedTuple):
    """Keys too frequent in the corpus for one task, and their salt bucket counts (``lanes``)."""

    keys: np.ndarray = np.zeros(0, np.uint64)
    lanes: np.ndarray = np.zeros(0, np.uint64)

    def lanes_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the number of salt buckets for each key, or 1 if the key is not hot."""
        if not len(self.keys):
            return np.ones(len(keys), np.uint8)
        indices = pc.index_in(pa.array(keys), pa.array(self.keys))
        return pa.array(self.lanes).take(indices).fill_null(1).to_numpy()


def estimate_hot_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], np.ndarray], bucket_size: int
) -> HotKeySalts:
    """Estimate which keys have more than ``bucket_size`` entries in total across all batches.

    Documents are sampled by a hash of ``doc_id``. The estimate only affects how entries are
    partitioned across tasks, not the results.
    """
    sample_interval = max(bucket_size // _SAMPLES_PER_SALT, 1)

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            keys, counts = np.unique(extract_keys(batch["text"]), return_counts=True)
            yield pa.record_batch({"key": keys.view(np.int64), "entries": counts})

    hot_keys = (
        texts.filter(f"pmod(xxhash64(doc_id), {sample_interval}) = 0")
        .mapInArrow(count_keys, "key long, entries long")
        .groupBy("key")
        .agg(
            F.expr(
                f"ceil(sum(entries) * {sample_interval} / {max(bucket_size, 1)}) AS lanes"
            )
        )
        .filter("lanes > 1")
        .orderBy(F.desc("lanes"), "key")
        .limit(MAX_HOT_KEYS)
    )
    return HotKeySalts(
        *(column.to_numpy().view(np.uint64) for column in hot_keys.toArrow().columns)
    )


def packed_schema(*columns: str) -> str:
    """Return the Spark schema for packed rows with the given binary columns."""
    return ", ".join(["group long", *(f"{name} binary" for name in columns)])


def group_count(num_entries: int | None, entries_per_group: int) -> int:
    """Return the number of groups needed to limit each to about ``entries_per_group`` entries."""
    return (num_entries or 0) // entries_per_group + 1


def hash_to_group(hashes: np.ndarray, groups: int) -> np.ndarray:
    """Map each 64-bit hash to a zero-based group id using its upper 32 bits."""
    return ((hashes >> 32) * np.uint64(groups) >> 32).astype(np.int64)


def pack_by_group(
    groups: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Pack entries into one row per group, preserving order. Binary values are concatenated."""
    order = stable_argsort(groups)
    starts, counts = runs(groups[order])
    offsets = lengths_to_offsets(counts)
    packed = {"group": pa.array(groups[order[starts]], pa.int64())}
    for name, values in columns.items():
        if isinstance(values, pa.Array):
            strings = ByteStrings.of(values.take(order))
            packed[name] = to_binary_array(strings.data, strings.offsets[offsets])
        else:
            packed[name] = to_binary_array(values[order], offsets)
    return pa.record_batch(packed)


def unpack_entries(packed_rows: pa.Table, **dtypes: DTypeLike) -> list[np.ndarray]:
    """Unpack the entries of all rows into one array per named column."""
    return [
        np.frombuffer(b"".join(packed_rows[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    ]


def find_batch_hot_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Find the keys that occur at least ``HOT_KEY_THRESHOLD`` times.

    Returns a mask of their entries and the index of each such key's first occurrence.
    """
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[HOT_KEY_THRESHOLD - 1 :]
    hot_keys = np.unique(shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]])
    is_hot = pc.is_in(pa.array(keys), pa.array(hot_keys)).to_numpy(zero_copy_only=False)
    return is_hot, np.flatnonzero(is_hot)[np.unique(keys[is_hot], return_index=True)[1]]


def post(
    keys: np.ndarray,
    doc_ids: np.ndarray,
    groups: int,
    hot_keys: HotKeySalts,
    key_dtype: DTypeLike,
    **columns: np.ndarray,
) -> pa.RecordBatch:
    """Pack ``key``, ``doc``, the hot-key flag ``crowded`` and any extra columns, grouped by key.

    A key that is in ``hot_keys`` or hot in this batch is assumed to be shared, and its entries are
    salted by document id. Other batches cannot see which keys are hot only in this batch, so the
    first entry of each stays unsalted to flag the key as hot in its original group.
    """
    is_hot, first_indices = find_batch_hot_keys(keys)
    is_salted = is_hot.copy()
    is_salted[first_indices] = False
    is_salted |= hot_keys.lanes_of(keys) > 1
    is_hot = is_hot | is_salted
    group_ids = hash_to_group(keys, groups)
    group_ids[is_salted] = hash_to_group(mix(doc_ids[is_salted]), groups)
    return pack_by_group(
        group_ids, key=keys.astype(key_dtype), doc=doc_ids, crowded=is_hot, **columns
    )


def shared(
    keys: np.ndarray, doc_ids: np.ndarray, is_hot: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build one group's posting lists for keys that are hot or occur in multiple documents.

    Returns the concatenated entry indices of the lists, the length of each list, and whether its
    key is hot. Only the lists of non-hot keys are guaranteed to be complete.
    """
    order = np.argsort(keys)
    _, lengths = runs(keys[order])
    order = order[np.repeat(lengths > 1, lengths) | is_hot[order]]
    starts, lengths = runs(keys[order])
    docs = doc_ids[order]
    is_hot_key = np.logical_or.reduceat(is_hot[order], starts)
    is_shared = is_hot_key | (
        np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
    )
    return (
        order[np.repeat(is_shared, lengths)],
        lengths[is_shared],
        is_hot_key[is_shared],
    )
