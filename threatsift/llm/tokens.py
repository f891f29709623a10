"""Map-side tokenization and token counting with a two-tier pre-token lookup.

A BPE tokenizer splits text into pre-tokens (roughly words) and encodes each independently.
Frequent pre-tokens are encoded once and broadcast in a fixed-size table. Workers encode the rest
on demand and store them in a bounded cache. No shuffle is required.
"""

from __future__ import annotations

import json
import os
import string
import zlib
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from threatsift.llm.arrays import (
    ASCII_SPACE,
    ByteStrings,
    lengths_to_offsets,
    concat_ranges,
    iter_row_slices,
)

# Split pattern used by tokenizers that mark word endings and discard whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Normalizers that need no context across a boundary where whitespace or punctuation begins.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_MAX_SAMPLED_TEXT_LENGTH = 16 << 10
_MAX_FREQUENT_PRE_TOKEN_LENGTH = 32
_ENCODE_BATCH_SIZE = 256
_BYTES_PER_BATCH = 1 << 19


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_guaranteed_boundaries(definition: dict) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs that always have a pre-token boundary between them.

    The two standard patterns split before whitespace that follows non-whitespace, and before
    punctuation that follows a letter or digit. A span between two such boundaries may contain
    several pre-tokens and is looked up as a unit. Other tokenizers have no guaranteed boundaries,
    so texts are passed to the library unsplit.
    """
    is_boundary = np.zeros((256, 256), bool)
    added_tokens = definition.get("added_tokens") or []
    flags = "lstrip", "rstrip", "single_word", "normalized"
    if _has_standard_splitting(definition) and not any(
        token[flag] for token in added_tokens for flag in flags
    ):
        spaces = (chr(code) for code in range(0x3001) if chr(code).isspace())
        is_boundary[:, list(ASCII_SPACE)] = True
        is_boundary[[space.encode()[-1] for space in spaces]] = False
        alphanumeric = (string.ascii_letters + string.digits).encode()
        is_boundary[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = (
            True
        )
        for token in added_tokens:
            for pair in pairwise(token["content"].encode()):
                is_boundary[pair] = False
    return is_boundary


def _has_standard_splitting(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    pre_tokenizers = [
        {key: value for key, value in step.items() if key != "trim_offsets"}
        for step in get_steps("pre_tokenizer", "pretokenizers")
    ]
    byte_level = {"type": "ByteLevel", "add_prefix_space": False}
    word_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
    }
    standard_configs = (
        [byte_level | {"use_regex": True}],
        [word_split | {"invert": True}, byte_level | {"use_regex": False}],
    )
    is_local = all(
        step in _LOCAL_NORMALIZERS for step in get_steps("normalizer", "normalizers")
    )
    return (
        pre_tokenizers in standard_configs
        and is_local
        and not definition["model"].get("dropout")
    )


class _HashTable:
    """Direct-mapped table from a pre-token's 64-bit hash to the offset and count of its token ids."""

    def __init__(self, num_slots: int) -> None:
        self._slots = np.zeros(
            num_slots, [("key", np.uint64), ("first", "i4"), ("count", "i4")]
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the entry in each key's slot and the indices of the keys that missed."""
        entries = self._slots.take(self._slot_of(keys))
        return entries, np.flatnonzero(entries["key"] != keys)

    def put(
        self, keys: np.ndarray, offsets: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Insert and return the entries. On a collision, the later entry evicts the earlier one."""
        entries = np.empty(len(keys), self._slots.dtype)
        entries["key"], entries["first"], entries["count"] = keys, offsets, counts
        self._slots[self._slot_of(keys)] = entries
        return entries

    def _slot_of(self, keys: np.ndarray) -> np.ndarray:
        return ((keys >> 32) * np.uint64(len(self._slots)) >> 32).view(np.int64)


class Encoder:
    """Token encoder backed by a precomputed table of frequent pre-tokens and a per-worker cache."""

    def __init__(self, settings: Tokenization, sample: pa.Array) -> None:
        definition = Path(settings.path).read_bytes()
        self._definition = zlib.compress(definition, 1)
        self._sure = find_guaranteed_boundaries(json.loads(definition)).T.ravel()
        self._cache_slots = settings.cache_slots
        self._frequent = _HashTable(settings.frequent_slots)

        pre_tokens = self._commonest(sample, settings.frequent_slots // 2)
        tokenizer = self._load()
        ids, counts = _encode_each(tokenizer, pre_tokens)
        self._ids = ids.astype(np.min_scalar_type(max(tokenizer.get_vocab().values())))
        strings = ByteStrings.of(pre_tokens)
        keys = strings.hashes(strings.offsets[:-1], strings.lengths)
        self._frequent.put(keys, lengths_to_offsets(counts)[:-1], counts)
        self._frequent_ids = self._used_ids = len(self._ids)
        self._cache: _HashTable | None = None

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_row_slices(texts, max_bytes=_BYTES_PER_BATCH):
            counts[row_slice] = self._look_up(ByteStrings.of(texts[row_slice]))[1]
        return counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each."""
        ids = [self._ids[:0]]
        counts = np.zeros(len(texts), np.int64)
        for row_slice in iter_row_slices(texts, max_bytes=_BYTES_PER_BATCH):
            entries, counts[row_slice] = self._look_up(ByteStrings.of(texts[row_slice]))
            ids.append(self._ids[concat_ranges(entries["first"], entries["count"])])
        return np.concatenate(ids), counts

    def _commonest(self, sample: pa.Array, top_k: int) -> pa.Array:
        """Return the sample's ``top_k`` most frequent short pre-tokens, by ascending frequency."""
        chunks = []
        for row_slice in iter_row_slices(sample, max_bytes=_BYTES_PER_BATCH):
            texts = ByteStrings.of(sample[row_slice])
            starts, lengths = self._pre_tokens(texts)
            is_short = lengths <= _MAX_FREQUENT_PRE_TOKEN_LENGTH
            chunks.append(texts.cut(starts[is_short], lengths[is_short]))
        strings, counts = pa.chunked_array(chunks, pa.binary()).value_counts().flatten()
        return strings.take(np.argsort(counts.to_numpy())[-top_k:])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(zlib.decompress(self._definition))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _pre_tokens(self, texts: ByteStrings) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._sure[
            texts.data[1:].astype(np.uint16) << 8 | texts.data[:-1]
        ]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return boundaries[:-1], np.diff(boundaries)

    def _look_up(self, texts: ByteStrings) -> tuple[np.ndarray, np.ndarray]:
        if (
            self._cache is None
            or self._used_ids - self._frequent_ids > 4 * self._cache_slots
        ):
            self._cache, self._used_ids = (
                _HashTable(self._cache_slots),
                self._frequent_ids,
            )
        starts, lengths = self._pre_tokens(texts)
        keys = texts.hashes(starts, lengths)
        entries, infrequent = self._frequent.find(keys)
        entries[infrequent], misses = self._cache.find(keys[infrequent])
        misses = infrequent[misses]
        new_keys, first_idx, inverse = np.unique(
            keys[misses], return_index=True, return_inverse=True
        )
        new_idx = misses[first_idx]
        ids, counts = _encode_each(
            self._tokenizer, texts.cut(starts[new_idx], lengths[new_idx])
        )
        id_offsets = self._store(ids) + lengths_to_offsets(counts)[:-1]
        entries[misses] = self._cache.put(new_keys, id_offsets, counts)[inverse]
        token_offsets = lengths_to_offsets(entries["count"])[
            np.searchsorted(starts, texts.offsets)
        ]
        return entries, np.diff(token_offsets)

    def _store(self, ids: np.ndarray) -> int:
        offset, self._used_ids = self._used_ids, self._used_ids + len(ids)
        if self._used_ids >= len(self._ids):
            extra_capacity = np.empty(len(ids) + self._cache_slots, self._ids.dtype)
            self._ids = np.concatenate([self._ids[:offset], extra_capacity])
        self._ids[offset : self._used_ids] = ids
        return offset


class SharedEncoder:
    """Broadcast encoder, deserialized once per worker so its cache persists across batches and tasks.

    A plain broadcast would pickle the class by reference, and executors may not have this package.
    """

    def __init__(self, sc: SparkContext, encoder: Encoder) -> None:
        self._broadcast = sc.broadcast({"packed": cloudpickle.dumps(encoder)})

    @property
    def value(self) -> Encoder:
        """The worker-local encoder, deserialized on first access."""
        state = self._broadcast.value
        if "encoder" not in state:
            state["encoder"] = cloudpickle.loads(state.pop("packed"))
        return state["encoder"]


def _encode_each(
    tokenizer: Tokenizer, strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    ids = [np.zeros(0, np.uint32)]
    counts = [np.zeros(0, np.int64)]
    for batch in batched(strings.cast(pa.string()).to_pylist(), _ENCODE_BATCH_SIZE):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, np.uint32))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return np.concatenate(ids), np.concatenate(counts)


@dataclass(frozen=True)
class Tokenization:
    """Tokenization that matches the ``tokenizers`` library for the JSON definition at ``path``.

    Special tokens in the text are recognised but none are added, and there is no truncation or
    padding. ``path`` is read on the driver. Frequent pre-tokens come from a sample of about
    ``sampled_texts`` texts; the sample size and the two table sizes affect only performance.
    """

    path: str
    sampled_texts: int = 4096
    frequent_slots: int = 1 << 18
    cache_slots: int = 1 << 21

    def encoder(self, docs: DataFrame) -> SharedEncoder:
        """Broadcast an encoder preloaded with the frequent pre-tokens of the ``text`` column."""
        texts = docs.selectExpr("make_valid_utf8(string(text)) AS text")
        sampled = texts.sample(
            min(self.sampled_texts / max(docs.count(), 1), 1.0), seed=0
        )
        sample_table = sampled.filter(
            f"octet_length(text) <= {_MAX_SAMPLED_TEXT_LENGTH}"
        ).toArrow()
        encoder = Encoder(self, sample_table["text"].combine_chunks())
        return SharedEncoder(docs.sparkSession.sparkContext, encoder)

    def count(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``n_tokens`` column. Null and empty texts have 0 tokens.

        Duplicate rows and rows with null ids are kept. Invalid UTF-8 bytes count as U+FFFD. Texts
        are never truncated, and empty input produces empty output.
        """
        encoder = self.encoder(docs)

        @F.arrow_udf("long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(encoder.value.count(texts))

        return docs.withColumn(
            "n_tokens", count_tokens(F.expr("make_valid_utf8(string(text))"))
        )
