import random
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import corpus
from threatsift.llm import queries, stages
from threatsift.llm.packing import SequenceLimits, Packer, build_piece_manifest, place
from threatsift.llm.tables import read_table
from threatsift.llm.tokens import Tokenization, tokenizer_file


@pytest.fixture(scope="module")
def tokenization():
    return Tokenization(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def encode(tokenization):
    tokenizer = Tokenizer.from_file(tokenization.path)
    return cache(
        lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    )


def unpack_sequences(sequences_df, limits):
    """Validate each sequence's layout and count tokens by (doc_id, position, token ID, loss mask)."""
    tokens = Counter()
    for row in corpus.collect_by_id(sequences_df, "sequence_id").values():
        token_ids = np.frombuffer(row["token_ids"], "<u4").tolist()
        offset = 0
        assert (
            len(token_ids) <= limits.tokens and len(row["segments"]) <= limits.segments
        )
        over_loss_limit = (
            sum(piece["loss_tokens"] for piece in row["segments"]) > limits.loss_tokens
        )
        assert row["over_loss_limit"] == over_loss_limit and (
            len(row["segments"]) == 1 or not over_loss_limit
        )
        for piece in row["segments"]:
            assert piece["offset"] == offset
            context_length = piece["length"] - piece["loss_tokens"]
            for pos in range(piece["length"]):
                tokens[
                    piece["doc_id"],
                    piece["start"] + pos,
                    token_ids[offset + pos],
                    pos >= context_length,
                ] += 1
            offset += piece["length"]
        assert offset == len(token_ids)
    return tokens


def test_packing_preserves_all_tokens_with_little_padding(spark, tokenization, encode):
    rows = [
        *corpus.generate_texts_with_duplicates().items(),
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
    ]
    sequences_df = Packer(tokenization, end_id=1).sequences(
        corpus.documents(spark, rows)
    )
    assert "Exchange" not in corpus.get_executed_plan(sequences_df)
    expected = Counter(
        (doc_id, pos, token, True)
        for doc_id, text in rows
        for pos, token in enumerate([*encode(text), 1])
    )
    assert unpack_sequences(sequences_df, SequenceLimits()) == expected
    assert expected.total() / (2048 * sequences_df.count()) > 0.98


def test_instruction_packing_respects_token_segment_and_loss_limits(
    spark, tokenization, encode
):
    rng = random.Random(0)
    limits = SequenceLimits(tokens=128, segments=4, loss_tokens=40)
    rows = [
        (
            i,
            corpus.generate_text(rng, rng.choice([0, 2, 20, 70])) or None,
            corpus.generate_text(rng, rng.randrange(20)),
        )
        for i in range(300)
    ]
    examples_df = spark.createDataFrame(
        rows, "doc_id long, question string, text string"
    ).coalesce(1)
    sequences_df = Packer(tokenization, 1, limits).sequences(
        examples_df, prompt="question"
    )
    token_ids = {
        doc_id: [*encode(prompt), *encode(text), 1] for doc_id, prompt, text in rows
    }
    actual = unpack_sequences(sequences_df, limits)
    assert all(token_ids[doc_id][pos] == token for doc_id, pos, token, _ in actual)
    assert Counter(record[:2] for record in actual.elements() if record[3]) == Counter(
        (doc_id, pos)
        for doc_id, prompt, _ in rows
        for pos in range(len(encode(prompt)), len(token_ids[doc_id]))
    )
    manifest = build_piece_manifest(sequences_df).collect()
    assert_context_preserved(manifest, limits)
    assert any(piece.over_loss_limit for piece in manifest) and len(manifest) > len(
        rows
    )


def assert_context_preserved(manifest, limits):
    for piece in manifest:
        if piece.doc_tokens <= limits.tokens:
            assert piece.length == piece.doc_tokens
        else:
            assert piece.length == min(piece.start + piece.length, limits.tokens)
            assert 0 < piece.loss_tokens <= min(limits.loss_tokens, limits.tokens / 2)


def test_packed_conversations_train_on_each_reply_once_within_limits(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    limits = queries.CHAT_LIMITS
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.CHAT_TOKENIZER))
    history = defaultdict(str)
    turn_counts = Counter()
    total_tokens = {}
    expected_loss_tokens = Counter()
    for turn in read_table(spark, data_dir, "conversations").orderBy("turn").collect():
        prompt = f"{history[turn.conv_id]}<|im_start|>{turn.role}\n"
        reply = (turn.text or "").replace("<|", "<\\|") + "<|im_end|>"
        history[turn.conv_id] = f"{prompt}{reply}\n"
        turn_counts[turn.conv_id] += 1
        if turn.role == "assistant":
            example_key = turn.conv_id, turn_counts[turn.conv_id]
            expected_loss_tokens[example_key] = len(tokenizer.encode(reply)) + 1
            total_tokens[example_key] = (
                len(tokenizer.encode(prompt)) + expected_loss_tokens[example_key]
            )

    manifest = queries.packed_conversations(spark, data_dir).collect()
    actual_loss_tokens = Counter()
    sequence_usage = Counter()
    assert_context_preserved(manifest, limits)
    for piece in manifest:
        assert piece.doc_tokens == total_tokens[piece.conv_id, piece.n_turns]
        assert 0 < piece.loss_tokens < piece.length
        actual_loss_tokens[piece.conv_id, piece.n_turns] += piece.loss_tokens
        usage = (
            astuple(limits)
            if piece.over_loss_limit
            else (piece.length, 1, piece.loss_tokens)
        )
        sequence_usage[piece.sequence_id] += np.array(usage)
    assert actual_loss_tokens == expected_loss_tokens
    utilization = np.array(list(sequence_usage.values())) / astuple(limits)
    assert utilization.max() <= 1 and utilization.max(axis=1).mean() > 0.95
    token_bound_fraction, _, loss_bound_fraction = (utilization > 0.98).mean(axis=0)
    assert min(token_bound_fraction, loss_bound_fraction) > 0.1


@pytest.mark.parametrize("words, count", [(range(17), 20_000), ([1_100], 900)])
def test_short_and_long_documents_pack_with_little_padding(
    spark, tokenization, words, count
):
    texts = {doc_id: "the " * words[doc_id % len(words)] for doc_id in range(count)}
    manifest = stages.pack(
        spark, corpus.documents(spark, texts, partitions=1), ""
    ).collect()
    end_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(manifest, key=lambda piece: piece.start):
        assert piece.start == end_offsets[piece.doc_id]
        end_offsets[piece.doc_id] += piece.length
        sequence_lengths[piece.sequence_id] += piece.length
    assert end_offsets == {
        doc_id: len(text.split()) + 1 for doc_id, text in texts.items()
    }
    assert (
        max(sequence_lengths.values()) == 2048
        and sequence_lengths.total() / (2048 * len(sequence_lengths)) > 0.98
    )


def test_manifest_has_checksum_of_each_piece(spark, tokenization, encode):
    texts = {1: corpus.generate_text(random.Random(0), 2000), 2: None, 3: "short"}
    manifest = build_piece_manifest(
        Packer(tokenization, 1).sequences(corpus.documents(spark, texts))
    ).collect()
    for row in manifest:
        token_ids = np.array([*encode(texts[row.doc_id]), 1], "<u4")
        assert row.doc_tokens == len(token_ids)
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.start : row.start + row.length]
        )
    assert len(manifest) > len(texts)


def test_items_with_complementary_demands_share_a_bin():
    demands = np.array([[7, 3]] * 5 + [[3, 7]] * 5 + [[3, 3]] * 3)
    assert len(place(demands, np.array([10, 10]))) == 6


def test_bin_packing_matches_reference_dot_product_heuristic():
    capacity = np.array([64, 4, 32])
    demands = np.random.default_rng(0).integers(1, [40, 2, 20], size=(300, 3))
    weights = demands.sum(axis=0) / capacity**3
    unassigned = sorted(demands.tolist())
    for bin_items in place(demands, capacity):
        free_capacity, expected = capacity.copy(), []
        while candidates := [
            demand for demand in unassigned if (demand <= free_capacity).all()
        ]:
            expected.append(
                max(
                    candidates,
                    key=lambda demand: (weights * free_capacity * demand).sum(),
                )
            )
            unassigned.remove(expected[-1])
            free_capacity -= expected[-1]
        assert demands[bin_items].tolist() == expected
    assert not unassigned


def test_duplicates_share_a_bin_only_when_nothing_else_fits():
    sizes = (
        np.random.default_rng(0)
        .lognormal(5, 1, size=(600, 1))
        .clip(1, 2048)
        .astype(int)
    )
    group_ids = np.arange(600).repeat(3).tolist()
    bins = place(sizes.repeat(3, axis=0), np.array([2048]), group_ids)
    assert (
        sum(
            len({group_ids[item] for item in bin_items}) < len(bin_items)
            for bin_items in bins
        )
        <= 3
    )
    assert len(place(np.ones((30, 1), int), np.array([10]), ["same"] * 30)) == 3


def test_empty_input_returns_no_sequences(spark, tokenization):
    assert Packer(tokenization, 1).sequences(corpus.documents(spark, {})).count() == 0
