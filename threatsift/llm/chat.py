"""Chat examples by prefix-target expansion, in built-in expressions only.

A turn is written as ``<|im_start|>role``, a line break, its text, ``<|im_end|>`` and a line break.
No text or role can forge these marks: a text gets one more backslash wherever ``<`` is followed by
any backslashes and ``|``, and a role is URL-encoded. Both can be undone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START_TOKEN = "<|im_start|>"
END_TOKEN = "<|im_end|>"


def escape(text: Column) -> Column:
    """The text without any ``<|``, with which every control string starts."""
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """The text as it was before :func:`escape`."""
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted example."""

    def parse(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substr(turn, F.length(role) + 2)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    pattern = F.lit(f"(?s){re.escape(START_TOKEN)}(.*?){re.escape(END_TOKEN)}")
    return F.transform(F.regexp_extract_all(formatted, pattern, 1), parse)


def build_prefix_examples(
    turns: DataFrame,
    trained_role: str = "assistant",
    train_end_mark: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """One example per reply in ``(conv_id, turn, role, text)`` rows, with all turns up to it.

    An example has its ``conv_id``, its ``n_turns``, the formatted ``text``, and a loss mask that
    covers ``loss_length`` code points after the first ``loss_start``: the last reply alone, and
    with ``train_end_mark`` the mark that ends it. With ``keep_unanswered``, a conversation that
    does not end with a reply also yields an example of all its turns, whose mask is empty.

    Turns are ordered by ``turn``, null last, then by role and text. Null texts and roles are
    empty, repeated rows are separate turns, and the rows without a ``conv_id`` form one
    conversation. Other columns are ignored, and an empty table gives no rows. Nothing is truncated,
    so a conversation must fit in a row, as its last example has to; the examples are cut from it
    one at a time, after the shuffle.
    """
    rows = turns.selectExpr(
        "conv_id",
        "turn",
        "nvl(string(role), '') AS role",
        "nvl(string(text), '') AS text",
    )
    order = F.asc_nulls_last("turn"), "role", "text"
    so_far = (
        Window.partitionBy("conv_id")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    head = F.concat(F.lit(START_TOKEN), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    tail = f"{END_TOKEN}\n"
    rendered = rows.withColumns(
        {"head_length": F.length(head), "body_length": F.length(body)}
    )
    length = F.col("head_length") + F.col("body_length") + len(tail)
    placed = rendered.select(
        "conv_id",
        F.row_number().over(so_far).alias("n_turns"),
        F.sum(length).over(so_far).cast("int").alias("end"),
        (F.col("role") == trained_role).alias("is_reply"),
        "body_length",
        F.concat(head, body, F.lit(tail)).alias("formatted"),
    )
    in_order = F.sort_array(F.collect_list(F.struct("n_turns", "formatted")))
    conversations = placed.groupBy("conv_id").agg(
        F.array_join(in_order["formatted"], "").alias("whole"),
        F.collect_list(F.struct("n_turns", "end", "is_reply", "body_length")).alias(
            "cuts"
        ),
        F.max("n_turns").alias("last_turn"),
    )

    def ends_example(cut: Column) -> Column:
        return cut["is_reply"] | (
            F.lit(keep_unanswered) & (cut["n_turns"] == F.col("last_turn"))
        )

    trained = F.col("body_length") + (len(END_TOKEN) if train_end_mark else 0)
    cuts = conversations.select(
        "conv_id", "whole", F.inline(F.filter("cuts", ends_example))
    )
    return cuts.select(
        "conv_id",
        "n_turns",
        F.left("whole", "end").alias("text"),
        (F.col("end") - len(tail) - F.col("body_length")).alias("loss_start"),
        F.when(F.col("is_reply"), trained).otherwise(0).alias("loss_length"),
    )


def split_prompts_and_replies(examples: DataFrame) -> DataFrame:
    """Each example as the ``prompt`` before its loss mask and the ``text`` under it, for packing.

    Both stay escaped. Examples with an empty mask have an empty text.
    """
    return examples.selectExpr(
        "conv_id",
        "n_turns",
        "left(text, loss_start) AS prompt",
        "substr(text, loss_start + 1, loss_length) AS text",
    )


def audit(examples: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its examples, for comparing with the source.

    ``turns_sha256`` covers each turn of the longest example as role, line break, text, line break.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text under all masks, in order.
    ``formatted_chars`` is the length of all ``n_examples``.
    """
    masked = unescape(F.expr("substr(text, loss_start + 1, loss_length)")).alias(
        "masked"
    )
    in_order = F.sort_array(F.collect_list(F.struct("n_turns", masked)))
    gathered = examples.groupBy("conv_id").agg(
        parse_turns(F.max_by("text", "n_turns")).alias("turns"),
        F.array_join(in_order["masked"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    lines = r"array_join(transform(turns, t -> t.role || '\n' || t.text || '\n'), '')"
    return gathered.selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({lines}, 256) AS turns_sha256",
        "bigint(length(trained)) AS loss_chars",
        "sha2(trained, 256) AS loss_sha256",
        "formatted_chars",
        "n_examples",
    )
