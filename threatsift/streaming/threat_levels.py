"""Streaming threat level counts per posting hour, corrected when messages are edited.

An edit must retract the previous version's contribution, which streaming aggregations do not
support. Instead, Spark's state store tracks how each message was last counted, and each micro-batch
applies deltas. State is grouped into pages of consecutive messages, which tend to arrive together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threatsift.functions.levels import (
    LEVEL_COUNT_COLUMNS,
    THREAT_LEVELS,
    collection_level,
)
from threatsift.functions.times import utc_hour
from threatsift.operators.keywords import Keywords, mask_irrelevant
from threatsift.operators.scoring import Scorer
from threatsift.sources.output_tables import KeyedTable
from threatsift.sources.scratch import materialize
from threatsift.streaming.runner import run_stream

_MESSAGES_PER_PAGE = 1_024
# Columns of a page's integer matrix, with one row per message. Level 0 is excluded from the counts.
_ENTRY_FIELDS = ["message_id", "fetched", "hour", "level"]
_PAGE_STATE_SCHEMA = "entries binary"
_DELTA_SCHEMA = "hour long, level long, messages long"
_HOURLY_COUNTS_SCHEMA = (
    "hour_start timestamp, messages long, high long, medium long, low long"
)


def track_hourly_levels(
    fetches_df: DataFrame,
    keywords: Keywords,
    scorer: Scorer,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Update and return hourly level counts for messages whose latest fetch matches a keyword."""
    scored_df = scorer(
        mask_irrelevant(fetches_df, keywords).withColumnRenamed("text", "message")
    )
    level = F.array_position(F.lit(list(THREAT_LEVELS)), collection_level("compound"))
    entries_df = scored_df.select(
        "channel_id",
        F.expr(f"message_id DIV {_MESSAGES_PER_PAGE} AS page"),
        "message_id",
        F.unix_micros("fetched_at").alias("fetched"),
        F.zeroifnull(F.unix_seconds(utc_hour("ts"))).alias("hour"),
        F.zeroifnull(F.when(F.expr("is_match AND ts IS NOT NULL"), level)).alias(
            "level"
        ),
    )
    deltas_df = entries_df.groupBy("channel_id", "page").applyInPandasWithState(
        _update_page_state,
        _DELTA_SCHEMA,
        _PAGE_STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    hourly_table = KeyedTable(
        fetches_df.sparkSession,
        f"{output_dir}/table",
        _HOURLY_COUNTS_SCHEMA,
        ["hour_start"],
    )
    level_exprs = [
        f"IF(level = {n}, messages, 0) AS {column}"
        for n, column in enumerate(LEVEL_COUNT_COLUMNS, 1)
    ]

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.selectExpr(
            "timestamp_seconds(hour) AS hour_start", "messages", *level_exprs
        )
        hourly_deltas_df = materialize(_sum_by_hour(counts_df))
        previous_df = hourly_table.read(before=batch_id).join(
            hourly_deltas_df, "hour_start", "left_semi"
        )
        hourly_table.upsert(
            _sum_by_hour(hourly_deltas_df.unionByName(previous_df)), batch_id
        )

    run_stream(deltas_df, output_dir, commit_batch, interval)
    return hourly_table.read().where("messages > 0")


def _update_page_state(
    _: tuple, arrivals: Iterator[pd.DataFrame], page: GroupState
) -> Iterator[pd.DataFrame]:
    """Store each message's latest fetch and yield additions and retractions by hour and level."""
    stored_entries = np.frombuffer(
        page.get[0] if page.exists else b"", np.int64
    ).reshape(-1, len(_ENTRY_FIELDS))
    for chunk in arrivals:
        entries = np.concatenate(
            [stored_entries, chunk.to_numpy(np.int64)[:, -len(_ENTRY_FIELDS) :]]
        )
        message_id, fetched_at, hour, level = entries.T
        # The sort is stable, so a stored entry takes precedence over an incoming duplicate.
        sort_indices = np.lexsort((-fetched_at, message_id))
        latest_indices = sort_indices[
            np.unique(message_id[sort_indices], return_index=True)[1]
        ]
        delta = np.bincount(latest_indices, minlength=len(entries))
        delta[: len(stored_entries)] -= 1
        stored_entries = entries[latest_indices]
        if (emit_mask := (delta != 0) & (level > 0)).any():
            delta_rows = np.column_stack([hour, level, delta])[emit_mask]
            yield pd.DataFrame(delta_rows, columns=["hour", "level", "messages"])
    page.update((stored_entries.tobytes(),))


def _sum_by_hour(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("hour_start").agg(
        *(
            F.expr(f"sum({column}) AS {column}")
            for column in ("messages", *LEVEL_COUNT_COLUMNS)
        )
    )
