"""Attribute stored messages, which have only a channel title, to the channels that posted them.

Joining each message to every channel that ever used its title would be quadratic for common
titles. Instead, each title gets an event timeline, with a start event when a channel adopts the
title and an end event when it drops it. A running count gives the number of channels using the
title at any second. A running XOR of their ids, in which an end event cancels its start event,
gives the channel id whenever that count is one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators.activity import title_history
from threatsift.operators.groups import GroupTable, HotKeys
from threatsift.operators.messages import channel_name
from threatsift.sources.scratch import materialize, materialize_with_count

_LOOKUP_KEYS = ["title", "second"]
_MIN_EPOCH_SECONDS = -(1 << 62)
_SECONDS_PER_DAY = 86_400


def attribute_to_channels(records: DataFrame, fetches: DataFrame) -> DataFrame:
    """Match each dated record to channels with a point-in-time lookup on the lowercased title.

    ``candidates`` counts the channels using the title at that time, falling back to those that
    ever used it. A channel's first title is treated as having no start time. ``status`` is unknown
    for no candidates and ambiguous for several. For exactly one, it is at_time or other_time, and
    ``channel_id`` and ``current_name`` identify the channel.
    """
    periods = materialize(title_history(fetches).select("*", channel_name()))
    rows, row_count = materialize_with_count(
        records.selectExpr(
            "row_id", "lower(channel_name) AS title", "unix_seconds(ts) AS second"
        )
    )
    lookups = GroupTable(
        rows.groupBy(*_LOOKUP_KEYS).count(), _LOOKUP_KEYS, "count", row_count
    )
    matches, match_count = materialize_with_count(_candidates(periods, lookups.table))
    current_names = periods.filter("valid_to IS NULL").selectExpr(
        "channel_id", "channel_name AS current_name"
    )
    enriched = HotKeys.of(matches, match_count, "channel_id").join(
        matches, current_names, ["channel_id"], "left"
    )
    result_cols = ["status", "candidates", "channel_id", "current_name"]
    attributed = lookups.hand_out(rows, enriched, result_cols, "left").select(
        "row_id", *result_cols
    )
    return attributed.fillna({"status": "unknown", "candidates": 0})


def _candidates(periods: DataFrame, lookups: DataFrame) -> DataFrame:
    """Resolve each ``(title, second)`` lookup whose title appears in the title history."""
    periods = periods.withColumn("title", F.lower("channel_name"))
    timeline = _build_title_timeline(periods, lookups)
    all_time_stats = periods.groupBy("title").agg(
        F.expr("count(DISTINCT channel_id) AS ever"),
        F.expr("min(channel_id) AS any_bearer"),
    )
    # Pre-aggregate by day to bound both windows: by the number of days, and by seconds per day.
    day_window = "OVER (PARTITION BY title ORDER BY day)"
    day_start_states = (
        timeline.groupBy("title", "day")
        .agg(F.expr("sum(change) AS change"), F.expr("bit_xor(movers) AS movers"))
        .selectExpr(
            *("title", "day", f"sum(change) {day_window} - change AS bearers_before"),
            f"bit_xor(movers) {day_window} ^ movers AS bearer_before",
        )
        .join(all_time_stats, "title")
    )
    intraday_window = "OVER (PARTITION BY title, day ORDER BY second)"
    states = timeline.join(day_start_states, ["title", "day"]).selectExpr(
        "*",
        f"bearers_before + sum(change) {intraday_window} AS bearers",
        f"bearer_before ^ bit_xor(movers) {intraday_window} AS bearer",
    )
    candidates_expr = "IF(bearers > 0, bearers, ever) AS candidates"
    lookup_states = states.filter("is_asked").selectExpr("*", candidates_expr)
    return lookup_states.selectExpr(
        *(*_LOOKUP_KEYS, "candidates"),
        "IF(candidates > 1, 'ambiguous', IF(bearers > 0, 'at_time', 'other_time')) AS status",
        "IF(candidates > 1, NULL, IF(bearers > 0, bearer, any_bearer)) AS channel_id",
    )


def _build_title_timeline(periods: DataFrame, lookups: DataFrame) -> DataFrame:
    """Aggregate start, end and lookup events per title and second, XORing their channel ids."""

    def ceil_to_second(ts_col: str) -> str:
        return f"(unix_micros({ts_col}) + pmod(-unix_micros({ts_col}), 1000000)) DIV 1000000"

    start_expr = f"IF(version = 1, {_MIN_EPOCH_SECONDS}L, {ceil_to_second('valid_from')}) AS second"
    start_events = periods.selectExpr("title", start_expr, "1 AS change", "channel_id")
    end_events = periods.filter("valid_to IS NOT NULL").selectExpr(
        "title", ceil_to_second("valid_to"), "-1", "channel_id"
    )
    events = start_events.union(end_events).union(
        lookups.selectExpr(*_LOOKUP_KEYS, "0", "0L")
    )
    timeline = events.groupBy(*_LOOKUP_KEYS).agg(
        F.expr("sum(change) AS change"),
        F.expr("bit_xor(channel_id) AS movers"),
        F.expr("bool_or(change = 0) AS is_asked"),
    )
    return materialize(
        timeline.selectExpr("*", f"second DIV {_SECONDS_PER_DAY} AS day")
    )
