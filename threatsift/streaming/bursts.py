"""Streaming detection of bursts of threat-related posts.

Without a watermark, Spark's session windows would rewrite every session in every micro-batch.
Instead, posts are aggregated into tumbling windows (slots) sized to the session gap, and only slots
with new posts are updated. Posts in the same slot always belong to the same burst, so slots can be
merged into bursts at read time.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators.keywords import Keywords, keyword_matches
from threatsift.operators.messages import MESSAGE_KEY
from threatsift.streaming.trackers import upsert_aggregation


def track_bursts(
    fetches_df: DataFrame,
    keywords: Keywords,
    output_dir: str,
    max_gap: timedelta = timedelta(minutes=30),
    min_posts: int = 3,
    interval: str | None = None,
) -> DataFrame:
    """Track per-channel bursts of at least ``min_posts`` keyword matches up to ``max_gap`` apart."""
    gap_micros = max_gap // timedelta(microseconds=1)
    posts_df = (
        keyword_matches(fetches_df, keywords)
        .select(*MESSAGE_KEY, "ts")
        .dropDuplicates()
    )
    slot = F.expr(f"unix_micros(ts) - pmod(unix_micros(ts), {gap_micros + 1}) AS slot")
    slots_df = posts_df.groupBy("channel_id", slot).agg(
        F.expr("min(ts) AS first_ts"),
        F.expr("max(ts) AS last_ts"),
        F.expr("count(*) AS posts"),
    )
    stored_slots_df = upsert_aggregation(
        slots_df, ["channel_id", "slot"], output_dir, interval
    )
    return _merge_sessions(stored_slots_df, gap_micros).filter(f"posts >= {min_posts}")


def _merge_sessions(slots_df: DataFrame, gap_micros: int) -> DataFrame:
    """Merge slots into sessions. Window partitions are bounded by time span, not post volume."""
    window_spec = "OVER (PARTITION BY channel_id ORDER BY slot)"
    within_gap = f"unix_micros(first_ts) - unix_micros(lag(last_ts) {window_spec}) <= {gap_micros}"
    return (
        slots_df.selectExpr("*", f"IF({within_gap}, NULL, first_ts) AS opening")
        .selectExpr("*", f"max(opening) {window_spec} AS burst_start")
        .groupBy("channel_id", "burst_start")
        .agg(F.expr("max(last_ts) AS burst_end"), F.expr("sum(posts) AS posts"))
    )
