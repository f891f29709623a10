"""Activity metrics over time for the channels, senders, texts and keywords in the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.levels import is_high
from threatsift.functions.text import clean_text
from threatsift.functions.times import utc_day, utc_week
from threatsift.operators.keywords import Keywords, with_keywords_found, with_match_flag
from threatsift.operators.messages import (
    get_latest_fetches,
    get_latest_matches,
    score_latest_fetches,
)
from threatsift.operators.ordering import rank_top_n, top_per_group
from threatsift.operators.scoring import Scorer
from threatsift.operators.tfidf import count_terms, remove_stop_words
from threatsift.sources.scratch import materialize


def find_spike_days(
    fetches: DataFrame,
    keywords: Keywords,
    scorer: Scorer,
    min_high: int = 3,
    factor: float = 3,
) -> DataFrame:
    """Find days when a channel's high-threat count exceeds ``factor`` times its baseline.

    The baseline is the daily mean over the previous seven days.
    """
    matches = score_latest_fetches(fetches, keywords, scorer, "ts").filter("is_match")
    threats = matches.filter(is_high("compound"))
    daily = threats.groupBy("channel_id", utc_day("ts").alias("day")).agg(
        F.expr("count(*) AS high")
    )
    prev_week_window = "PARTITION BY channel_id ORDER BY unix_date(day) RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING"
    with_baseline = daily.selectExpr(
        "*", f"nvl(sum(high) OVER ({prev_week_window}), 0) AS previous_week"
    )
    return with_baseline.filter(
        f"high >= {min_high} AND 7 * high > {factor} * previous_week"
    )


def sender_profiles(
    fetches: DataFrame, keywords: Keywords, scorer: Scorer
) -> DataFrame:
    """Aggregate keyword matches per known sender: volume, high threats, reach and main channel."""
    per_channel = (
        score_latest_fetches(fetches, keywords, scorer, "ts", "sender_id")
        .filter("is_match AND sender_id != 0")
        .groupBy("sender_id", "channel_id")
        .agg(
            F.expr("count(*) AS posts"),
            F.count_if(is_high("compound")).alias("high"),
            F.expr("min(ts) AS first_seen"),
            F.expr("max(ts) AS last_seen"),
        )
    )
    return per_channel.groupBy("sender_id").agg(
        F.expr("sum(posts) AS messages"),
        F.expr("sum(high) AS high"),
        F.expr("count(*) AS channels"),
        F.expr("min(struct(-posts, channel_id)).channel_id AS main_channel_id"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
    )


def keyword_trends(fetches: DataFrame, keywords: Keywords) -> DataFrame:
    """Count messages, channels, sole matches and previous-week messages per keyword and week."""
    with_keywords = with_keywords_found(fetches, keywords)
    latest = get_latest_fetches(with_keywords, utc_week("ts").alias("week"), "found")
    weekly = (
        latest.withColumn("keyword", F.explode("found"))
        .groupBy("keyword", "week")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT channel_id) AS channels"),
            F.expr("count_if(size(found) = 1) AS sole_matches"),
        )
    )
    prev_week_window = "PARTITION BY keyword ORDER BY unix_date(week) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING"
    return weekly.selectExpr(
        "*", f"nvl(sum(messages) OVER ({prev_week_window}), 0) AS previous_messages"
    )


def suggest_keywords(
    fetches: DataFrame,
    keywords: Keywords,
    stop_words: DataFrame,
    min_matched: int = 5,
    limit: int = 100,
) -> DataFrame:
    """Suggest terms that mostly co-occur with a keyword but also appear in unmatched messages."""
    flagged = with_match_flag(fetches, keywords)
    latest = get_latest_fetches(
        flagged, "is_match", clean_text("text").alias("clean_text")
    )
    term_counts = (
        remove_stop_words(count_terms(latest, marked="is_match"), stop_words)
        .selectExpr(
            "term", "marked_count AS matched", "doc_count - marked_count AS missed"
        )
        .filter(f"term IS NOT NULL AND matched >= {min_matched} AND missed > 0")
        .withColumn("share", F.expr("matched / (matched + missed)"))
    )
    return rank_top_n(term_counts, ["-share", "-matched", "term"], limit)


def repost_origins(fetches: DataFrame, keywords: Keywords) -> DataFrame:
    """Find the origin and spread of keyword matches reposted across channels, by cleaned text."""
    posts = get_latest_matches(
        fetches, keywords, "ts", clean_text("text").alias("clean_text")
    )
    per_channel = materialize(
        posts.filter("clean_text != ''")
        .groupBy("clean_text", "channel_id")
        .agg(
            F.expr("min(struct(ts, channel_id, message_id)) AS debut"),
            F.expr("count(*) AS messages"),
            F.expr("max(ts) AS last_seen"),
        )
    )
    per_text = per_channel.groupBy("clean_text").agg(
        F.expr("min(debut) AS origin"),
        F.expr("sum(messages) AS messages"),
        F.expr("count(*) AS channels"),
        F.expr("max(last_seen) AS last_seen"),
    )
    earliest_two = top_per_group(
        per_channel, ["clean_text"], ["debut"], 2, "place", "channel_id"
    )
    first_repost = earliest_two.filter("place = 2").selectExpr(
        "clean_text", "debut.ts AS spread_at"
    )
    return (
        per_text.filter("channels > 1")
        .join(first_repost, "clean_text")
        .selectExpr(
            "origin.channel_id",
            "origin.message_id",
            "clean_text",
            "messages",
            "channels",
            "origin.ts AS first_seen",
            "last_seen",
            "(unix_micros(spread_at) - unix_micros(origin.ts)) DIV 1000000 AS seconds_to_spread",
        )
    )


def title_history(fetches: DataFrame) -> DataFrame:
    """Build the title history (SCD Type 2) of each channel, numbered by ``version``."""
    polls = fetches.groupBy("channel_id", F.col("fetched_at").alias("valid_from")).agg(
        F.expr("max_by(channel_title, message_id) AS channel_title"),
        F.expr("1L AS polls"),
    )
    # Pre-aggregate by day so the per-channel window has one row per day or rename, not per poll.
    daily = _merge_periods(
        polls.withColumn("day", utc_day("valid_from")), "channel_id", "day"
    )
    return _merge_periods(daily, "channel_id").selectExpr(
        "channel_id",
        "CAST(version AS INT) AS version",
        "channel_title",
        "valid_from",
        "lead(valid_from) OVER (PARTITION BY channel_id ORDER BY valid_from) AS valid_to",
        "polls",
    )


def _merge_periods(periods: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive periods with the same title within each group."""
    window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY valid_from)"
    title_changed = (
        f"struct(channel_title) IS DISTINCT FROM lag(struct(channel_title)) {window}"
    )
    return (
        periods.withColumn("is_renamed", F.expr(title_changed))
        .withColumn("version", F.expr(f"count_if(is_renamed) {window}"))
        .groupBy(*keys, "version", "channel_title")
        .agg(F.expr("min(valid_from) AS valid_from"), F.expr("sum(polls) AS polls"))
    )
