"""Indicator analytics over the archive: reach, first and last seen times, and co-occurrence.

Unless noted otherwise, messages are deduplicated to their latest fetch, and an indicator is
identified by its ``kind`` and lowercased ``value``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions import indicators
from threatsift.functions.stix import build_indicator_pattern
from threatsift.functions.times import utc_month
from threatsift.operators.graph import connected_components
from threatsift.operators.groups import HotKeys, with_group_size
from threatsift.operators.messages import MESSAGE_KEY, get_latest_fetches
from threatsift.operators.ordering import top_per_group
from threatsift.sources.scratch import materialize, materialize_with_count

# Indicators posted by more channels than this are too common to be informative.
RARE_MAX_CHANNELS = 20

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def with_indicators(fetches: DataFrame) -> DataFrame:
    """Add an ``indicators`` array of ``(kind, value)`` from the text, keeping duplicates and case."""
    ioc_columns = indicators.extract_collection_iocs("text")
    return (
        fetches.withColumns(ioc_columns)
        .withColumn("indicators", indicators.build_typed_indicators())
        .drop(*ioc_columns)
    )


def extract_sightings(fetches: DataFrame) -> DataFrame:
    """Return one row per message and indicator, with the message ``ts`` and ``occurrences``."""
    latest = get_latest_fetches(with_indicators(fetches), "ts", "indicators")
    exploded = latest.selectExpr(*MESSAGE_KEY, "ts", "inline(indicators)")
    per_message = exploded.groupBy(
        *MESSAGE_KEY, "ts", "kind", F.lower("value").alias("value")
    )
    return per_message.agg(F.expr("count(*) AS occurrences"))


def catalog(fetches: DataFrame) -> DataFrame:
    """Return each indicator's counts, first and last seen times, and first posting channel."""
    per_channel = (
        extract_sightings(fetches)
        .groupBy("kind", "value", "channel_id")
        .agg(
            F.expr("sum(occurrences) AS occurrences"),
            F.expr("count(*) AS messages"),
            *_first_last_seen_aggregates(),
        )
    )
    return per_channel.groupBy("kind", "value").agg(
        F.expr("sum(occurrences) AS occurrences"),
        F.expr("sum(messages) AS messages"),
        F.expr("count(*) AS channels"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(last_seen) AS last_seen"),
        F.expr("min(struct(first_seen, channel_id)).channel_id AS first_channel_id"),
    )


def count_known_sightings(fetches: DataFrame, known_indicators: DataFrame) -> DataFrame:
    """Count the sightings of each known STIX pattern, in total and before its ``valid_from``."""
    join_key = F.lower(build_indicator_pattern()).alias("folded")
    sightings, total = materialize_with_count(
        extract_sightings(fetches).select(*MESSAGE_KEY, "ts", join_key)
    )
    patterns = known_indicators.selectExpr(
        "pattern", "valid_from", "lower(pattern) AS folded"
    )
    pattern_stats = (
        HotKeys.of(sightings, total, "folded")
        .join(sightings, patterns, ["folded"])
        .groupBy("pattern")
        .agg(
            *_reach_aggregates(),
            F.expr("count_if(ts < valid_from) AS earlier_messages"),
            *_first_last_seen_aggregates(),
        )
    )
    all_patterns = known_indicators.select("pattern").join(
        pattern_stats, "pattern", "left"
    )
    return all_patterns.fillna(0, ["messages", "channels", "earlier_messages"])


def find_channels_sharing_indicators(
    fetches: DataFrame, max_channels: int = RARE_MAX_CHANNELS, min_shared: int = 2
) -> DataFrame:
    """Return the channel pairs with at least ``min_shared`` rare indicators in common.

    Pairs are generated per rare indicator, so ``max_channels`` bounds the fan-out.
    """
    rare = materialize(
        _find_rare_indicators(extract_sightings(fetches), max_channels).select(
            "channels"
        )
    )
    totals = materialize(
        rare.selectExpr("explode(channels) AS channel").groupBy("channel").count()
    )
    pairs = (
        rare.selectExpr("channels", "posexplode(channels) AS (place, channel_b)")
        .selectExpr("explode(slice(channels, 1, place)) AS channel_a", "channel_b")
        .groupBy("channel_a", "channel_b")
        .agg(F.expr("count(*) AS shared"))
        .filter(f"shared >= {min_shared}")
    )
    return (
        pairs.join(totals.toDF("channel_a", "total_a"), "channel_a")
        .join(totals.toDF("channel_b", "total_b"), "channel_b")
        .selectExpr(
            "channel_a",
            "channel_b",
            "shared",
            "shared / (total_a + total_b - shared) AS jaccard",
        )
    )


def infrastructure_groups(
    fetches: DataFrame, max_channels: int = RARE_MAX_CHANNELS
) -> DataFrame:
    """Group rare indicators into connected components by co-occurrence in messages."""
    sightings, total = materialize_with_count(
        extract_sightings(fetches).select(*MESSAGE_KEY, "kind", "value")
    )
    rare = materialize(
        _find_rare_indicators(sightings, max_channels).select("kind", "value")
    )
    # Link each indicator to the smallest one in its message to avoid generating all pairs.
    edges = (
        HotKeys.of(sightings, total, "struct(kind, value)")
        .join(sightings, rare, ["kind", "value"], "left_semi")
        .selectExpr(*MESSAGE_KEY, "kind || ':' || value AS a")
        .selectExpr("a", "min(a) OVER (PARTITION BY channel_id, message_id) AS b")
    )
    groups = connected_components(edges.distinct()).toDF("indicator", "group_id")
    return with_group_size(groups, "group_id", "group_size")


def top_hosts(fetches: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top hosts per month, ranked by the number of messages that link to them."""

    def extract_host(origin: Column) -> Column:
        return F.rtrim(F.lower(F.substring_index(origin, "://", -1)), F.lit("."))

    hosts = F.array_remove(
        F.array_distinct(F.transform(indicators.url_origins("text"), extract_host)), ""
    )
    latest = get_latest_fetches(
        fetches, utc_month("ts").alias("month"), hosts.alias("hosts")
    )
    counts = (
        latest.withColumn("host", F.explode("hosts"))
        .groupBy("month", "host")
        .agg(*_reach_aggregates())
    )
    ranked = top_per_group(
        counts, ["month"], [F.desc("messages"), "host"], limit, "rank", "host"
    )
    return ranked.select("month", "rank", "host", "messages", "channels")


def count_distinct_by_month(fetches: DataFrame) -> DataFrame:
    """Count exact occurrences and approximate distinct values per month and kind.

    ``distinct_to_date`` is the cumulative approximate distinct count.
    """
    latest = get_latest_fetches(
        with_indicators(fetches), utc_month("ts").alias("month"), "indicators"
    )
    monthly_sketches = (
        latest.selectExpr("month", "inline(indicators)")
        .groupBy("month", "kind")
        .agg(
            F.expr("count(*) AS occurrences"),
            F.expr(f"hll_sketch_agg(lower(value), {_SKETCH_BITS}) AS sketch"),
        )
    )
    cumulative_sketch = "hll_union_agg(sketch) OVER (PARTITION BY kind ORDER BY month)"
    return monthly_sketches.selectExpr(
        "month",
        "kind",
        "occurrences",
        "hll_sketch_estimate(sketch) AS distinct_values",
        f"hll_sketch_estimate({cumulative_sketch}) AS distinct_to_date",
    )


def ip_candidates(fetches: DataFrame) -> DataFrame:
    """Return each candidate IP address, in its original case, with its validity and counts."""
    candidates = F.concat(
        indicators.ipv4_candidates("text"), indicators.extract_ipv6_addresses("text")
    )
    latest = get_latest_fetches(fetches, candidates.alias("candidates"))
    per_message = latest.withColumn("candidate", F.explode("candidates")).groupBy(
        *MESSAGE_KEY, "candidate"
    )
    return (
        per_message.count()
        .groupBy("candidate")
        .agg(
            F.expr("IF(contains(candidate, ':'), 'ipv6', 'ipv4') AS family"),
            indicators.is_valid_ip("candidate").alias("is_valid"),
            F.expr("sum(count) AS occurrences"),
            F.expr("count(*) AS messages"),
        )
    )


def _find_rare_indicators(sightings: DataFrame, max_channels: int) -> DataFrame:
    """Return the indicators seen in at most ``max_channels`` channels, with sorted ``channels``.

    Lists are capped at ``max_channels + 1`` entries, which is enough to detect a common indicator.
    """
    indicator_channels = sightings.select("kind", "value", "channel_id").distinct()
    capped = top_per_group(
        indicator_channels,
        ["kind", "value"],
        ["channel_id"],
        max_channels + 1,
        "place",
        "channel_id",
    )
    channel_lists = capped.groupBy("kind", "value").agg(
        F.expr("sort_array(collect_list(channel_id)) AS channels")
    )
    return channel_lists.filter(f"size(channels) <= {max_channels}")


def _reach_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT channel_id) AS channels"),
    ]


def _first_last_seen_aggregates() -> list[Column]:
    return [F.expr("min(ts) AS first_seen"), F.expr("max(ts) AS last_seen")]
