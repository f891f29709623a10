"""Coverage analysis: what a collection misses and why, for tuning seeds, depths and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.levels import is_high
from threatsift.operators.crawl import Crawl, CrawlSettings
from threatsift.operators.groups import HotKeys
from threatsift.operators.indicators import with_indicators
from threatsift.operators.keywords import with_match_flag
from threatsift.operators.messages import (
    MESSAGE_KEY,
    handle,
    get_latest_fetches,
    get_newest_per_channel,
)
from threatsift.operators.scoring import Scorer
from threatsift.sources.scratch import materialize, materialize_with_count

_GROUP_KEYS = ["channel_id", "outcome"]
_OUTCOME = """CASE
    WHEN depth IS NULL THEN 'not_reached'
    WHEN recency IS NULL THEN 'too_old'
    WHEN NOT has_text THEN 'no_text'
    WHEN NOT is_match THEN 'no_keyword'
    ELSE 'collected' END AS outcome"""


def classify_outcomes(
    fetches: DataFrame, links: DataFrame, settings: CrawlSettings, scorer: Scorer
) -> DataFrame:
    """Label each message with an ``outcome``: the first collection filter that excludes it.

    The outcome is not_reached, too_old, no_text or no_keyword, or collected if all filters pass.
    ``is_match``, ``is_high`` and ``indicators`` are computed from the text before any shuffle.
    """
    annotated = with_indicators(with_match_flag(fetches, settings.keywords))
    features = get_latest_fetches(
        scorer(annotated.withColumnRenamed("text", "message")),
        *("ts", handle(), "is_match", "indicators"),
        is_high("compound").alias("is_high"),
        F.expr("nvl(message != '', false) AS has_text"),
    )
    latest, message_count = materialize_with_count(features)
    recent = get_newest_per_channel(latest, settings.message_depth).select(
        *MESSAGE_KEY, "recency"
    )
    reached = Crawl(fetches, links, settings).channels().select("handle", "depth")
    joined = HotKeys.of(latest, message_count, "handle").join(
        latest, reached, ["handle"], "left"
    )
    return joined.join(recent, list(MESSAGE_KEY), "left").selectExpr(
        *MESSAGE_KEY, _OUTCOME, "is_match", "is_high", "indicators"
    )


def summarize_by_channel(outcomes: DataFrame) -> DataFrame:
    """Count messages, keyword matches, high threats and indicators per channel and outcome.

    ``outcomes`` is the output of :func:`classify_outcomes`. ``missed_indicators`` counts the
    indicators that do not appear in a collected message of any channel.
    """
    outcomes = materialize(outcomes)
    exploded = outcomes.selectExpr(*_GROUP_KEYS, "inline(indicators)").selectExpr(
        *_GROUP_KEYS, "struct(kind, lower(value) AS value) AS indicator"
    )
    deduped, row_count = materialize_with_count(exploded.distinct())
    collected = deduped.filter("outcome = 'collected'").selectExpr(
        "indicator", "true AS is_caught"
    )
    flagged = HotKeys.of(deduped, row_count, "indicator").join(
        deduped, collected.distinct(), ["indicator"], "left"
    )
    combined = outcomes.drop("indicators").unionByName(
        flagged, allowMissingColumns=True
    )
    return combined.groupBy(*_GROUP_KEYS).agg(
        F.expr("count(message_id) AS messages"),
        F.expr("count_if(is_match) AS matches"),
        F.expr("count_if(is_high) AS high"),
        F.expr("count(indicator) AS indicators"),
        F.expr("count(indicator) - count(is_caught) AS missed_indicators"),
    )
