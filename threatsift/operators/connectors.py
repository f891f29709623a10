"""Convert messages to STIX indicators for an intelligence platform, one bundle per message."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.stix import stix_id, to_stix_json
from threatsift.functions.text import strip
from threatsift.operators.messages import (
    FETCH_KEY,
    MESSAGE_KEY,
    TimeColumn,
    handle,
    get_latest_fetches,
    messages_since,
)
from threatsift.operators.narrowing import KeySet, broadcast_if_small
from threatsift.operators.stix import Producer
from threatsift.sources.scratch import materialize_with_metrics

DEFAULT_CONFIDENCE = 75
PLATFORM_SCORE = 75
# Indicators require a pattern, but a whole message has none. This one matches an empty file.
PLACEHOLDER_PATTERN = "[file:hashes.md5 = 'd41d8cd98f00b204e9800998ecf8427e']"
# The TLP:WHITE marking id defined by the STIX standard.
TLP_WHITE = "marking-definition--613f2e26-407d-48c7-9eca-b8e91df99dc9"


def explode_subscriptions(connectors: DataFrame) -> DataFrame:
    """Explode comma-separated ``channels`` into one row per connector and distinct ``handle``."""
    handles = F.transform(
        F.split("channels", ","),
        lambda entry: F.lower(F.regexp_replace(strip(entry), "^@", "")),
    )
    return connectors.select(
        "connector_id",
        F.explode(F.array_remove(F.array_distinct(handles), "")).alias("handle"),
        F.expr(f"nvl(confidence, {DEFAULT_CONFIDENCE}) AS confidence"),
        "last_run",
    )


def filter_after_cursors(
    fetches: DataFrame, connectors: DataFrame, clock: TimeColumn = "ts"
) -> DataFrame:
    """Return fetches newer than the cursor of any connector subscribed to their channel.

    The earliest cursor is pushed down to the scan as a literal, so old row groups are skipped.
    Older messages are read only when a connector has no cursor, and are filtered to its channels.
    """
    cursor = F.expr("IF(bool_or(nvl(last_run, 0) = 0), NULL, min(last_run)) AS since")
    cursors, metrics = materialize_with_metrics(
        explode_subscriptions(connectors).groupBy("handle").agg(cursor),
        handles=F.count("*"),
        earliest=F.min("since"),
        unread=F.expr("count_if(since IS NULL)"),
    )
    cursors = broadcast_if_small(cursors, metrics["handles"])
    with_handle = fetches.select("*", handle())
    backfill = with_handle.join(cursors.filter("since IS NULL"), "handle")
    if metrics["earliest"] is None:
        return backfill.drop("handle", "since")
    recent = messages_since(with_handle, metrics["earliest"], clock)
    with_cursor = recent.join(cursors.filter("since IS NOT NULL"), "handle")
    incremental = messages_since(with_cursor, F.col("since"), clock)
    return (incremental.union(backfill) if metrics["unread"] else incremental).drop(
        "handle", "since"
    )


def get_latest_subscribed(
    fetches: DataFrame, connectors: DataFrame, *columns: str, clock: TimeColumn = "ts"
) -> DataFrame:
    """Return the latest fetches that may be pending for a connector, with the extra ``columns``.

    A later fetch may have a different timestamp or handle, so neither can be used to filter for
    it. However, it must have been fetched after the earliest new row. That time is pushed down as
    a literal to a scan of only the key columns, so the cost of a poll scales with the new data
    rather than the full history.
    """
    candidates = KeySet(
        get_latest_fetches(
            filter_after_cursors(fetches, connectors, clock), "channel", "ts", *columns
        ),
        MESSAGE_KEY,
        first_fetched=F.unix_micros(F.min("fetched_at")),
    )
    first_fetched = F.timestamp_micros(
        F.lit(candidates.facts["first_fetched"]).cast("long")
    )
    later_fetches = candidates.screen(
        fetches.select(*FETCH_KEY).filter(F.col("fetched_at") > first_fetched)
    )
    last_fetched = later_fetches.groupBy(*MESSAGE_KEY).agg(
        F.max("fetched_at").alias("last_fetched")
    )
    joined = candidates.table.join(last_fetched, list(MESSAGE_KEY), "left")
    return joined.filter("last_fetched IS NULL OR last_fetched <= fetched_at").drop(
        "last_fetched"
    )


def summarize_backlog(fetches: DataFrame, connectors: DataFrame) -> DataFrame:
    """Return the count and time range of pending messages per connector and subscribed channel."""
    subscriptions = explode_subscriptions(connectors)
    pending = (
        _get_pending_fetches(get_latest_subscribed(fetches, connectors), connectors)
        .groupBy("connector_id", "handle")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("min(ts) AS oldest"),
            F.expr("max(ts) AS newest"),
        )
    )
    return subscriptions.join(pending, ["connector_id", "handle"], "left").selectExpr(
        "connector_id",
        "handle AS channel",
        "nvl(messages, 0) AS messages",
        "oldest",
        "newest",
    )


def build_deliveries(
    fetches: DataFrame, connectors: DataFrame, clock: TimeColumn = "ts"
) -> DataFrame:
    """Return one row per connector and pending fetch. Identical versions share a ``bundle_id``."""
    pending = _get_pending_fetches(fetches, connectors, clock).selectExpr(
        "connector_id",
        "confidence",
        *MESSAGE_KEY,
        "handle AS channel",
        "ts",
        "text",
        "fetched_at",
    )
    content = F.expr("to_json(struct(unix_micros(ts), channel, text))")
    return pending.withColumn(
        "bundle_id", stix_id("bundle", "connector_id", *MESSAGE_KEY, content)
    )


def with_stix_indicators(
    fetches: DataFrame,
    producer: Producer = Producer(),
    pattern: str = PLACEHOLDER_PATTERN,
) -> DataFrame:
    """Add the main indicator fields and ``indicator_json``, which includes creator and TLP marking.

    The columns ``connector_id`` and ``confidence`` are used if present. All versions of a message
    share an ``indicator_id``; an edit has a later ``modified``, set to its fetch time.
    """
    platform = producer.platform.lower()
    prefix = f"x_{re.sub('[^a-z0-9]+', '_', platform)}"
    key_cols = [
        name for name in ("connector_id", *MESSAGE_KEY) if name in fetches.columns
    ]
    if "confidence" not in fetches.columns:
        fetches = fetches.withColumn("confidence", F.lit(DEFAULT_CONFIDENCE))
    enriched = fetches.withColumn("channel", F.lower("channel")).withColumns(
        {
            "indicator_id": stix_id("indicator", F.lit("message"), *key_cols),
            "name": F.concat(F.lit(f"{producer.platform} Threat Intel - "), "channel"),
            "labels": F.array(F.lit(platform), "channel"),
            "description": F.col("text"),
            "valid_from": F.col("ts"),
            "pattern": F.lit(pattern),
        }
    )
    indicator = F.expr(f"""struct(
        'indicator' AS type, '2.1' AS spec_version, indicator_id AS id,
        ts AS created, greatest(ts, fetched_at) AS modified,
        '{producer.identity_id}' AS created_by_ref,
        name, description, labels, pattern, 'stix' AS pattern_type, valid_from, confidence,
        array('{TLP_WHITE}') AS object_marking_refs,
        'Message' AS x_opencti_main_observable_type,
        true AS x_opencti_detection,
        {PLATFORM_SCORE} AS x_opencti_score,
        channel AS {prefix}_channel,
        message_id AS {prefix}_message_id)""")
    return enriched.withColumn("indicator_json", to_stix_json(indicator))


def build_message_bundles(
    deliveries: DataFrame,
    producer: Producer = Producer(),
    pattern: str = PLACEHOLDER_PATTERN,
) -> DataFrame:
    """Build outbox rows from the output of :func:`build_deliveries`.

    ``bundle_json`` contains the producer identity and the indicator.
    """
    bundle = F.concat(
        F.lit('{"type":"bundle","id":"'),
        "bundle_id",
        F.lit(f'","objects":[{producer.identity_json},'),
        "indicator_json",
        F.lit("]}"),
    )
    return with_stix_indicators(deliveries, producer, pattern).select(
        "connector_id",
        *MESSAGE_KEY,
        "channel",
        "name",
        "description",
        "valid_from",
        "confidence",
        "indicator_id",
        "bundle_id",
        bundle.alias("bundle_json"),
        # Unlike a timestamp, this column has Parquet statistics regardless of session config.
        F.expr("nvl(unix_seconds(ts), 0) AS posted_second"),
    )


def _get_pending_fetches(
    fetches: DataFrame, connectors: DataFrame, clock: TimeColumn = "ts"
) -> DataFrame:
    subscribed = fetches.select("*", handle()).join(
        explode_subscriptions(connectors), "handle"
    )
    return messages_since(subscribed, F.col("last_run"), clock)
