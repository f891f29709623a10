"""Streaming queries: each runs a job over all available input and returns its output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.operators import crawl
from threatsift.operators.messages import BASE_COLUMNS, LIST_COLUMNS
from threatsift.plans.inputs import Inputs
from threatsift.streaming import bursts, delivery, discovery, threat_levels, trackers


def stream_enrich_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming keyword matches, append them to CSV batches and return the records."""
    inputs = Inputs(spark, data_dir)
    records_df = delivery.enrich_to_batches(
        inputs.fetch_stream(),
        inputs.keywords(),
        inputs.security_scorer(),
        inputs.output("stream"),
    )
    return records_df.select(*BASE_COLUMNS, "compound", *LIST_COLUMNS)


def stream_connector_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the connectors and return their outbox, with a bundle per new or edited message."""
    inputs = Inputs(spark, data_dir)
    outbox_df = delivery.run_connectors(
        inputs.fetch_stream(), inputs.table("connectors"), inputs.output("stream")
    )
    return outbox_df.drop("bundle_id", "bundle_json", "posted_second")


def stream_batch_folder_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the daily threat timeline as batch files land in a folder."""
    inputs = Inputs(spark, data_dir)
    return trackers.track_batch_timeline(
        spark, inputs.batch_folder(), inputs.base_scorer(), inputs.output("stream")
    )


def stream_hourly_threat_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate threat levels by posting hour, updating them when messages are edited."""
    inputs = Inputs(spark, data_dir)
    return threat_levels.track_hourly_levels(
        inputs.fetch_stream(),
        inputs.keywords(),
        inputs.security_scorer(),
        inputs.output("stream"),
    )


def stream_new_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track posted indicators that are new to the platform, with their first sighting."""
    inputs = Inputs(spark, data_dir)
    return trackers.track_new_indicators(
        inputs.fetch_stream(), inputs.table("known_indicators"), inputs.output("stream")
    )


def stream_channel_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue newly mentioned channels that are not in the crawl registry."""
    inputs = Inputs(spark, data_dir)
    registry_df = crawl.registry(inputs.table("crawl_log"))
    return discovery.track_new_channels(
        inputs.fetch_stream(), inputs.keywords(), registry_df, inputs.output("stream")
    )


def stream_posting_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of threat-related posts in each channel."""
    inputs = Inputs(spark, data_dir)
    return bursts.track_bursts(
        inputs.fetch_stream(), inputs.keywords(), inputs.output("stream")
    )


def stream_channel_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each channel's cursor and delivery delay."""
    inputs = Inputs(spark, data_dir)
    return trackers.track_channel_progress(
        inputs.fetch_stream(), inputs.output("stream")
    )
