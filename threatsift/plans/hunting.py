"""Threat hunting queries on IOCs, keywords, senders and channels across the full archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.operators import activity, attribution, dataset, indicators
from threatsift.plans.inputs import Inputs


def validate_ip_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each candidate IP address and count its occurrences."""
    return indicators.ip_candidates(Inputs(spark, data_dir).fetches())


def ioc_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct IOC with its reach, lifetime and first poster."""
    return indicators.catalog(Inputs(spark, data_dir).fetches())


def known_indicator_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the platform's known IOCs were posted, and how often before they were known."""
    inputs = Inputs(spark, data_dir)
    return indicators.count_known_sightings(
        inputs.fetches(), inputs.table("known_indicators")
    )


def channels_sharing_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs that post the same rare IOCs, which suggests a common operator."""
    return indicators.find_channels_sharing_indicators(
        Inputs(spark, data_dir).fetches()
    )


def ioc_infrastructure_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts, IP addresses and hashes by co-occurrence."""
    return indicators.infrastructure_groups(Inputs(spark, data_dir).fetches())


def top_url_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most linked hosts per month."""
    return indicators.top_hosts(Inputs(spark, data_dir).fetches())


def distinct_iocs_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct IOC counts, both monthly and cumulative."""
    return indicators.count_distinct_by_month(Inputs(spark, data_dir).fetches())


def threat_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a channel's high-threat count spiked relative to the preceding week."""
    inputs = Inputs(spark, data_dir)
    return activity.find_spike_days(
        inputs.fetches(), inputs.keywords(), inputs.security_scorer()
    )


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly frequency and reach of each watchlist keyword."""
    inputs = Inputs(spark, data_dir)
    return activity.keyword_trends(inputs.fetches(), inputs.keywords())


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 candidates for new watchlist keywords."""
    inputs = Inputs(spark, data_dir)
    return activity.suggest_keywords(
        inputs.fetches(), inputs.keywords(), inputs.table("stop_words")
    )


def sender_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile senders of keyword matches to identify accounts active across many channels."""
    inputs = Inputs(spark, data_dir)
    return activity.sender_profiles(
        inputs.fetches(), inputs.keywords(), inputs.security_scorer()
    )


def repost_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first poster and propagation speed of texts posted by multiple channels."""
    inputs = Inputs(spark, data_dir)
    return activity.repost_origins(inputs.fetches(), inputs.keywords())


def channel_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's title history. Reports group by title, so renames split a channel."""
    return activity.title_history(Inputs(spark, data_dir).table("raw_messages"))


def attribute_stored_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each stored message's channel by title, handling renames and shared titles."""
    inputs = Inputs(spark, data_dir)
    records_df = dataset.dated(inputs.table("stored_messages"))
    return attribution.attribute_to_channels(records_df, inputs.table("raw_messages"))
