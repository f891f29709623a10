"""Channel queries: link normalization, crawl state and the mention graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.functions import links
from threatsift.operators import crawl
from threatsift.operators.directory import ChannelDirectory
from threatsift.operators.mentions import MentionGraph, message_mentions
from threatsift.plans.inputs import Inputs


def normalize_channel_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize logged links to the registry and crawl formats, returning null where invalid."""
    crawl_log_df = Inputs(spark, data_dir).table("crawl_log")
    return crawl_log_df.select(
        "entry_id",
        links.registry_handle("link").alias("registry_handle"),
        links.link_handle("link").alias("handle"),
        links.clean_link("link").alias("clean_link"),
    )


def resolve_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the seed channels in the archive to identify dead links."""
    inputs = Inputs(spark, data_dir)
    seeds_df = crawl.extract_valid_handles(inputs.table("initial_links"))
    return ChannelDirectory(inputs.table("raw_messages")).resolve(seeds_df)


def channel_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the handles that each message mentions or links to."""
    return message_mentions(Inputs(spark, data_dir).fetches())


def mention_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build channel mention edges from keyword matches, flagging targets found in the archive."""
    return _load_mention_graph(spark, data_dir).edges()


def channel_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the crawl log into one state row per channel."""
    return crawl.registry(Inputs(spark, data_dir).table("crawl_log"))


def channel_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return discovered but unprocessed channels with a summary of their archived data."""
    fetches_df = Inputs(spark, data_dir).table("raw_messages")
    return crawl.get_frontier(channel_registry(spark, data_dir), fetches_df)


def discover_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl from the seed links and return each discovered channel with its depth and referrer."""
    inputs = Inputs(spark, data_dir)
    links_df = inputs.table("initial_links")
    return crawl.discover(
        inputs.table("raw_messages"), links_df, inputs.crawl_settings()
    )


def reachable_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel reachable by an unlimited crawl, with its distance and source seed."""
    seeds_df = crawl.extract_valid_handles(
        Inputs(spark, data_dir).table("initial_links")
    )
    return _load_mention_graph(spark, data_dir).reachable_from(seeds_df)


def channel_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score channel influence by incoming mentions from other influential channels."""
    return _load_mention_graph(spark, data_dir).influence()


def channel_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group channels into weakly connected components of the mention graph."""
    return _load_mention_graph(spark, data_dir).networks()


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of channels that promote each other and may belong to a single actor."""
    return _load_mention_graph(spark, data_dir).communities()


def _load_mention_graph(spark: SparkSession, data_dir: str) -> MentionGraph:
    inputs = Inputs(spark, data_dir)
    return MentionGraph(inputs.fetches(), inputs.keywords())
