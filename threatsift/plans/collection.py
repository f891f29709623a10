"""Collection queries that filter, enrich and save fetched messages from the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.jobs import collection
from threatsift.operators import coverage, crawl, messages
from threatsift.operators.keywords import keyword_matches
from threatsift.operators.messages import (
    BASE_COLUMNS,
    FETCH_KEY,
    LIST_COLUMNS,
    MESSAGE_KEY,
)
from threatsift.operators.narrowing import materialize_keys
from threatsift.operators.scoring import SCORE_COLUMNS
from threatsift.plans.inputs import Inputs
from threatsift.sources import batches


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full fetch history of the seed channels, without limits or filters."""
    inputs = Inputs(spark, data_dir)
    seeds_df = crawl.extract_valid_handles(inputs.table("initial_links"))
    return crawl.get_channel_history(inputs.table("raw_messages"), seeds_df)


def latest_per_channel(
    spark: SparkSession, data_dir: str, depth: int = 10
) -> DataFrame:
    """Return the latest ``depth`` messages per channel, before any filtering."""
    fetches_df = Inputs(spark, data_dir).table("raw_messages")
    depth_limit = messages.DepthLimit(messages.get_latest_timestamps(fetches_df), depth)
    latest_df = depth_limit.apply(depth_limit.candidates(fetches_df))
    return latest_df.select(*MESSAGE_KEY, "recency", "channel", "ts", "text")


def keyword_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fetches containing a watchlist keyword, projected to the base collection columns."""
    inputs = Inputs(spark, data_dir)
    matches_df = keyword_matches(inputs.table("raw_messages"), inputs.keywords())
    return messages.to_base_columns(matches_df).select(*FETCH_KEY, *BASE_COLUMNS)


def collector_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each fetch's URL origins, valid IP addresses and hashes, comma-delimited."""
    fetches_df = Inputs(spark, data_dir).fetches()
    return messages.with_packed_indicators(fetches_df, "text").select(
        *FETCH_KEY, *LIST_COLUMNS
    )


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich keyword matches with security-aware sentiment scores and IOC lists."""
    inputs = Inputs(spark, data_dir)
    matches_df = keyword_matches(inputs.fetches(), inputs.keywords())
    enriched_df = messages.enrich(matches_df, inputs.security_scorer())
    return enriched_df.select(*FETCH_KEY, *BASE_COLUMNS, *SCORE_COLUMNS, *LIST_COLUMNS)


def write_message_batches(
    spark: SparkSession, data_dir: str, batch_size: int = 1_000
) -> DataFrame:
    """Write enriched messages as size-limited CSV batches and read them back."""
    output_dir = Inputs(spark, data_dir).output("batches")
    batches.write_batches(
        batches.enriched_to_records(enrich_messages(spark, data_dir)),
        output_dir,
        batch_size,
    )
    return batches.read_written(spark, output_dir)


def affiliated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each collected message with the title of its referring channel in the crawl."""
    inputs = Inputs(spark, data_dir)
    collected_df = crawl.collect(
        inputs.table("raw_messages"),
        inputs.table("initial_links"),
        inputs.crawl_settings(),
    )
    return collected_df.selectExpr(
        *MESSAGE_KEY, "handle AS channel", "depth", "channel_name", "affiliated_channel"
    )


def collect_channel_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full collection job from the seed links and return the saved messages."""
    inputs = Inputs(spark, data_dir)
    collected_df = collection.run_collection(
        inputs.table("raw_messages"),
        inputs.table("initial_links"),
        inputs.crawl_settings(),
        inputs.security_scorer(),
        inputs.output("collection"),
    )
    return collected_df.select(
        *MESSAGE_KEY, "depth", *BASE_COLUMNS, "compound", *LIST_COLUMNS
    )


def audit_collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report collection gaps and their causes per channel, including missed threats and IOCs."""
    inputs = Inputs(spark, data_dir)
    links_df = inputs.table("initial_links")
    settings = inputs.crawl_settings()
    outcomes_df = coverage.classify_outcomes(
        inputs.fetches(), links_df, settings, inputs.security_scorer()
    )
    return coverage.summarize_by_channel(outcomes_df)


def resume_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the logged crawl for one more level and return each handle's status."""
    inputs = Inputs(spark, data_dir)
    registry_df = collection.resume_collection(
        inputs.table("raw_messages"),
        inputs.table("crawl_log"),
        inputs.crawl_settings(),
        inputs.security_scorer(),
        inputs.output("collection"),
    )
    return registry_df.select("handle", "status", "messages")


def resume_collection_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the logged crawl twice and return the final registry with record counts per run."""
    inputs = Inputs(spark, data_dir)
    output_dir = inputs.output("collection")
    settings = inputs.crawl_settings()
    tables = inputs.table("raw_messages"), inputs.table("crawl_log")
    job_args = *tables, settings, inputs.security_scorer()
    collection.resume_collection(*job_args, output_dir)
    registry_df = collection.resume_collection(*job_args, output_dir)
    run_counts_df = (
        collection.read_resumed_records(spark, output_dir).groupBy("run").count()
    )
    count_lookup_df = materialize_keys(run_counts_df.toDF("taken_run", "run_records"))
    return registry_df.join(count_lookup_df, "taken_run", "left").selectExpr(
        *("handle", "status", "found_run", "taken_run", "messages"),
        "nvl2(taken_run, nvl(run_records, 0), NULL) AS run_records",
    )


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a JSON summary of the stored dataset using its existing scores and IOC lists."""
    inputs = Inputs(spark, data_dir)
    return collection.save_summary(
        inputs.table("stored_messages"), inputs.output("collection")
    )
