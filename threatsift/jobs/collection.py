"""Collection job: crawl the archive from seed channels and save relevant messages as CSV batches.

Output directory layout::

    batches/run-N/                  CSV batches, one directory per run
    batches/resumed/run-N/          the batches and registry of a resumed crawl
    dataset/version-N/              all records from the last run, consolidated into a few files
    summary/version-N/              that run's JSON report
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.jobs.parallel import run_concurrently
from threatsift.operators import crawl, messages, reports
from threatsift.operators.crawl import CrawlSettings
from threatsift.operators.directory import ChannelDirectory
from threatsift.operators.scoring import Scorer
from threatsift.sources import batches, documents, folders
from threatsift.sources.scratch import materialize, materialize_with_count

BATCH_SIZE = 100

_RESUMED = "batches/resumed"
_FOR_ENRICHMENT = ("channel_title", "sender_id", "text")


def run_collection(
    fetches: DataFrame,
    links: DataFrame,
    settings: CrawlSettings,
    scorer: Scorer,
    output_dir: str,
    batch_size: int = BATCH_SIZE,
    store_affiliation: bool = False,
) -> DataFrame:
    """Crawl from the valid ``links``, save batches, dataset and summary, and return the messages.

    If ``store_affiliation`` is set, each record includes the referring channel.
    """
    spark = fetches.sparkSession
    crawled = crawl.collect(fetches, links, settings, *_FOR_ENRICHMENT)
    enriched = materialize(messages.enrich(crawled, scorer).drop("text", "mentions"))
    records = batches.enriched_to_records(
        enriched if store_affiliation else enriched.drop("affiliated_channel")
    )
    write_batches = partial(batches.write_batches, records, batch_size=batch_size)
    write_dataset = partial(batches.write_dataset, records)
    run_concurrently(
        spark,
        lambda: folders.append(spark, f"{output_dir}/batches", write_batches),
        lambda: folders.publish_version(spark, f"{output_dir}/dataset", write_dataset),
        lambda: save_summary(records, output_dir),
    )
    return enriched


def save_summary(records: DataFrame, output_dir: str) -> DataFrame:
    """Return the summary of the records, saving it as a JSON report unless it is empty."""
    summary, row_count = materialize_with_count(reports.collection_summary(records))
    if row_count:
        write_report = partial(
            documents.write_report, reports.collection_report(summary)
        )
        folders.publish_version(
            records.sparkSession, f"{output_dir}/summary", write_report
        )
    return summary


def resume_collection(
    fetches: DataFrame,
    crawl_log: DataFrame,
    settings: CrawlSettings,
    scorer: Scorer,
    output_dir: str,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Resume a stopped crawl for one more level and return the new registry.

    The first run starts from the crawl log. Later runs start from the last saved registry and are
    no-ops if no channel is pending. Batches and registry are committed atomically, so retrying an
    interrupted run neither loses nor duplicates messages. Each handle's ``status`` is done_before,
    read, unknown or pending; ``found_run`` and ``taken_run`` are 1-based run numbers.
    """
    spark = fetches.sparkSession
    resumed_dir = f"{output_dir}/{_RESUMED}"
    if previous_runs := folders.runs(spark, resumed_dir):
        state = spark.read.parquet(f"{previous_runs[-1]}/registry")
    else:
        state = materialize(
            crawl.build_initial_state(crawl.registry(crawl_log, settings.hosts))
        )
    pending = state.filter("NOT processed").select("handle")
    if previous_runs and pending.isEmpty():
        return state

    directory = ChannelDirectory(fetches)
    crawled = crawl.read_channels(
        fetches, directory.locate(pending), settings, *_FOR_ENRICHMENT
    )
    collected = materialize(crawled)
    records = batches.enriched_to_records(messages.enrich(collected, scorer))
    registry = crawl.advance_registry(
        state, directory, collected, run=len(previous_runs) + 1
    )

    def write_run(path: str) -> None:
        run_concurrently(
            spark,
            lambda: batches.write_batches(records, f"{path}/messages", batch_size),
            lambda: registry.write.parquet(f"{path}/registry"),
        )

    run_dir = folders.append(spark, resumed_dir, write_run)
    return spark.read.schema(registry.schema).parquet(f"{run_dir}/registry")


def read_resumed_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the batch records of all resumed runs, adding each record's ``run`` number."""
    records = batches.read_batches(spark, f"{output_dir}/{_RESUMED}")
    run_number = F.regexp_extract("file_name", r"/run-(\d+)/messages/[^/]*\z", 1)
    return records.withColumn("run", run_number.cast("int"))
