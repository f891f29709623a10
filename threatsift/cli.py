"""Command-line interface: ``python -m threatsift <job> --data <folder> --output <folder>``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from threatsift.functions.links import LINK_HOSTS
from threatsift.functions.times import utc_now
from threatsift.jobs import (
    analysis,
    archive,
    campaigns,
    collection,
    connector,
    export,
    workflow,
)
from threatsift.operators import coverage
from threatsift.operators.crawl import CrawlSettings
from threatsift.operators.stix import Producer
from threatsift.plans.catalog import QUERIES
from threatsift.plans.inputs import Inputs
from threatsift.session import build_session
from threatsift.sources import batches, exports
from threatsift.sources.output_tables import publish_table
from threatsift.streaming import consolidation, delivery, runner

Options = argparse.Namespace


def _collect(inputs: Inputs, options: Options) -> DataFrame:
    """Crawl from the initial links, and save batches, dataset and summary."""
    return collection.run_collection(
        inputs.table("raw_messages"),
        inputs.table("initial_links"),
        _build_crawl_settings(inputs, options),
        partial(inputs.security_scorer(), phrase_rules=options.phrase_rules),
        options.output,
        options.batch_size,
    )


def _resume(inputs: Inputs, options: Options) -> DataFrame:
    """Continue the logged crawl by one level."""
    return collection.resume_collection(
        inputs.table("raw_messages"),
        inputs.table("crawl_log"),
        _build_crawl_settings(inputs, options),
        partial(inputs.security_scorer(), phrase_rules=options.phrase_rules),
        options.output,
        options.batch_size,
    )


def _audit(inputs: Inputs, options: Options) -> DataFrame:
    """Save per-channel coverage gaps and their causes for the given crawl settings."""
    links = inputs.table("initial_links")
    settings = _build_crawl_settings(inputs, options)
    scorer = partial(inputs.security_scorer(), phrase_rules=options.phrase_rules)
    outcomes = coverage.classify_outcomes(inputs.fetches(), links, settings, scorer)
    return publish_table(coverage.summarize_by_channel(outcomes), options.output)


def _consolidate(inputs: Inputs, options: Options) -> DataFrame:
    """Merge incoming CSV batches into a deduplicated message dataset."""
    initial_dataset = batches.read_dataset(inputs.spark, options.dataset)
    return consolidation.consolidate(
        initial_dataset,
        options.batches,
        options.output,
        options.batch_pattern,
        options.interval,
    )


def _track(inputs: Inputs, options: Options) -> DataFrame:
    """Cluster the stored messages, and carry over the campaign ids of the last run."""
    return campaigns.track_campaigns(
        inputs.dated(), inputs.table("stop_words"), options.output
    )


def _analyse(inputs: Inputs, options: Options) -> DataFrame:
    """Clean, rescore and cluster CSV batches, and save the reports."""
    scorer = partial(inputs.base_scorer(), phrase_rules=options.phrase_rules)
    stop_words = inputs.table("stop_words")
    return analysis.run_analysis(
        inputs.spark,
        options.batches,
        options.output,
        scorer,
        stop_words,
        options.dataset,
        batch_pattern=options.batch_pattern,
    )


def _label(inputs: Inputs, options: Options) -> DataFrame:
    """Save every message of CSV batches with its threat level and cluster."""
    scorer = partial(inputs.base_scorer(), phrase_rules=options.phrase_rules)
    stop_words = inputs.table("stop_words")
    return analysis.publish_messages(
        inputs.spark,
        options.batches,
        options.output,
        scorer,
        stop_words,
        options.batch_pattern,
    )


def _repair(inputs: Inputs, options: Options) -> DataFrame:
    """Rewrite a CSV dataset with normalized dates."""
    records = batches.read_dataset(inputs.spark, options.dataset)
    return analysis.repair_dates(records, options.output, not options.day_first)


def _export(inputs: Inputs, options: Options) -> DataFrame:
    """Export a CSV dataset and a threat report as STIX bundles."""
    return export.run_export(
        inputs.spark,
        options.dataset,
        options.report,
        options.output,
        _build_producer(options),
    )


def _workflow(inputs: Inputs, options: Options) -> DataFrame:
    """Collect, analyse and export, resuming after the last completed stage."""
    return workflow.run_workflow(
        inputs.table("raw_messages"),
        inputs.table("initial_links"),
        _build_crawl_settings(inputs, options),
        inputs.table("lexicon"),
        inputs.table("stop_words"),
        options.output,
        options.batch_size,
        _build_producer(options),
        options.phrase_rules,
    )


def _ingest(inputs: Inputs, options: Options) -> DataFrame:
    """Load a JSON-lines export into a message table, quarantining invalid records."""
    archive.ingest_export(
        exports.read_lines(inputs.spark, options.lines), options.output
    )
    return archive.get_ingested_messages_table(inputs.spark, options.output).read()


def _poll(inputs: Inputs, options: Options) -> DataFrame:
    """Run every connector once over the archive."""
    return connector.run_poll(
        inputs.table("raw_messages"),
        inputs.table("connectors"),
        f"{options.output}/cursors",
        utc_now(),
        f"{options.output}/outbox",
        _build_producer(options),
    )


def _catch_up(inputs: Inputs, options: Options) -> DataFrame:
    """Send late-arriving and edited messages that polling missed."""
    return connector.run_catch_up(
        inputs.table("raw_messages"),
        inputs.table("connectors"),
        f"{options.output}/fetch_cursors",
        utc_now(),
        f"{options.output}/outbox",
        _build_producer(options),
        timedelta(minutes=options.settle_minutes),
    )


def _watch(inputs: Inputs, options: Options) -> DataFrame:
    """Run the connectors on message files as they arrive."""
    message_stream = runner.stream_messages(
        inputs.spark, options.arrivals, options.format
    )
    return delivery.run_connectors(
        message_stream,
        inputs.table("connectors"),
        options.output,
        _build_producer(options),
        options.interval,
    )


def _query(inputs: Inputs, options: Options) -> DataFrame:
    """Save the result of a predefined query as Parquet."""
    return publish_table(
        QUERIES[options.name](inputs.spark, inputs.data_dir), options.output
    )


def _build_crawl_settings(inputs: Inputs, options: Options) -> CrawlSettings:
    return CrawlSettings(
        inputs.keywords(), options.message_depth, options.channel_depth, options.hosts
    )


def _build_producer(options: Options) -> Producer:
    return Producer(options.platform, options.producer)


def _build_parser() -> argparse.ArgumentParser:
    crawl_parser = argparse.ArgumentParser(add_help=False)
    crawl_parser.add_argument(
        "--message-depth", type=int, default=CrawlSettings.message_depth
    )
    crawl_parser.add_argument(
        "--channel-depth", type=int, default=CrawlSettings.channel_depth
    )
    crawl_parser.add_argument("--batch-size", type=int, default=collection.BATCH_SIZE)
    crawl_parser.add_argument(
        "--hosts", nargs="+", default=LINK_HOSTS, help="hosts of channel links"
    )
    batch_parser = argparse.ArgumentParser(add_help=False)
    batch_parser.add_argument("batches", help="folder or glob of CSV batches")
    batch_parser.add_argument(
        "--batch-pattern", default=batches.FILE_PATTERN, help="names of batches"
    )
    scoring_parser = argparse.ArgumentParser(add_help=False)
    scoring_parser.add_argument(
        "--phrase-rules", action="store_true", help="score phrases and idioms too"
    )
    producer_parser = argparse.ArgumentParser(add_help=False)
    producer_parser.add_argument(
        "--platform", default=Producer.platform, help="the chat platform's name"
    )
    producer_parser.add_argument(
        "--producer", default="", help="the name to publish under"
    )
    streaming_parser = argparse.ArgumentParser(add_help=False)
    streaming_parser.add_argument(
        "--interval", help="such as '1 hour'; by default, stop when drained"
    )

    parser = argparse.ArgumentParser(prog="threatsift")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=job.__doc__, parents=parents)
        subparser.add_argument("--data", default=".", help="folder of the input tables")
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser

    add_command("collect", _collect, crawl_parser, scoring_parser)
    add_command("resume", _resume, crawl_parser, scoring_parser)
    add_command("audit", _audit, crawl_parser, scoring_parser)
    consolidate_parser = add_command("consolidate", _consolidate, streaming_parser)
    consolidate_parser.add_argument("dataset", help="the CSV dataset to start from")
    consolidate_parser.add_argument(
        "batches", help="folder in which CSV batches arrive"
    )
    consolidate_parser.add_argument(
        "--batch-pattern", default=batches.NUMBERED_BATCHES, help="their names"
    )
    add_command("track", _track)
    analyse_parser = add_command("analyse", _analyse, batch_parser, scoring_parser)
    analyse_parser.add_argument(
        "--dataset", help="CSV dataset to read if there is no batch"
    )
    add_command("label", _label, batch_parser, scoring_parser)
    repair_parser = add_command("repair", _repair)
    repair_parser.add_argument("dataset", help="the consolidated CSV dataset")
    repair_parser.add_argument(
        "--day-first", action="store_true", help="read 01/02/2024 as 1 February"
    )
    export_parser = add_command("export", _export, producer_parser)
    export_parser.add_argument("dataset", help="the consolidated CSV dataset")
    export_parser.add_argument("report", help="the JSON threat report")
    add_command("workflow", _workflow, crawl_parser, scoring_parser, producer_parser)
    add_command("ingest", _ingest).add_argument(
        "lines", help="folder or glob of JSON-lines files"
    )
    add_command("poll", _poll, producer_parser)
    add_command("catch-up", _catch_up, producer_parser).add_argument(
        "--settle-minutes",
        type=float,
        default=connector.SETTLE_TIME / timedelta(minutes=1),
        help="the longest that a fetch takes to appear in the archive",
    )
    watch_parser = add_command("watch", _watch, producer_parser, streaming_parser)
    watch_parser.add_argument("arrivals", help="folder in which message files arrive")
    watch_parser.add_argument(
        "--format", default="parquet", choices=["parquet", "orc", "json"]
    )
    add_command("query", _query).add_argument("name", choices=QUERIES, metavar="name")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and show the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = spark or build_session()
    options.job(Inputs(spark, options.data), options).show(10)
