"""Sharing queries: STIX objects, bundle exports and delivery to a threat intelligence platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.times import utc_now
from threatsift.jobs import archive, connector, export
from threatsift.jobs.parallel import run_concurrently
from threatsift.operators import connectors, dataset, saved_reports, stix
from threatsift.plans.inputs import Inputs
from threatsift.sources import batches
from threatsift.streaming import delivery


def ioc_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored IOC lists into one row per entry, with its IOC type."""
    messages_df = Inputs(spark, data_dir).table("stored_messages")
    return stix.explode_iocs(messages_df).select("row_id", "position", "kind", "value")


def stix_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a STIX indicator for each IOC in the stored records that have a valid date."""
    return stix.indicators(Inputs(spark, data_dir).dated()).drop("channel_name")


def stix_actors_and_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a threat actor for each channel, with a campaign that spans its messages."""
    records_df = dataset.dated(Inputs(spark, data_dir).table("stored_messages"))
    return stix.build_actors_and_campaigns(records_df).drop("actor_id", "campaign_id")


def stix_report_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the text of a STIX summary report for each saved analysis report."""
    return saved_reports.build_digests(
        Inputs(spark, data_dir).table("report_files", spread=True)
    ).drop("saved_at")


def export_stix_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored dataset and latest analysis report as bundles and return their objects."""
    inputs = Inputs(spark, data_dir)
    dataset_path = inputs.output("dataset")
    latest_report_df = saved_reports.get_latest_analysis(
        inputs.table("report_files", spread=True), "report_id"
    )
    _, report_path = run_concurrently(
        spark,
        lambda: batches.write_dataset(inputs.table("stored_messages"), dataset_path),
        lambda: inputs.unpacked(latest_report_df, "report_id", "json"),
    )
    return export.run_export(spark, dataset_path, report_path, inputs.output("export"))


def stix_channel_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each channel as small self-contained bundles and audit the written files."""
    inputs = Inputs(spark, data_dir)
    return export.export_channel_bundles(inputs.stored(), inputs.output("bundles"))


def export_campaign_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each cluster as a campaign and return its indicator and channel relationships."""
    inputs = Inputs(spark, data_dir)
    relationships_df = export.export_campaigns(
        inputs.stored(), inputs.table("stop_words"), inputs.output("campaigns")
    )
    return relationships_df.select(
        *(
            "cluster",
            "relationship_type",
            "source",
            "messages",
            "first_seen",
            "last_seen",
        ),
        *("campaign_first_seen", "campaign_last_seen"),
        *("relationship_id", "source_ref", "target_ref"),
    )


def message_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every archived message as an indicator with attribution and data markings."""
    inputs = Inputs(spark, data_dir)
    indicators_df = connector.run_backfill(inputs.fetches(), inputs.output("backfill"))
    return indicators_df.withColumn("labels", F.array_join("labels", ","))


def connector_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each connector would send next per subscribed channel, without writing."""
    inputs = Inputs(spark, data_dir)
    return connectors.summarize_backlog(
        inputs.table("raw_messages"), inputs.table("connectors")
    )


def connector_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each connector once and return the bundles appended to the outbox."""
    inputs = Inputs(spark, data_dir)
    new_bundles_df = connector.run_poll(
        inputs.table("raw_messages"),
        inputs.table("connectors"),
        inputs.output("cursors"),
        utc_now(),
        inputs.output("outbox"),
    )
    return new_bundles_df.drop("indicator_id", "bundle_id", "posted_second")


def connector_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Switch from polling to streaming on one outbox and report which mode sent each bundle."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("connectors")
    settings_df = inputs.table("connectors")
    fetches_df = inputs.table("raw_messages")
    outbox_path = f"{folder}/outbox"
    connector.run_poll(
        fetches_df, settings_df, f"{folder}/cursors", utc_now(), outbox_path
    )
    delivery.run_connectors(inputs.fetch_stream(), settings_df, folder)
    return connector.read_delivery_log(spark, outbox_path).selectExpr(
        *(
            "connector_id",
            "channel_id",
            "message_id",
            "channel",
            "description",
            "valid_from",
        ),
        "nvl2(stream_id, 'stream', 'poll') AS sent_by",
    )


def connector_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a poll, then deliver and flag the late arrivals and edits that it missed."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.output("connectors")
    settings_df = inputs.table("connectors")
    fetches_df = inputs.table("raw_messages")
    outbox_path = f"{folder}/outbox"
    connector.run_poll(
        fetches_df, settings_df, f"{folder}/cursors", utc_now(), outbox_path
    )
    connector.run_catch_up(
        fetches_df, settings_df, f"{folder}/fetch_cursors", utc_now(), outbox_path
    )
    return connector.read_delivery_log(spark, outbox_path).selectExpr(
        *(
            "connector_id",
            "channel_id",
            "message_id",
            "channel",
            "description",
            "valid_from",
        ),
        "run > 1 AS caught_up",
    )


def upsert_known_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exported indicators into the platform's store and return it with per-row outcomes."""
    inputs = Inputs(spark, data_dir)
    store = archive.get_indicator_store(spark, inputs.output("store"))
    store.upsert(inputs.table("known_indicators"))
    outcomes_df = archive.merge_indicators(store, stix_indicators(spark, data_dir))
    return (
        store.read()
        .join(outcomes_df, "pattern", "left")
        .selectExpr(
            "pattern",
            "indicator_id",
            "nvl2(outcome, previous_id, indicator_id) AS previous_id",
            "valid_from",
            "confidence",
            "nvl(occurrences, 0) AS occurrences",
            "nvl(outcome, 'kept') AS outcome",
        )
    )
