"""Connector jobs: write a STIX bundle to an outbox table for each message in subscribed channels."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.times import as_utc
from threatsift.operators import connectors
from threatsift.operators.connectors import PLACEHOLDER_PATTERN
from threatsift.operators.messages import MESSAGE_KEY, TimeColumn, get_latest_fetches
from threatsift.operators.stix import Producer
from threatsift.sources import folders
from threatsift.sources.output_tables import AppendTable, KeyedTable, publish_table

SETTLE_TIME = timedelta(hours=1)

_OUTBOX_SCHEMA = """
    connector_id long, channel_id long, message_id long, channel string, name string,
    description string, valid_from timestamp, confidence int, indicator_id string,
    bundle_id string, bundle_json string, posted_second long"""
_RUN_PATH_PATTERN = r"/run-(\d+)(?:\.([^./]+)\.\d+)?/[^/]+\z"


def outbox(spark: SparkSession, folder: str) -> AppendTable:
    """Return the outbox table, which holds one row per connector and message version."""
    return AppendTable(spark, folder, _OUTBOX_SCHEMA, ["posted_second", "bundle_id"])


def read_delivery_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the outbox, adding each bundle's ``run`` and, for streaming writes, ``stream_id``."""
    outbox_table = outbox(spark, folder)
    path = F.col("_metadata.file_path") if outbox_table.runs() else F.lit("")
    run_number, stream_id = (
        F.regexp_extract(path, _RUN_PATH_PATTERN, group) for group in (1, 2)
    )
    lineage_columns = {
        "run": run_number.try_cast("int"),
        "stream_id": F.nullif(stream_id, F.lit("")),
    }
    return outbox_table.read().withColumns(lineage_columns)


def cursors(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the cursor table, which holds each connector's ``last_run`` in epoch seconds."""
    return KeyedTable(
        spark, folder, "connector_id long, last_run long", ["connector_id"]
    )


def run_poll(
    fetches: DataFrame,
    settings: DataFrame,
    state_dir: str,
    run_time: datetime,
    outbox_dir: str,
    producer: Producer = Producer(),
    time_column: TimeColumn = "ts",
) -> DataFrame:
    """Run every connector in ``settings`` once and return the rows appended to the outbox.

    A saved cursor overrides ``last_run`` in the settings. Cursors advance only after the bundles
    are written, and the outbox skips duplicates, so the job is safe to retry after any failure.

    With the default ``time_column``, messages posted before the cursor are never sent, even if
    they arrive late or are edited. Use :func:`run_catch_up` to send those.
    """
    spark = fetches.sparkSession
    cursor_table = cursors(spark, state_dir)
    saved_cursors = cursor_table.read().toDF("connector_id", "saved_run")
    effective_settings = settings.join(
        saved_cursors, "connector_id", "left"
    ).withColumn("last_run", F.expr("nvl(saved_run, last_run)"))
    latest_messages = connectors.get_latest_subscribed(
        fetches, effective_settings, "text", clock=time_column
    )
    deliveries = connectors.build_deliveries(
        latest_messages, effective_settings, time_column
    )
    appended = outbox(spark, outbox_dir).append_missing(
        connectors.build_message_bundles(deliveries, producer)
    )
    cursor_table.upsert(
        settings.selectExpr(
            "connector_id", f"{int(as_utc(run_time).timestamp())}L AS last_run"
        )
    )
    return appended


def run_catch_up(
    fetches: DataFrame,
    settings: DataFrame,
    state_dir: str,
    run_time: datetime,
    outbox_dir: str,
    producer: Producer = Producer(),
    settle_time: timedelta = SETTLE_TIME,
) -> DataFrame:
    """Send late-arriving and edited messages that polling misses, and return the appended rows.

    Any message fetched after the cursor is sent, regardless of when it was posted, unless that
    version is already in the outbox. Use a different ``state_dir`` than for polling, so that the
    first run starts from the settings' ``last_run``. Cursors lag ``run_time`` by ``settle_time``,
    the maximum delay before a fetch appears in the archive.
    """
    if settle_time < timedelta(0):
        raise ValueError("The settle time must not be negative")
    watermark = as_utc(run_time) - settle_time
    return run_poll(
        fetches, settings, state_dir, watermark, outbox_dir, producer, "fetched_at"
    )


def run_backfill(
    fetches: DataFrame,
    output_dir: str,
    producer: Producer = Producer(),
    pattern: str = PLACEHOLDER_PATTERN,
) -> DataFrame:
    """Publish one indicator per message, plus the producer identity they are attributed to."""
    spark = fetches.sparkSession
    identity = spark.sql("SELECT :json", {"json": producer.identity_json})
    folders.publish_version(spark, f"{output_dir}/identity", identity.write.text)
    latest_messages = get_latest_fetches(fetches, "channel", "ts", "text")
    indicators = connectors.with_stix_indicators(
        latest_messages, producer, pattern
    ).select(
        *MESSAGE_KEY,
        "name",
        "labels",
        "description",
        "valid_from",
        "confidence",
        "pattern",
        "indicator_json",
    )
    return publish_table(indicators, f"{output_dir}/indicators")
