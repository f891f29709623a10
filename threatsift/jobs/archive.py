"""Incremental loads for the message archive and the indicator store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threatsift.functions.stix import stix_id
from threatsift.jobs.parallel import run_concurrently
from threatsift.operators.messages import MESSAGE_KEY
from threatsift.sources import exports
from threatsift.sources.output_tables import AppendTable, KeyedTable
from threatsift.sources.partitions import Partitioning
from threatsift.sources.scratch import materialize
from threatsift.sources.tables import SCHEMAS

_LINE_KEY = ("file_name", "line_no")
_INITIAL_ID_RANGE_SIZE = 1_024


def get_ingested_messages_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of accepted export lines, parsed as raw messages."""
    schema = f"line_id long, file_name string, line_no long, {SCHEMAS['raw_messages']}"
    return AppendTable(spark, f"{output_dir}/messages", schema, _LINE_KEY)


def get_quarantine_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of rejected export lines, with the raw text and the reason in ``status``."""
    schema = f"{SCHEMAS['export_lines']}, line_no long, status string"
    return AppendTable(spark, f"{output_dir}/quarantine", schema, _LINE_KEY)


def ingest_export(lines: DataFrame, output_dir: str) -> None:
    """Append lines that have not been ingested yet to the message table or the quarantine table.

    Lines are keyed by ``file_name`` and ``line_no``. If ``line_no`` is missing, ``line_id`` is used
    instead and is assumed to be stable across runs.
    """
    spark = lines.sparkSession
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.col("line_id"))
    parsed = materialize(
        exports.parse_lines(lines).withColumn(
            "line", F.expr("IF(status = 'accepted', NULL, line)")
        )
    )
    accepted = parsed.filter("status = 'accepted'").drop("line", "status")
    rejected = parsed.filter("status != 'accepted'").drop(*exports.FIELDS)
    run_concurrently(
        spark,
        lambda: get_ingested_messages_table(spark, output_dir).append_missing(accepted),
        lambda: get_quarantine_table(spark, output_dir).append_missing(rejected),
    )


def get_message_archive(
    spark: SparkSession, folder: str, buckets: int = 16
) -> KeyedTable:
    """Return the archive table, which holds the latest version of each message.

    It is partitioned by channel hash bucket and by message id ranges that double in size. Exports
    mostly contain a channel's latest ids, so a merge can prune the older ranges. Set ``buckets``
    above the number of channels in an export to prune other channels too.
    """
    id_range = f"floor(log2(greatest(message_id DIV {_INITIAL_ID_RANGE_SIZE // 2}, 1)))"
    partitioning = Partitioning(
        f"{id_range} * {buckets} + pmod(xxhash64(channel_id), {buckets})"
    )
    schema = SCHEMAS["raw_messages"]
    return KeyedTable(spark, folder, schema, MESSAGE_KEY, partitioning=partitioning)


def merge_export(archive: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert the accepted lines that are newer than the archive; return each with its ``outcome``.

    Reads only the archive's keys and fetch timestamps, and writes only the changed rows.
    """
    latest_first_window = Window.partitionBy(*MESSAGE_KEY).orderBy(
        F.desc("fetched_at"), F.desc("line_id")
    )
    incoming = (
        exports.parse_lines(lines)
        .filter("status = 'accepted'")
        .withColumn("age", F.row_number().over(latest_first_window))
        .filter("age = 1")
    )
    changes = (
        archive.lookup(incoming.select(*exports.FIELDS))
        .selectExpr(*exports.FIELDS, "stored.fetched_at AS stored_at")
        .filter("stored_at IS NULL OR fetched_at > stored_at")
        .selectExpr(
            *exports.FIELDS, "nvl2(stored_at, 'updated', 'inserted') AS outcome"
        )
    )
    return archive.upsert(changes)


def get_indicator_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the platform's indicator table, keyed by pattern."""
    return KeyedTable(spark, folder, SCHEMAS["known_indicators"], ["pattern"])


def merge_indicators(store: KeyedTable, indicators: DataFrame) -> DataFrame:
    """Upsert indicators by pattern, keeping the stored id, earliest time and highest confidence.

    Returns each input pattern with its ``previous_id``, ``occurrences`` and ``outcome``.
    """
    incoming = indicators.groupBy("pattern").agg(
        F.expr("min(valid_from) AS valid_from"),
        F.expr("max(confidence) AS confidence"),
        F.expr("count(*) AS occurrences"),
    )
    max_confidence = "greatest(confidence, stored.confidence)"
    is_unchanged = (
        f"stored.valid_from <= valid_from AND stored.confidence <=> {max_confidence}"
    )
    merged = store.lookup(incoming).select(
        "pattern",
        F.coalesce("stored.indicator_id", stix_id("indicator", "pattern")).alias(
            "indicator_id"
        ),
        F.expr("least(valid_from, stored.valid_from) AS valid_from"),
        F.expr(f"{max_confidence} AS confidence"),
        F.expr("stored.indicator_id AS previous_id"),
        "occurrences",
        F.expr(
            f"IF(stored IS NULL, 'inserted', IF({is_unchanged}, 'kept', 'updated')) AS outcome"
        ),
    )
    store.upsert(
        merged.filter("outcome != 'kept'").drop("previous_id", "occurrences", "outcome")
    )
    return merged.select("pattern", "previous_id", "occurrences", "outcome")
