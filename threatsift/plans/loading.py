"""Ingestion queries for message exports, CSV batches, the stored dataset and saved reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.jobs import analysis, archive
from threatsift.operators import dataset, saved_reports
from threatsift.operators.messages import MESSAGE_KEY, get_latest_fetches
from threatsift.plans.inputs import Inputs
from threatsift.sources import batches, documents, exports, whole_files
from threatsift.sources.output_tables import publish_table


def ingest_message_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export into message and quarantine tables and return each line's status."""
    inputs = Inputs(spark, data_dir)
    output_dir = inputs.output("ingest")
    archive.ingest_export(inputs.table("export_lines", spread=True), output_dir)
    accepted_df = (
        archive.get_ingested_messages_table(spark, output_dir)
        .read()
        .selectExpr("*", "'accepted' AS status")
    )
    rejected_df = archive.get_quarantine_table(spark, output_dir).read()
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True).select(
        "line_id", "status", *exports.FIELDS
    )


def merge_export_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export into the archive, and return the archive with each message's outcome."""
    inputs = Inputs(spark, data_dir)
    table = archive.get_message_archive(spark, inputs.output("archive"))
    table.upsert(get_latest_fetches(inputs.fetches()))
    changes_df = archive.merge_export(table, inputs.table("export_lines", spread=True))
    merged_df = table.read().join(
        changes_df.select(*MESSAGE_KEY, "outcome"), list(MESSAGE_KEY), "left"
    )
    return merged_df.selectExpr(*exports.FIELDS, "nvl(outcome, 'kept') AS outcome")


def read_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all readable CSV batches, matching columns by header regardless of file layout."""
    records_df = batches.read_batches(spark, Inputs(spark, data_dir).batch_folder())
    return records_df.select(
        whole_files.extract_file_id("file_id"), *batches.RECORD_COLUMNS
    )


def batch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch file's load status, failure reason and missing fields."""
    return batches.audit(
        batches.parse_files(Inputs(spark, data_dir).table("batch_files", spread=True))
    )


def compact_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all batches into one uncleaned dataset with a stable key per record."""
    inputs = Inputs(spark, data_dir)
    return analysis.compact_batches(
        spark, inputs.batch_folder(), inputs.output("dataset")
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored dataset with the batches; each row has a ``row_id`` or a ``file_id``."""
    inputs = Inputs(spark, data_dir)
    files_df = inputs.table("batch_files", spread=True).drop("file_name")
    return dataset.union_by_name(
        inputs.table("stored_messages"),
        batches.to_records(batches.parse_files(files_df)),
    )


def load_stored_dataset(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Save the serialized dataset as a typed table and return its scores and IOC counts."""
    inputs = Inputs(spark, data_dir)
    typed_df = publish_table(
        dataset.typed(inputs.stored(), strict), inputs.output("typed")
    )
    return typed_df.selectExpr(
        "row_id",
        "sender_id",
        "ts",
        "channel_name",
        "message",
        "scores.*",
        "size(urls) AS url_count",
        "size(ip_addresses) AS ip_count",
        "size(hashes) AS hash_count",
    )


def validate_stored_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored rows that are invalid for export and list their validation errors."""
    inputs = Inputs(spark, data_dir)
    invalid_df = dataset.find_invalid_records(inputs.table("stored_messages"))
    quarantine_df = publish_table(invalid_df, inputs.output("quarantine"))
    return quarantine_df.selectExpr("row_id", "explode(problems) AS (problem, entries)")


def repair_stored_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the stored dataset with normalized dates and report how each date was parsed."""
    inputs = Inputs(spark, data_dir)
    parsed_dates_df = analysis.repair_dates(inputs.stored(), inputs.output("repaired"))
    return parsed_dates_df.select(
        "row_id", "date_form", "is_ambiguous", "ts", "repaired_text"
    )


def read_threat_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved JSON report's format and summary metrics; mark corrupt ones 'broken'."""
    inputs = Inputs(spark, data_dir)
    report_dir = inputs.unpacked(
        inputs.table("report_files", spread=True), "report_id", "json"
    )
    files_df = whole_files.read_files(
        spark, report_dir, documents.FILE_PATTERN, with_empty=True
    )
    return saved_reports.extract_summary_metrics(
        files_df.select(whole_files.extract_file_id("report_id"), "content")
    )


def report_channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's volume and sentiment per saved report, with its previous values."""
    return saved_reports.build_channel_history(
        Inputs(spark, data_dir).table("report_files", spread=True)
    )
