"""Incrementally merge batches from overlapping collections into one deduplicated dataset.

Output directory layout::

    dataset/       CSV dataset for analysis and export; each commit appends only new messages
    counts/        number of source records and batch files per message
    quarantine/    records without a valid date, with their source file names
    skipped/       unreadable batch files, with the reason each was skipped
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.jobs.parallel import run_concurrently
from threatsift.operators import dataset
from threatsift.operators.messages import BASE_COLUMNS
from threatsift.sources import batches, folders, whole_files
from threatsift.sources.batches import RECORD_COLUMNS
from threatsift.sources.output_tables import AppendTable, KeyedTable
from threatsift.sources.scratch import materialize
from threatsift.streaming.runner import run_stream


def consolidate(
    initial_df: DataFrame,
    input_dir: str,
    output_dir: str,
    batch_pattern: str = batches.NUMBERED_BATCHES,
    interval: str | None = None,
) -> DataFrame:
    """Merge the batch files arriving in ``input_dir`` into ``initial_df`` and return the result.

    Files matching ``batch_pattern`` are read but never modified. Records are deduplicated on
    sender, date, text and channel, with the remaining columns taken from one of the duplicates.
    ``copies`` counts a message's records and ``batches`` counts their source files. ``initial_df``
    is only read on the first call, and retrying a failed micro-batch does not double-count.
    """
    spark = initial_df.sparkSession
    if not _counts_table(spark, output_dir).has_commit(0):
        _merge(
            initial_df.withColumn("file_name", F.lit(None).cast("string")),
            output_dir,
            0,
        )

    def commit_batch(files_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(
            batches.to_records(batches.parse_files(files_df), keep_files=True)
        )
        # The file stream silently skips zero-byte files, so list them separately.
        empty_df = whole_files.list_empty_files(
            files_df.sparkSession, input_dir, batch_pattern
        )
        corrupt_df = parsed_df.filter("status != 'ok'").select("file_name", "status")
        skipped_df = corrupt_df.union(empty_df.selectExpr("file_name", "'empty'"))
        skipped_files_table(spark, output_dir).append_missing(skipped_df)
        _merge(parsed_df.filter("record_no IS NOT NULL"), output_dir, batch_id + 1)

    stream_df = batches.stream_batch_files(spark, input_dir, batch_pattern)
    run_stream(stream_df, output_dir, commit_batch, interval)
    return read_consolidated(spark, output_dir)


def read_consolidated(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the deduplicated messages with their ``copies`` and ``batches`` counts."""
    messages_df = batches.read_written(spark, f"{output_dir}/dataset").select(
        "*", _message_key()
    )
    joined_df = messages_df.join(_counts_table(spark, output_dir).read(), "message_key")
    return joined_df.select(*RECORD_COLUMNS, "copies", "batches")


def skipped_files_table(spark: SparkSession, output_dir: str) -> AppendTable:
    """Return the table of unreadable batch files, with the reason in ``status``."""
    schema = "file_name string, status string"
    return AppendTable(spark, f"{output_dir}/skipped", schema, ["file_name"])


def read_quarantined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records with no valid date. ``file_name`` is null for the initial dataset."""
    return spark.read.parquet(f"{output_dir}/quarantine", recursiveFileLookup=True)


def _merge(records_df: DataFrame, output_dir: str, commit_id: int) -> None:
    """Merge records idempotently, writing each output once per commit and the counts last."""
    spark = records_df.sparkSession
    counts_table = _counts_table(records_df.sparkSession, output_dir)
    normalize_exprs = (
        (
            "IF(abs(compound) < double('inf'), compound, NULL) AS compound"
            if column == "compound"
            else f"nullif({column}, '') AS {column}"
        )
        for column in RECORD_COLUMNS
    )
    records_df = records_df.selectExpr("file_name", *normalize_exprs)
    grouped_records = dataset.dated(records_df).groupBy(_message_key())
    deduplicated_df = grouped_records.agg(
        F.max(F.struct(*RECORD_COLUMNS)).alias("record"),
        F.expr("count(*) AS copies"),
        F.expr("count(DISTINCT file_name) AS batches"),
    )
    joined_df = materialize(counts_table.lookup(deduplicated_df, before=commit_id))
    write_new = partial(
        batches.write_dataset, joined_df.filter("stored IS NULL").select("record.*")
    )
    write_undated = dataset.filter_undated(records_df).write.parquet
    subdir = f"step-{commit_id:010d}"
    run_concurrently(
        spark,
        lambda: folders.write_once(spark, f"{output_dir}/dataset", subdir, write_new),
        lambda: folders.write_once(
            spark, f"{output_dir}/quarantine", subdir, write_undated
        ),
    )
    total_exprs = (
        f"{column} + nvl(stored.{column}, 0) AS {column}"
        for column in ("copies", "batches")
    )
    counts_table.upsert(joined_df.selectExpr("message_key", *total_exprs), commit_id)


def _counts_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    schema = "message_key string, copies long, batches long"
    return KeyedTable(spark, f"{output_dir}/counts", schema, ["message_key"])


def _message_key() -> Column:
    return F.sha2(F.to_json(F.struct(*BASE_COLUMNS)), 256).alias("message_key")
