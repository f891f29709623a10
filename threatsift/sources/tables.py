"""Input table schemas and readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.sources import folders

SCHEMAS = {
    "raw_messages": (
        "channel string, channel_id long, channel_title string, message_id long, sender_id long,"
        " ts timestamp, text string, fetched_at timestamp"
    ),
    "stored_messages": (
        "row_id long, sender_id string, date_text string, message string, sentiment string,"
        " compound double, channel_name string, affiliated_channel string, urls string,"
        " ip_addresses string, hashes string"
    ),
    "export_lines": "line_id long, file_name string, line string",
    "batch_files": "file_id long, file_name string, content string",
    "report_files": "report_id long, saved_at timestamp, content string",
    "crawl_log": (
        "entry_id long, logged_at timestamp, entry_kind string, link string, source_title string"
    ),
    "initial_links": "link string",
    "known_indicators": "pattern string, indicator_id string, valid_from timestamp, confidence int",
    "connectors": "connector_id long, channels string, confidence int, last_run long",
    "watch_keywords": "keyword string",
    "lexicon": "token string, kind string, valence double",
    "idioms": "phrase string, valence double",
    "stop_words": "word string",
}

# Evenly distributed partition keys for tables whose rows are expensive to process.
_REPARTITION_KEYS = {
    "raw_messages": ("channel_id", "message_id"),
    "stored_messages": ("row_id",),
    "export_lines": ("line_id",),
    "batch_files": ("file_id",),
    "report_files": ("report_id",),
}
_MIN_REPARTITION_BYTES = 512 * 1024
_MIN_SPLIT_BYTES = 4 * 1024 * 1024

MAX_KEYWORDS = 100_000


def read_table(
    spark: SparkSession, data_dir: str, name: str, repartition: bool = True
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with its declared schema.

    Spark's minimum split size is 4 MB, so text processing on a small table would leave most cores
    idle. Small tables are repartitioned across all cores unless ``repartition`` is false. Tables
    that already have enough parallelism are never shuffled here.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    if repartition and name in _REPARTITION_KEYS:
        parallelism = spark.sparkContext.defaultParallelism
        size_bytes = folders.size_in_bytes(spark, path)
        if _MIN_REPARTITION_BYTES < size_bytes < parallelism // 2 * _MIN_SPLIT_BYTES:
            return df.repartition(parallelism, *_REPARTITION_KEYS[name])
    return df


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_messages(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read fetched messages from trusted Parquet, ORC or JSON Lines files at ``path``."""
    return spark.read.load(path, file_format, SCHEMAS["raw_messages"])


def read_keywords(
    spark: SparkSession, data_dir: str, at_most: int = MAX_KEYWORDS
) -> list[str]:
    """Collect the watch keywords, raising if they exceed ``at_most``, as every task gets a copy."""
    keywords_df = read_table(spark, data_dir, "watch_keywords").filter(
        "keyword IS NOT NULL"
    )
    rows = keywords_df.take(at_most + 1)
    if len(rows) > at_most:
        raise ValueError(f"The watch list has more than {at_most:,} keywords")
    return [row.keyword for row in rows]
