"""Read and write the JSON documents that jobs produce: reports and STIX bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.functions.stix import JSON_OPTIONS, OBJECT_TYPE

_THREAT_REPORT_SCHEMA = """
    summary struct<total_messages long, unique_channels long,
                   date_range struct<start string, end string>,
                   threat_levels struct<high long, medium long, low long>>,
    top_threats array<struct<message string, channel string, date string, sentiment_score double,
                             urls array<string>, ips array<string>, hashes array<string>>>,
    channel_statistics array<struct<`Channel Name` string, Message long, Compound_Sentiment double,
                                    URLs long, IP_Addresses long, Hashes long>>,
    ioc_summary struct<total_urls long, total_ips long, total_hashes long>,
    generated_at string"""

FILE_PATTERN = "*.json"


def write_report(report: DataFrame, path: str) -> None:
    """Write a single-row report to a new folder as one JSON document, including null fields."""
    report.coalesce(1).write.json(path, ignoreNullFields=False)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a threat report, failing fast if it is malformed."""
    return spark.read.json(path, _THREAT_REPORT_SCHEMA, multiLine=True, mode="FAILFAST")


def write_bundles(bundles: DataFrame, path: str, one_per_file: bool = True) -> None:
    """Write STIX bundles to a new folder, either one per file or as JSON Lines."""
    bundles.write.options(**JSON_OPTIONS, maxRecordsPerFile=int(one_per_file)).json(
        path
    )


def read_bundles(spark: SparkSession, path: str) -> DataFrame:
    """Read STIX bundles written by :func:`write_bundles`."""
    schema = f"type string, id string, objects array<{OBJECT_TYPE}>"
    return spark.read.json(path, schema, mode="FAILFAST")
