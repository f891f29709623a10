"""Parsing of saved JSON reports, which come in two formats and may be malformed.

Each function takes one row per file, with the whole file in ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.json_values import (
    as_count,
    as_display_text,
    parse_json_object,
)
from threatsift.operators.ordering import with_lag_columns
from threatsift.operators.reports import TOP_THREATS
from threatsift.sources.scratch import materialize

# Analysis reports nest these metrics under "summary"; collection reports have them at top level.
_SUMMARY_FIELDS = """total_messages variant, unique_channels variant,
    date_range struct<start variant, end variant>,
    threat_levels struct<high variant, medium variant, low variant>"""
_COMBINED_REPORT_SCHEMA = f"""{_SUMMARY_FIELDS}, summary struct<{_SUMMARY_FIELDS}>,
    ioc_summary struct<total_urls variant, total_ips variant, total_hashes variant>,
    top_threats array<variant>, channel_statistics array<variant>"""


def extract_summary_metrics(files: DataFrame) -> DataFrame:
    """Detect each file's ``shape`` (analysis, collection or broken) and extract summary metrics."""
    has_total = "NOT is_variant_null(report.total_messages) AND report.total_messages IS NOT NULL"
    classified = _parse_reports(files).selectExpr(
        "*",
        f"""CASE WHEN report.summary IS NOT NULL THEN 'analysis'
                 WHEN {has_total} THEN 'collection' ELSE 'broken' END AS shape""",
    )
    normalized = classified.withColumn(
        "report", F.expr("IF(shape = 'broken', NULL, report)")
    ).selectExpr(
        "*",
        """nvl(report.summary, struct(report.total_messages, report.unique_channels,
                                      report.date_range, report.threat_levels)) AS figures""",
    )

    def extract_count(path: str) -> str:
        return f"{as_count(path)} AS {path.rpartition('.')[2]}"

    return normalized.selectExpr(
        *files.drop("content").columns,
        "shape",
        extract_count("figures.total_messages"),
        extract_count("figures.unique_channels"),
        "string(figures.date_range.start) AS date_start",
        "string(figures.date_range.end) AS date_end",
        *(
            extract_count(f"figures.threat_levels.{level}")
            for level in ("high", "medium", "low")
        ),
        *(
            extract_count(f"report.ioc_summary.total_{ioc_type}")
            for ioc_type in ("urls", "ips", "hashes")
        ),
        "array_size(report.top_threats) AS top_threats",
    )


def build_channel_history(files: DataFrame) -> DataFrame:
    """Return each channel entry in the analysis reports with that channel's previous metrics.

    ``files`` must have ``report_id`` and ``saved_at`` columns, which are used for ordering.
    """

    def extract_field(key: str, data_type: str, alias: str) -> str:
        return f"""try_variant_get(entry, '$["{key}"]', '{data_type}') AS {alias}"""

    channel_stats = (
        _parse_analysis_reports(files)
        .selectExpr(
            "report_id",
            "saved_at",
            "posexplode(report.channel_statistics) AS (place, entry)",
        )
        .selectExpr(
            "report_id",
            "place + 1 AS position",
            "saved_at",
            extract_field("Channel Name", "string", "channel_name"),
            extract_field("Message", "long", "messages"),
            extract_field("Compound_Sentiment", "double", "mean_compound"),
            extract_field("URLs", "long", "url_count"),
            extract_field("IP_Addresses", "long", "ip_count"),
            extract_field("Hashes", "long", "hash_count"),
        )
    )
    lag_cols = {"previous_messages": "messages", "previous_mean": "mean_compound"}
    return with_lag_columns(
        materialize(channel_stats),
        ["channel_name"],
        ["saved_at", "report_id", "position"],
        lag_cols,
    )


def get_latest_analysis(files: DataFrame, tie_breaker: str) -> DataFrame:
    """Return the latest analysis report file by ``saved_at``, or no rows if there is none."""
    return (
        _parse_analysis_reports(files)
        .drop("report")
        .orderBy(F.desc("saved_at"), F.desc(tie_breaker))
        .limit(1)
    )


def build_digests(files: DataFrame) -> DataFrame:
    """Render each analysis report as text, adding ``top_threats_text`` and a full ``description``."""

    def format_line(label: str, value: str) -> str:
        return f"'{label}: ' || {as_display_text(value)}"

    def format_count_line(label: str, key: str) -> str:
        array_sql = f"try_variant_get(threat, '$.{key}', 'array<variant>')"
        return f"'{label}: ' || nvl(array_size({array_sql}), 0)"

    threat_lines = [
        format_line("Channel", "variant_get(threat, '$.channel')"),
        format_line("Date", "variant_get(threat, '$.date')"),
        format_line("Sentiment Score", "variant_get(threat, '$.sentiment_score')"),
        format_count_line("URLs", "urls"),
        format_count_line("IPs", "ips"),
        format_count_line("Hashes", "hashes"),
        "'---'",
    ]
    threat_blocks = f"transform(slice(report.top_threats, 1, {TOP_THREATS}), threat -> {_text(threat_lines)})"
    report_lines = [
        "'Threat Intelligence Report'",
        "repeat('-', 25)",
        format_line("Total Messages", "report.summary.total_messages"),
        format_line("Unique Channels", "report.summary.unique_channels"),
        "'Threat Levels:'",
        format_line("- High", "report.summary.threat_levels.high"),
        format_line("- Medium", "report.summary.threat_levels.medium"),
        format_line("- Low", "report.summary.threat_levels.low"),
        "'Date Range:'",
        format_line("- Start", "report.summary.date_range.start"),
        format_line("- End", "report.summary.date_range.end"),
        "'Top Threats:'",
        "nullif(top_threats_text, '')",
    ]
    return (
        _parse_analysis_reports(files)
        .withColumn(
            "top_threats_text",
            F.expr(rf"nvl(array_join({threat_blocks}, '\n'), 'No top threats found.')"),
        )
        .withColumn("description", F.expr(_text(report_lines)))
        .drop("report", "content")
    )


def _text(lines: list[str]) -> str:
    return rf"concat_ws('\n', {', '.join(lines)})"


def _parse_reports(files: DataFrame) -> DataFrame:
    # explode acts as an optimizer barrier, so later filters and field accesses don't re-parse JSON.
    report = F.explode(F.array(parse_json_object("content", _COMBINED_REPORT_SCHEMA)))
    return files.withColumn("report", report)


def _parse_analysis_reports(files: DataFrame) -> DataFrame:
    return _parse_reports(files).filter("report.summary IS NOT NULL")
