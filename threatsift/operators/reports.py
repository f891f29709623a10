"""Summaries and reports. ``facts`` arguments take the output of :func:`select_report_columns`."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from threatsift.functions.indicators import extract_analysis_iocs
from threatsift.functions.levels import (
    LEVEL_COUNT_COLUMNS,
    THREAT_LEVELS,
    collection_level,
    nan_to_null,
    count_levels,
)
from threatsift.functions.packing import packed_length
from threatsift.functions.text import sanitize
from threatsift.functions.times import (
    parse_stored_time,
    stored_time_text,
    utc_day,
    utc_month,
)
from threatsift.operators.ordering import rank_rows, rank_top_n
from threatsift.sources.scratch import materialize_with_count

TOP_CHANNELS = 10
TOP_THREATS = 5
EXCERPT_LENGTH = 500

# Summary metrics, nested as they appear in both JSON report formats.
_SUMMARY_FIELDS = (
    "total_messages",
    "unique_channels",
    "struct(date_start AS start, date_end AS end) AS date_range",
    "struct(high, medium, low) AS threat_levels",
)
_MESSAGE_COUNT_ORDER = ("-messages", "channel_name")
_IOC_TOTALS = ("total_urls", "total_ips", "total_hashes")


def collection_summary(records: DataFrame) -> DataFrame:
    """Compute summary metrics from stored scores and IOC lists; empty input yields no rows."""
    classified = records.withColumns(
        {
            "ts": parse_stored_time("date_text"),
            "threat_level": collection_level("compound"),
        }
    )
    return classified.agg(
        F.expr("count(*) AS total_messages"),
        F.expr("count(DISTINCT channel_name) AS unique_channels"),
        stored_time_text(F.min("ts")).alias("date_start"),
        stored_time_text(F.max("ts")).alias("date_end"),
        *count_levels(),
        F.sum(packed_length("urls")).alias("total_urls"),
        F.sum(packed_length("ip_addresses")).alias("total_ips"),
        F.sum(packed_length("hashes")).alias("total_hashes"),
    ).filter("total_messages > 0")


def collection_report(summary: DataFrame) -> DataFrame:
    """Nest a :func:`collection_summary` into its JSON report schema, with IOC totals as strings."""
    totals_sql = ", ".join(f"string({name}) AS {name}" for name in _IOC_TOTALS)
    return summary.selectExpr(*_SUMMARY_FIELDS, f"struct({totals_sql}) AS ioc_summary")


def select_report_columns(cleaned_messages: DataFrame) -> DataFrame:
    """Select only the per-message columns that the reports need."""
    return cleaned_messages.selectExpr(
        "row_id",
        "ts",
        "channel_name",
        "compound",
        "threat_level",
        "size(urls) AS url_count",
        "size(ips) AS ip_count",
        "size(hashes) AS hash_count",
    )


def channel_totals(facts: DataFrame) -> DataFrame:
    """Aggregate metrics per channel. Messages with a null channel name form their own group."""
    return facts.groupBy("channel_name").agg(
        F.expr("count(*) AS messages"),
        F.expr("avg(compound) AS mean_compound"),
        F.expr("sum(url_count) AS url_count"),
        F.expr("sum(ip_count) AS ip_count"),
        F.expr("sum(hash_count) AS hash_count"),
        *count_levels(),
        F.expr("min(ts) AS first_seen"),
        F.expr("max(ts) AS last_seen"),
    )


def rank_channels(channels: DataFrame) -> DataFrame:
    """Return the named channels in :func:`channel_totals` with a 1-based ``rank`` by message count."""
    named_channels, channel_count = materialize_with_count(
        channels.filter("channel_name IS NOT NULL")
    )
    return rank_rows(named_channels, _MESSAGE_COUNT_ORDER, channel_count)


def top_channels(channels: DataFrame, limit: int = TOP_CHANNELS) -> DataFrame:
    """Return the named channels in :func:`channel_totals` with the most messages."""
    return (
        channels.filter("channel_name IS NOT NULL")
        .orderBy(*map(F.expr, _MESSAGE_COUNT_ORDER))
        .limit(limit)
    )


def compute_summary_metrics(channels: DataFrame) -> DataFrame:
    """Aggregate :func:`channel_totals` into exactly one row, even for empty input."""
    return channels.agg(
        F.expr("nvl(sum(messages), 0) AS total_messages"),
        F.expr("count(channel_name) AS unique_channels"),
        utc_day(F.min("first_seen")).alias("date_start"),
        utc_day(F.max("last_seen")).alias("date_end"),
        *(F.expr(f"nvl(sum({level}), 0) AS {level}") for level in LEVEL_COUNT_COLUMNS),
        F.expr("nvl(sum(url_count), 0) AS total_urls"),
        F.expr("nvl(sum(ip_count), 0) AS total_ips"),
        F.expr("nvl(sum(hash_count), 0) AS total_hashes"),
    )


def count_by_threat_level(facts: DataFrame) -> DataFrame:
    """Count ``messages`` per ``threat_level``, reporting 0 for levels that do not occur."""
    stack_args = ", ".join(f"'{level}', {level.lower()}" for level in THREAT_LEVELS)
    return facts.agg(*count_levels()).selectExpr(
        f"stack({len(THREAT_LEVELS)}, {stack_args}) AS (threat_level, messages)"
    )


def build_overview(channels: DataFrame) -> DataFrame:
    """Format :func:`compute_summary_metrics` for display, listing the top channels one per line."""
    line_sql = "channel_name || ': ' || messages"
    lines = _to_array_subquery(top_channels(channels), _MESSAGE_COUNT_ORDER, line_sql)
    return _format_dates(compute_summary_metrics(channels)).withColumn(
        "top_channels", F.array_join(lines, "\n")
    )


def top_threats(
    facts: DataFrame, records: DataFrame, limit: int = TOP_THREATS
) -> DataFrame:
    """Rank the most negative high-threat messages, with an excerpt and IOCs from the full text.

    Message text is joined from the stored ``records``, so ``facts`` does not need to include it.
    """
    high_threats = facts.filter("threat_level = 'High'").select(
        "row_id", "compound", "channel_name", "ts"
    )
    ranked = F.broadcast(rank_top_n(high_threats, ["compound", "row_id"], limit))
    messages = records.select("row_id", sanitize("message").alias("message"))
    threats = messages.join(ranked, "row_id").orderBy("rank").limit(limit)
    return threats.select(
        "rank",
        "row_id",
        F.expr(f"left(message, {EXCERPT_LENGTH}) AS message"),
        F.expr("channel_name AS channel"),
        stored_time_text("ts").alias("date_text"),
        F.expr("compound AS sentiment_score"),
        *(iocs.alias(name) for name, iocs in extract_analysis_iocs("message").items()),
    )


def threat_report(
    channels: DataFrame, threats: DataFrame, generated_at: str
) -> DataFrame:
    """Build a nested report from :func:`channel_totals` and :func:`top_threats`; no row if empty."""
    threat_sql = "struct(message, channel, date_text AS date, sentiment_score, urls, ips, hashes)"
    channel_sql = """struct(
        channel_name AS `Channel Name`, messages AS Message, mean_compound AS Compound_Sentiment,
        url_count AS URLs, ip_count AS IP_Addresses, hash_count AS Hashes)"""
    metrics = _format_dates(compute_summary_metrics(channels)).filter(
        "total_messages > 0"
    )
    return metrics.select(
        F.expr(f"struct({', '.join(_SUMMARY_FIELDS)}) AS summary"),
        _to_array_subquery(threats, ["rank"], threat_sql).alias("top_threats"),
        _to_array_subquery(
            top_channels(channels), _MESSAGE_COUNT_ORDER, channel_sql
        ).alias("channel_statistics"),
        F.struct(*_IOC_TOTALS).alias("ioc_summary"),
        F.lit(generated_at).alias("generated_at"),
    )


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a report to one row per leaf value with its ``path``, e.g. ``top_threats.0.urls.1``."""
    field_exprs = (
        _flatten_sql(f"`{field.name}`", field.dataType, f"'{field.name}'", 0)
        for field in report.schema
    )
    return report.selectExpr(f"inline(concat({', '.join(field_exprs)}))")


def build_daily_timeline(facts: DataFrame) -> DataFrame:
    """Aggregate message counts, threat levels and mean sentiment per UTC day that has messages."""
    return facts.groupBy(utc_day("ts").alias("day")).agg(
        F.expr("count(*) AS messages"),
        *count_levels(),
        F.expr("avg(compound) AS mean_compound"),
    )


def build_monthly_rollup(facts: DataFrame) -> DataFrame:
    """Count threat levels and indicators by channel and month; ``grain`` identifies subtotals."""
    with_month = facts.withColumn("month", utc_month("ts"))
    totals = with_month.cube("channel_name", "month").agg(
        F.expr(
            "array('channel_month', 'channel', 'month', 'all')[grouping_id()] AS grain"
        ),
        F.expr("count(*) AS messages"),
        *count_levels(),
        F.expr("sum(url_count + ip_count + hash_count) AS indicators"),
    )
    return totals.select(
        "grain", "channel_name", "month", "messages", *LEVEL_COUNT_COLUMNS, "indicators"
    )


def compute_score_quantiles(records: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Compute the approximate p10, p50 and p90 of the stored sentiment score per channel."""
    scores = records.select(
        F.lower("channel_name").alias("channel_name"),
        nan_to_null("compound").alias("score"),
    )
    quantiles = (
        scores.dropna()
        .groupBy("channel_name")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr(f"percentile_approx(score, array(0.1, 0.5, 0.9), {accuracy}) AS at"),
        )
    )
    return quantiles.selectExpr(
        "channel_name", "messages", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90"
    )


def _format_dates(metrics: DataFrame) -> DataFrame:
    date_cols = ("date_start", "date_end")
    return metrics.withColumns(
        {name: F.expr(f"nvl(string({name}), 'Unknown')") for name in date_cols}
    )


def _to_array_subquery(
    top_rows: DataFrame, order_by: Sequence[str], item_sql: str
) -> Column:
    """Return a scalar subquery that collects a small DataFrame into one sorted array."""
    entry_sql = f"struct({', '.join(order_by)}, {item_sql} AS item)"
    return top_rows.selectExpr(f"sort_array(collect_list({entry_sql})).item").scalar()


def _flatten_sql(value: str, data_type: DataType, path: str, depth: int) -> str:
    """Recursively build SQL for the array of leaf values in ``value``, located at ``path``."""
    if isinstance(data_type, StructType):
        field_exprs = (
            _flatten_sql(
                f"{value}.`{field.name}`",
                field.dataType,
                f"{path} || '.{field.name}'",
                depth,
            )
            for field in data_type
        )
        return f"concat({', '.join(field_exprs)})"
    if isinstance(data_type, ArrayType):
        item, index = f"item_{depth}", f"place_{depth}"
        element_sql = _flatten_sql(
            item, data_type.elementType, f"{path} || '.' || {index}", depth + 1
        )
        return f"flatten(transform(nvl({value}, array()), ({item}, {index}) -> {element_sql}))"
    text, number = (
        (value, "NULL") if isinstance(data_type, StringType) else ("NULL", value)
    )
    return (
        f"array(struct({path} AS path, string({text}) AS text_value,"
        f" double({number}) AS number_value))"
    )
