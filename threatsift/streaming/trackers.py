"""Streaming aggregations that upsert their updated rows into a table after each micro-batch.

Each function runs its stream and returns the table stored in ``<output_dir>/table``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.stix import build_indicator_pattern
from threatsift.operators import dataset, messages, reports
from threatsift.operators.indicators import with_indicators
from threatsift.operators.scoring import Scorer
from threatsift.sources import batches
from threatsift.sources.output_tables import KeyedTable
from threatsift.streaming.runner import replay_batch, run_stream

LATE_SECONDS = 86_400


def track_channel_progress(
    fetches_df: DataFrame,
    output_dir: str,
    late_threshold_seconds: int = LATE_SECONDS,
    interval: str | None = None,
) -> DataFrame:
    """Track each channel's cursor and ingestion lag to detect stalled or delayed feeds."""
    lag_expr = "(unix_seconds(fetched_at) - unix_seconds(ts))"
    progress_df = fetches_df.groupBy("channel_id").agg(
        F.expr("count(*) AS fetches"),
        F.expr("max(ts) AS newest_ts"),
        F.expr("max(message_id) AS highest_message_id"),
        F.expr("max(fetched_at) AS last_fetched"),
        F.expr(f"count_if({lag_expr} > {late_threshold_seconds}) AS late_fetches"),
        F.expr(f"max({lag_expr}) AS max_delay_seconds"),
    )
    return upsert_aggregation(progress_df, ["channel_id"], output_dir, interval)


def track_new_indicators(
    fetches_df: DataFrame,
    known_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> DataFrame:
    """Track the first and last sightings of indicators whose pattern is not in ``known_df``."""
    sightings_df = (
        with_indicators(fetches_df)
        .selectExpr("ts", *messages.MESSAGE_KEY, "inline_outer(indicators)")
        .filter("kind IS NOT NULL")
        .groupBy("kind", F.expr("lower(value) AS value"))
        .agg(
            F.expr("min(struct(ts AS first_seen, channel_id, message_id)) AS debut"),
            F.expr("max(ts) AS last_seen"),
        )
        .select("kind", "value", "debut.*", "last_seen")
    )

    def exclude_known(df: DataFrame) -> DataFrame:
        return df.join(
            known_df,
            F.lower(build_indicator_pattern()) == F.lower("pattern"),
            "left_anti",
        )

    return upsert_aggregation(
        sightings_df, ["kind", "value"], output_dir, interval, exclude_known
    )


def track_batch_timeline(
    spark: SparkSession,
    batches_dir: str,
    scorer: Scorer,
    output_dir: str,
    interval: str | None = None,
    batch_pattern: str = batches.FILE_PATTERN,
) -> DataFrame:
    """Maintain a daily threat timeline from the CSV batches arriving in ``batches_dir``.

    Each file matching ``batch_pattern`` is read once. Consolidated datasets are always excluded.
    """
    files_df = batches.stream_batch_files(spark, batches_dir, batch_pattern)
    cleaned_df = dataset.clean(
        batches.to_records(batches.parse_files(files_df)), scorer
    )
    return upsert_aggregation(
        reports.build_daily_timeline(cleaned_df), ["day"], output_dir, interval
    )


def upsert_aggregation(
    aggregated_df: DataFrame,
    key_columns: Sequence[str],
    output_dir: str,
    interval: str | None,
    filter_updates: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Run a streaming aggregation, upsert its updated rows, and return the table.

    ``filter_updates`` runs before each upsert on one row per key, so its joins cannot be skewed.
    """
    table = KeyedTable(
        aggregated_df.sparkSession,
        f"{output_dir}/table",
        aggregated_df.schema.toDDL(),
        key_columns,
    )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_commit(batch_id):
            replay_batch(batch_df)
        else:
            table.upsert(filter_updates(batch_df), batch_id)

    run_stream(aggregated_df, output_dir, commit_batch, interval)
    return table.read()
