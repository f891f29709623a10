"""Streaming discovery of newly mentioned channels, queued for the next crawl."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.links import LINK_HOSTS, mentioned_handles
from threatsift.operators.keywords import Keywords, keyword_matches
from threatsift.operators.messages import channel_name
from threatsift.sources.output_tables import KeyedTable
from threatsift.streaming.runner import run_stream

_QUEUE_SCHEMA = """handle string, first_seen timestamp, last_seen timestamp,
    source struct<fetched_at timestamp, channel_id long, message_id long, channel_name string>"""


def track_new_channels(
    fetches_df: DataFrame,
    keywords: Keywords,
    registry_df: DataFrame,
    output_dir: str,
    hosts: Sequence[str] = LINK_HOSTS,
    interval: str | None = None,
) -> DataFrame:
    """Queue handles mentioned in keyword matches but not in ``registry_df``, and return the queue.

    ``source_title`` is the name of the channel with the most recently fetched mention.
    """
    queue_table = KeyedTable(
        fetches_df.sparkSession, f"{output_dir}/table", _QUEUE_SCHEMA, ["handle"]
    )
    handle = F.explode(mentioned_handles("text", hosts)).alias("handle")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_handles_df = (
            keyword_matches(batch_df, keywords)
            .select("*", channel_name(), handle)
            .groupBy("handle")
            .agg(
                F.expr("min(ts) AS first_seen"),
                F.expr("max(ts) AS last_seen"),
                F.expr(
                    "max(struct(fetched_at, channel_id, message_id, channel_name)) AS source"
                ),
            )
            .join(registry_df, "handle", "left_anti")
        )
        merged_df = queue_table.lookup(new_handles_df, before=batch_id).selectExpr(
            "handle",
            "least(first_seen, stored.first_seen) AS first_seen",
            "greatest(last_seen, stored.last_seen) AS last_seen",
            "greatest(source, stored.source) AS source",
        )
        queue_table.upsert(merged_df, batch_id)

    run_stream(fetches_df, output_dir, commit_batch, interval)
    return queue_table.read().selectExpr(
        "* EXCEPT (source)", "source.channel_name AS source_title"
    )
