"""Exactly-once streaming delivery of messages to CSV batches or the connector outbox."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame

from threatsift.jobs.connector import outbox
from threatsift.operators import connectors, messages
from threatsift.operators.keywords import Keywords, keyword_matches
from threatsift.operators.scoring import Scorer
from threatsift.operators.stix import Producer
from threatsift.sources import batches, folders
from threatsift.streaming.runner import run_stream, stream_id


def enrich_to_batches(
    fetches_df: DataFrame,
    keywords: Keywords,
    scorer: Scorer,
    output_dir: str,
    batch_size: int = 1_000,
    interval: str | None = None,
) -> DataFrame:
    """Append enriched keyword matches to ``<output_dir>/batches`` and return all its records."""
    spark = fetches_df.sparkSession
    batches_dir = f"{output_dir}/batches"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = batches.enriched_to_records(
            messages.enrich(keyword_matches(batch_df, keywords), scorer)
        )
        write_records = partial(
            batches.write_batches, records_df, batch_size=batch_size
        )
        folders.write_once(spark, batches_dir, f"stream-{batch_id:010d}", write_records)

    folders.create_folder(spark, batches_dir)
    run_stream(fetches_df, output_dir, commit_batch, interval)
    return batches.read_written(spark, batches_dir)


def run_connectors(
    fetches_df: DataFrame,
    settings_df: DataFrame,
    output_dir: str,
    producer: Producer = Producer(),
    interval: str | None = None,
) -> DataFrame:
    """Append a bundle per new or edited message to ``<output_dir>/outbox`` and return the outbox.

    The cursors in ``settings_df`` only set the starting position. Progress is tracked per input
    file, so late-arriving messages are always delivered.

    Each bundle is delivered exactly once, even if polling jobs or other streams write to the outbox
    between this stream's writes, or its checkpoint is lost or restored from a backup. Each run is
    labelled with its query ID and batch ID. Spark's state store deduplicates against this stream's
    earlier micro-batches, so only the remaining runs are scanned for duplicates, by posting time.
    """
    outbox_table = outbox(fetches_df.sparkSession, f"{output_dir}/outbox")

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = stream_id(batch_df)
        bundles_df = connectors.build_message_bundles(batch_df, producer)
        outbox_table.append_missing(
            bundles_df,
            f"{query_id}.{batch_id}",
            _get_runs_in_state(outbox_table.runs(), query_id, batch_id),
        )

    deliveries_df = connectors.build_deliveries(fetches_df, settings_df).dropDuplicates(
        ["bundle_id"]
    )
    run_stream(deliveries_df, output_dir, commit_batch, interval, shares_output=True)
    return outbox_table.read()


def _get_runs_in_state(runs: list[str], query_id: str, batch_id: int) -> set[str]:
    """Return the runs whose bundles are all in the query's state store when ``batch_id`` starts.

    Each micro-batch attempt creates a run. The state reflects only one attempt, which may not be
    the latest if the checkpoint was replaced, so micro-batches with multiple runs are excluded.
    """
    runs_by_batch = defaultdict(list)
    for run in runs:
        writer_id, _, run_batch_id = folders.get_run_label(run).partition(".")
        if writer_id == query_id and int(run_batch_id) < batch_id:
            runs_by_batch[run_batch_id].append(run)
    return {first_run for first_run, *retries in runs_by_batch.values() if not retries}
