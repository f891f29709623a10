"""Tests that streams and polls append each missing bundle to a shared outbox exactly once.

All messages are synthetic.
"""

import re
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import sharing
from tests.odd_rows import START_TIME, make_raw_message
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    create_input_df,
    write_table,
    write_tables,
)
from threatsift import cli
from threatsift.jobs import connector
from threatsift.operators import connectors
from threatsift.sources.tables import read_messages
from threatsift.streaming import delivery, runner, trackers


class ConnectorHarness:
    """Runs polls and streams against a shared input directory and a shared output directory."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.arrivals = folder / "arrivals"
        self.output = folder / "output"
        self.checkpoint = self.output / "_progress"
        self.settings = create_input_df(
            spark, "connectors", [dict(connector_id=1, channels="channel_1")]
        )
        self.arrivals.mkdir()

    def arrive(self, *message_ids, **fields):
        rows = [
            make_raw_message(message_id=message_id, minutes=message_id, **fields)
            for message_id in message_ids
        ]
        file_name = f"{len(list(self.arrivals.iterdir()))}.parquet"
        write_table(self.arrivals / file_name, "raw_messages", rows)

    def stream(self):
        return runner.stream_messages(self.spark, str(self.arrivals))

    def watch(self):
        delivery.run_connectors(self.stream(), self.settings, str(self.output))

    def poll(self, hours=0):
        messages_df = read_messages(self.spark, str(self.arrivals))
        state_path = f"{self.output}/cursors"
        outbox_path = f"{self.output}/outbox"
        connector.run_poll(
            messages_df,
            self.settings,
            state_path,
            START_TIME + timedelta(hours=hours),
            outbox_path,
        )

    def catch_up(self, hours, **options):
        messages_df = read_messages(self.spark, str(self.arrivals))
        now = START_TIME + timedelta(hours=hours)
        state_path = f"{self.output}/fetch_cursors"
        outbox_path = f"{self.output}/outbox"
        appended_df = connector.run_catch_up(
            messages_df, self.settings, state_path, now, outbox_path, **options
        )
        return sorted(
            (row["message_id"], row["description"]) for row in rows_of(appended_df)
        )

    def set_checkpoint_aside(self, name="former checkpoint"):
        return self.checkpoint.rename(self.output.parent / name)

    def log(self):
        rows = rows_of(connector.read_delivery_log(self.spark, f"{self.output}/outbox"))
        return sorted(rows, key=lambda row: (row["run"], row["message_id"]))

    def sent(self):
        return [row["message_id"] for row in self.log()]


def unload_state_stores(spark):
    """Simulate a restart so the next stream must reload its state from the checkpoint."""
    spark._jvm.org.apache.spark.sql.execution.streaming.state.StateStore.stop()


@pytest.fixture
def site(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    return ConnectorHarness(spark, tmp_path)


def test_alternating_polls_and_streams_deliver_each_version_once(site):
    assert site.sent() == []
    site.arrive(1, 2)
    site.poll()
    site.arrive(2, 3)
    site.watch()
    site.arrive(4)
    site.poll()
    site.arrive(5)
    site.arrive(1, text="edited", fetched=1)
    site.watch()
    site.watch()
    assert [
        (row["run"], row["message_id"], bool(row["stream_id"])) for row in site.log()
    ] == [
        (1, 1, False),
        (1, 2, False),
        (2, 3, True),
        (3, 4, False),
        (4, 1, True),
        (4, 5, True),
    ]


def test_stream_with_new_checkpoint_delivers_only_missing_messages(site):
    site.arrive(1, 2)
    site.watch()
    site.set_checkpoint_aside()
    site.arrive(3)
    site.watch()
    assert site.sent() == [1, 2, 3]
    assert len({row["stream_id"] for row in site.log()}) == 2


def test_restored_checkpoint_handles_different_batch_boundaries(site, tmp_path):
    site.arrive(1)
    site.watch()
    shutil.copytree(site.checkpoint, tmp_path / "backup")
    site.arrive(2)
    site.watch()
    site.set_checkpoint_aside()
    shutil.copytree(tmp_path / "backup", site.checkpoint)
    # The replayed micro-batch contains message 3 instead of message 2, which arrives later.
    write_table(
        site.arrivals / "1.parquet",
        "raw_messages",
        [make_raw_message(message_id=3, minutes=3)],
    )
    site.watch()
    site.arrive(2, 4)
    site.watch()
    assert site.sent() == [1, 2, 3, 4]


def test_resuming_original_checkpoint_after_backup_run_adds_no_duplicates(
    site, tmp_path
):
    site.arrive(1)
    site.watch()
    shutil.copytree(site.checkpoint, tmp_path / "backup")
    site.arrive(2)
    site.watch()
    original_checkpoint = site.set_checkpoint_aside()
    shutil.copytree(tmp_path / "backup", site.checkpoint)
    site.arrive(3)
    site.watch()
    # The original checkpoint has the same batch ID, but its state does not include message 3.
    site.set_checkpoint_aside("continued backup")
    shutil.copytree(original_checkpoint, site.checkpoint)
    unload_state_stores(site.spark)
    site.arrive(4)
    site.watch()
    assert site.sent() == [1, 2, 3, 4]


def test_catch_up_delivers_late_arrivals_and_edits_once(site):
    site.arrive(1, 2, 3)
    site.poll(hours=1)
    site.arrive(2, 4, fetched=2)
    site.arrive(1, text="edited", fetched=2)
    site.poll(hours=3)
    assert site.sent() == [1, 2, 3]
    assert site.catch_up(hours=4) == [(1, "edited"), (4, "hack")]

    # Both were fetched before the previous run, but only message 6 falls within its settle_time.
    site.arrive(5, fetched=3)
    site.arrive(6, fetched=3.5)
    assert site.catch_up(hours=4.25) == [(6, "hack")]
    assert site.catch_up(hours=9) == []
    with pytest.raises(ValueError, match="must not be negative"):
        site.catch_up(hours=9, settle_time=timedelta(seconds=-1))


def test_cli_catch_up_after_poll(site, tmp_path):
    cursor = int((START_TIME + timedelta(hours=1)).timestamp())
    data_dir = write_tables(
        tmp_path,
        raw_messages=[
            make_raw_message(1, 1),
            make_raw_message(1, 2, fetched=3),
            make_raw_message(1, 3, minutes=90, fetched=2),
        ],
        connectors=[dict(connector_id=1, channels="channel_1", last_run=cursor)],
    )
    for job in ("poll", "catch-up"):
        cli.main([job, "--data", data_dir, "--output", str(site.output)], site.spark)
    assert site.sent() == [3, 2]


def test_catch_up_pushes_fetch_time_filter_down_to_every_scan(site, written_plans):
    site.arrive(1, 2)
    site.arrive(3, 4, fetched=5)
    site.arrive(4, fetched=6, channel="renamed")
    cursor = int((START_TIME + timedelta(hours=1)).timestamp())
    connectors_df = site.settings.selectExpr(
        "* EXCEPT (last_run)", f"{cursor}L AS last_run"
    )
    messages_df = read_messages(site.spark, str(site.arrivals))
    pending_df = connectors.get_latest_subscribed(
        messages_df, connectors_df, "text", clock="fetched_at"
    )
    pushed_filters = re.findall(
        r"/arrivals]\n(.*)", "".join([*written_plans, get_physical_plan(pending_df)])
    )
    assert ["GreaterThan(fetched_at," in filters for filters in pushed_filters] == [
        True,
        True,
    ]
    assert [row["message_id"] for row in rows_of(pending_df)] == [3]


def test_tracker_stream_rejects_output_from_another_checkpoint(site):
    site.arrive(1)
    initial_df = trackers.track_channel_progress(site.stream(), str(site.output))
    site.set_checkpoint_aside()
    site.arrive(2)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="choose a new output folder"):
            trackers.track_channel_progress(site.stream(), str(site.output))
    assert [row["fetches"] for row in rows_of(initial_df)] == [1]


def test_poll_pushes_down_time_filters_and_prunes_columns(site, written_plans):
    site.arrive(*range(10))
    site.arrive(20, 21, fetched=5)
    site.arrive(21, fetched=6, channel="renamed")
    cursor = int((START_TIME + timedelta(minutes=10)).timestamp())
    connectors_df = site.settings.selectExpr(
        "* EXCEPT (last_run)", f"{cursor}L AS last_run"
    )
    messages_df = read_messages(site.spark, str(site.arrivals))
    pending_df = connectors.get_latest_subscribed(messages_df, connectors_df, "text")
    scan_pattern = r"/arrivals]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)"
    text_scan, key_scan = re.findall(
        scan_pattern, "".join([*written_plans, get_physical_plan(pending_df)])
    )
    assert "GreaterThan(ts," in text_scan[0] and "text:" in text_scan[1]
    assert "GreaterThan(fetched_at," in key_scan[0]
    assert (
        key_scan[1]
        == "struct<channel_id:bigint,message_id:bigint,fetched_at:timestamp>"
    )
    assert [row["message_id"] for row in rows_of(pending_df)] == [20]


@pytest.mark.parametrize(
    "key_set_size", ["bloom filter", "full bloom filter"], indirect=True
)
def test_backlog_matches_reference_for_large_key_sets(inputs, world, key_set_size):
    backlog_df = connectors.summarize_backlog(
        inputs.table("raw_messages"), inputs.table("connectors")
    )
    assert_same_rows(rows_of(backlog_df), sharing.connector_backlog(world))
