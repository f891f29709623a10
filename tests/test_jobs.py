"""Tests for batch job outputs, idempotency and failure recovery.

All messages and corrupt files are synthetic.
"""

import json
import re
from collections import Counter
from datetime import date, timedelta

import pytest
from pyspark import TaskContext

from tests.brute_force import loading, rules
from tests.brute_force.world import ReferenceContext
from tests.odd_rows import CSV_HEADER, MD5, START_TIME, make_raw_message, line, record
from tests.support import assert_same_rows, rows_of, create_input_df, write_tables
from threatsift import cli
from threatsift.jobs import analysis, archive, collection, connector, workflow
from threatsift.operators import crawl, dataset, stix
from threatsift.operators.crawl import CrawlSettings
from threatsift.operators.directory import ChannelDirectory
from threatsift.plans.catalog import QUERIES
from threatsift.plans.inputs import Inputs
from threatsift.sources import batches
from threatsift.sources.output_tables import KeyedTable, read_published
from threatsift.streaming.trackers import track_batch_timeline

# Channel 1 mentions 2, which mentions 1 and 3, which mentions 4.
FETCHES = [
    *(
        make_raw_message(
            1, n, f"breach number{n} https://a.example/{n} @channel_2", minutes=n
        )
        for n in range(5)
    ),
    make_raw_message(2, 1, f"hack {MD5} @channel_1 @channel_3"),
    make_raw_message(3, 1, "hack @channel_4"),
    make_raw_message(3, 2, "nothing", minutes=1),
]


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    folder = write_tables(
        tmp_path_factory.mktemp("small"),
        raw_messages=FETCHES,
        initial_links=[{"link": "https://t.example/Channel_1"}, {"link": "x"}],
        crawl_log=[
            dict(
                entry_id=1,
                logged_at=START_TIME,
                entry_kind="discovered",
                link="@channel_2",
            )
        ],
        connectors=[dict(connector_id=1, channels="channel_1")],
        watch_keywords=[{"keyword": "hack"}, {"keyword": "breach"}],
        lexicon=[dict(token="breach", kind="base", valence=-4.0)],
    )
    return Inputs(spark, folder)


def interrupt(*_):
    raise InterruptedError


def batch_files(folder):
    committed_paths = (
        path for path in folder.rglob("*.csv") if "_staging" not in str(path)
    )
    return {
        path: list(rules.parse_csv_records(path.read_text()))
        for path in committed_paths
    }


def read_single_json(folder):
    [path] = max(folder.glob("version-*")).glob("*.json")
    return json.loads(path.read_text())


def analyse(inputs, batches_dir, output_dir, **options):
    scorer = inputs.base_scorer()
    stop_words = inputs.table("stop_words")
    return rows_of(
        analysis.run_analysis(
            inputs.spark,
            str(batches_dir),
            str(output_dir),
            scorer,
            stop_words,
            **options,
        )
    )


@pytest.mark.parametrize(
    ("message_depth", "channel_depth", "expected"),
    [(9, 1, {1: 5}), (9, 9, {1: 5, 2: 1, 3: 1}), (1, 9, {1: 1, 2: 1})],
)
def test_crawl_respects_depth_limits(small, message_depth, channel_depth, expected):
    settings = CrawlSettings(small.keywords(), message_depth, channel_depth)
    collected_df = crawl.collect(
        small.fetches(), small.table("initial_links"), settings
    )
    assert dict(collected_df.groupBy("channel_id").count().collect()) == expected


def test_directory_prefilters_archive_by_resolved_channel_ids(small, key_set_size):
    handles_df = small.spark.sql(
        "VALUES ('channel_2'), ('channel_3'), ('other') AS t(handle)"
    )
    directory = ChannelDirectory(small.fetches())
    assert directory.locate(handles_df).screen(small.fetches()).count() == 3
    message_counts = {
        row["handle"]: row["messages"] for row in rows_of(directory.resolve(handles_df))
    }
    assert message_counts == dict(channel_2=1, channel_3=2, other=0)


def test_collection_appends_batches_and_overwrites_dataset_and_summary(small, tmp_path):
    args = [
        "collect",
        "--data",
        small.data_dir,
        "--output",
        str(tmp_path),
        "--batch-size",
        "2",
    ]
    cli.main(args, small.spark)
    first_batches = batch_files(tmp_path / "batches")
    assert (
        max(map(len, first_batches.values())) == 2
        and sum(map(len, first_batches.values())) == 6
    )

    cli.main([*args, "--channel-depth", "1"], small.spark)
    all_batches = batch_files(tmp_path / "batches")
    assert (
        first_batches.items() <= all_batches.items()
        and sum(map(len, all_batches.values())) == 11
    )
    assert batches.read_dataset(small.spark, str(tmp_path / "dataset")).count() == 5
    assert read_single_json(tmp_path / "summary") == dict(
        total_messages=5,
        unique_channels=1,
        date_range=dict(start="2024-03-10 06:30:00", end="2024-03-10 06:34:00"),
        threat_levels=dict(high=5, medium=0, low=0),
        ioc_summary=dict(total_urls="5", total_ips="0", total_hashes="0"),
    )


def test_task_retries_do_not_duplicate_counts_or_output(small, tmp_path):
    def fail_at_end_of_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError

    def inject_failure(scorer):
        def score(messages_df):
            scored_df = scorer(messages_df)
            return scored_df.mapInArrow(fail_at_end_of_first_attempt, scored_df.schema)

        return score

    links_df = small.table("initial_links")
    scorer = inject_failure(small.base_scorer())
    collection.run_collection(
        small.fetches(), links_df, small.crawl_settings(), scorer, str(tmp_path)
    )
    assert sum(map(len, batch_files(tmp_path / "batches").values())) == 6
    paths = str(tmp_path / "batches"), str(tmp_path / "analysis")
    metrics_df = analysis.run_analysis(
        small.spark, *paths, scorer, small.table("stop_words")
    )
    assert_same_rows(
        rows_of(metrics_df),
        [dict(rows_loaded=6, rows_dropped=0, total_messages=6, high=5)],
    )


def test_resumed_crawl_advances_once_per_completed_run(small, tmp_path, monkeypatch):
    def resume():
        cli.main(
            ["resume", "--data", small.data_dir, "--output", str(tmp_path)], small.spark
        )
        return sorted(
            row["channel_name"][-1]
            for rows in batch_files(tmp_path).values()
            for row in rows
        )

    write_batches = batches.write_batches
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            batches, "write_batches", lambda *args: interrupt(write_batches(*args))
        )
        resume()
    assert resume() == ["2"]
    assert resume() == ["1", "1", "1", "1", "1", "2", "3"]
    assert batches.read_batches(small.spark, str(tmp_path / "batches")).count() == 7


def test_analysis_reports_skipped_files_and_falls_back_to_saved_dataset(
    small, tmp_path
):
    (tmp_path / "in").mkdir()
    contents = dict(
        good="Date,Message\n2024-01-02 03:04:05,breach\nunknown,x\n",
        empty="",
        cut=f'{CSV_HEADER}\n"',
    )
    for name, content in contents.items():
        (tmp_path / "in" / f"{name}.csv").write_text(content)
    [metrics] = analyse(small, tmp_path / "in", tmp_path, generated_at=START_TIME)
    assert [
        metrics[name]
        for name in ("files_read", "files_skipped", "rows_loaded", "rows_dropped")
    ] == [1, 2, 2, 1]
    skipped = rows_of(read_published(small.spark, str(tmp_path / "skipped")))
    assert {row["file_name"].rpartition("/")[2]: row["status"] for row in skipped} == {
        "empty.csv": "empty",
        "cut.csv": "open_quote",
    }
    report = read_single_json(tmp_path / "report")
    assert report["generated_at"] == "2024-03-10 06:30:00"
    assert report["top_threats"] == [
        dict(
            message="breach",
            channel=None,
            date="2024-01-02 03:04:05",
            sentiment_score=-0.7184,
            urls=[],
            ips=[],
            hashes=[],
        )
    ]
    assert report["channel_statistics"] == []
    timeline = rows_of(read_published(small.spark, str(tmp_path / "timeline")))
    assert timeline == [dict(day=date(2024, 1, 2), messages=1, mean_compound=-0.7184)]
    assert analyse(small, tmp_path / "nowhere", tmp_path) == [
        metrics | {"files_skipped": 0}
    ]


def test_dataset_in_batch_directory_is_not_double_counted(small, tmp_path):
    def count_loaded_rows(folder, **options):
        return analyse(small, folder, tmp_path / "out", **options)[0]["rows_loaded"]

    cli.main(
        ["collect", "--data", small.data_dir, "--output", str(tmp_path / "own")],
        small.spark,
    )
    assert count_loaded_rows(tmp_path / "own") == 6

    flat_dir = tmp_path / "a flat folder"
    flat_dir.mkdir()
    for name in ("messages_batch_1.csv", batches.DATASET_FILE, "all.csv"):
        (flat_dir / name).write_text("Date,Message\n2024-01-02 03:04:05,breach\n")
    assert count_loaded_rows(flat_dir, fallback_dataset=str(flat_dir / "all.csv")) == 1


def test_published_messages_have_stable_keys_and_match_cluster_sizes(small, tmp_path):
    def publish(pattern):
        args = (
            str(tmp_path / "in"),
            str(tmp_path),
            small.base_scorer(),
            small.table("stop_words"),
        )
        return rows_of(
            analysis.publish_messages(small.spark, *args, pattern).drop(*array_columns)
        )

    array_columns = ("urls", "ips", "hashes")
    texts = ["breach"] * 3 + ["some words"] * 2 + ["alone"]
    (tmp_path / "in").mkdir()
    for name in ("a_batch_1.csv", batches.DATASET_FILE):
        lines = "".join(f"2024-01-02 03:04:05,{text}\n" for text in texts)
        (tmp_path / "in" / name).write_text(f"Date,Message\n{lines}")
    from_batches = publish("*_batch_*.csv")
    from_dataset = publish("none")
    assert_same_rows(from_dataset, from_batches)
    assert len({row["message_key"] for row in from_batches}) == len(texts)
    sizes_df = read_published(small.spark, str(tmp_path / "clusters")).select(
        "cluster", "messages"
    )
    assert dict(sizes_df.collect()) == Counter(row["cluster"] for row in from_batches)


def test_repaired_dates_load_and_invalid_dates_are_quarantined_and_logged(
    spark, tmp_path, caplog
):
    valid_dates = [
        "2024-02-29\n",
        "2024-01-02T03:04:05.9-00:30",
        "13/01/2024 10:00",
        "01/02/2024",
    ]
    invalid_dates = [
        None,
        "2024-01-02T03:04+18:01",
        "0001-01-01 00:00+01:00",
        "2024-01-02 24:00",
    ]
    rows = [
        record(n, date_text=text) for n, text in enumerate(valid_dates + invalid_dates)
    ]
    context = ReferenceContext(write_tables(tmp_path, stored_messages=rows))
    result_df = analysis.repair_dates(
        create_input_df(spark, "stored_messages", rows), str(tmp_path)
    )
    assert_same_rows(rows_of(result_df), loading.repair_stored_dates(context))
    assert (
        dataset.dated(batches.read_dataset(spark, str(tmp_path / "dataset"))).count()
        == 4
    )
    quarantined = rows_of(read_published(spark, str(tmp_path / "quarantine")))
    assert {row["date_text"] for row in quarantined} == set(invalid_dates)
    QUERIES["clean_messages"](spark, context.folder)
    assert re.findall(r"Dropped (\d+) records", caplog.text) == ["4", "8"]


def test_analysis_handles_single_large_file_of_duplicates(small, tmp_path):
    texts = ["breach"] * 25_000 + ["other words"]
    lines = "".join(f"2024-01-02 03:04:05,{text}\n" for text in texts)
    (tmp_path / "huge.csv").write_text(f"Date,Message\n{lines}")
    expected = dict(
        total_messages=25_001, high=25_000, clusters=1, largest_cluster=25_000
    )
    assert_same_rows(analyse(small, tmp_path / "huge.csv", tmp_path), [expected])


def test_analysis_raises_without_readable_input(small, tmp_path):
    with pytest.raises(analysis.NoReadableInputError, match="no batch"):
        analyse(small, tmp_path / "nowhere", tmp_path / "out")
    (tmp_path / "cut.csv").write_text('Message\n"')
    with pytest.raises(analysis.NoReadableInputError, match="readable"):
        analyse(small, tmp_path / "*.csv", tmp_path / "out")


def test_compaction_overwrites_dataset_and_preserves_source_batches(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("Message\nx\nx\n")
    first, second = (
        rows_of(
            analysis.compact_batches(spark, str(tmp_path / "in"), str(tmp_path / "out"))
        )
        for _ in range(2)
    )
    assert_same_rows(first, second)
    assert_same_rows(rows_of(read_published(spark, str(tmp_path / "out"))), first)
    assert [path.read_text() for path in (tmp_path / "in").iterdir()] == [
        "Message\nx\nx\n"
    ]


def test_compaction_and_timeline_filter_batches_by_filename_pattern(small, tmp_path):
    (tmp_path / "in").mkdir()
    for name in ("a_batch_1.csv", "backup.csv"):
        (tmp_path / "in" / name).write_text(
            "Date,Message\n2024-01-02 03:04:05,breach\n"
        )
    args = (small.spark, str(tmp_path / "in"))
    options = {"batch_pattern": batches.NUMBERED_BATCHES}
    assert (
        analysis.compact_batches(*args, str(tmp_path / "dataset"), **options).count()
        == 1
    )
    timeline_df = track_batch_timeline(
        *args, small.base_scorer(), str(tmp_path / "days"), **options
    )
    assert [row["messages"] for row in rows_of(timeline_df)] == [1]


def test_workflow_resumes_after_last_completed_stage(small, tmp_path, monkeypatch):
    args = ["workflow", "--data", small.data_dir, "--output", str(tmp_path)]
    for failing_step in ((collection, "save_summary"), (workflow, "run_export")):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(*failing_step, interrupt)
            cli.main(args, small.spark)
    monkeypatch.setattr(workflow, "run_collection", interrupt)
    monkeypatch.setattr(workflow, "run_analysis", interrupt)
    cli.main(args, small.spark)

    assert read_single_json(tmp_path / "collection" / "summary")["total_messages"] == 6
    assert (
        read_single_json(tmp_path / "analysis" / "report")["summary"]["total_messages"]
        == 6
    )
    assert (
        "Total Messages: 6"
        in read_single_json(tmp_path / "export" / "bundles")["objects"][-1][
            "description"
        ]
    )


def test_ingest_is_idempotent(spark, tmp_path):
    (tmp_path / "export.jsonl").write_text(
        "\n".join([line(), line(), "{", line(ts="x")])
    )
    for _ in range(2):
        cli.main(
            ["ingest", str(tmp_path / "export.jsonl"), "--output", str(tmp_path)], spark
        )
    assert archive.get_ingested_messages_table(spark, str(tmp_path)).read().count() == 2
    rejected = [
        dict(line="{", status="not_json"),
        dict(line=line(ts="x"), status="bad_field"),
    ]
    assert_same_rows(
        rows_of(archive.get_quarantine_table(spark, str(tmp_path)).read()), rejected
    )


def test_ingest_appends_only_new_lines_when_new_file_sorts_first(spark, tmp_path):
    for name, message_ids in (("b", [1, 2, 3]), ("a", [8, 9])):
        lines = [
            *(line(message_id=message_id) for message_id in message_ids),
            f"not JSON in {name}",
        ]
        (tmp_path / f"{name}.jsonl").write_text("\n".join(lines))
        cli.main(
            ["ingest", str(tmp_path / "*.jsonl"), "--output", str(tmp_path)], spark
        )
    ingested_df = archive.get_ingested_messages_table(spark, str(tmp_path)).read()
    assert sorted(row["message_id"] for row in rows_of(ingested_df)) == [1, 2, 3, 8, 9]
    assert archive.get_quarantine_table(spark, str(tmp_path)).read().count() == 2


def test_merge_export_is_idempotent(spark, tmp_path):
    table = archive.get_message_archive(spark, str(tmp_path))
    table.upsert(create_input_df(spark, "raw_messages", FETCHES))
    texts = [line(text="edited"), line(message_id=99)]
    lines_df = create_input_df(
        spark,
        "export_lines",
        (dict(line_id=n, file_name="a", line=text) for n, text in enumerate(texts)),
    )
    assert sorted(
        row["outcome"] for row in rows_of(archive.merge_export(table, lines_df))
    ) == [
        "inserted",
        "updated",
    ]
    merged = rows_of(table.read())
    assert rows_of(archive.merge_export(table, lines_df)) == []
    assert len(merged) == len(FETCHES) + 1
    assert_same_rows(rows_of(table.read()), merged)


def test_merge_across_many_channels_prunes_older_partitions(spark, tmp_path):
    channels = range(1_200)
    stored = [
        make_raw_message(channel, message_id)
        for channel in channels
        for message_id in (1, 2_000, 9_000)
    ]
    table = archive.get_message_archive(spark, str(tmp_path), buckets=4)
    table.upsert(create_input_df(spark, "raw_messages", stored))
    # Opening the archive with a different bucket count falls back to a full scan.
    mismatched_table = archive.get_message_archive(spark, str(tmp_path), buckets=5)
    assert mismatched_table.lookup(table.read()).filter(
        "stored IS NOT NULL"
    ).count() == len(stored)

    partitions = sorted(
        tmp_path.glob("*/part_*"), key=lambda path: int(path.name.split("=")[1])
    )
    assert len(partitions) == 12
    for file in (
        file for folder in partitions[:8] for file in folder.glob("*.parquet")
    ):
        file.write_text("Reading this file would fail the merge.")
    texts = [
        line(channel_id=channel, message_id=9_000 + channel % 2) for channel in channels
    ]
    lines = [dict(line_id=n, file_name="a", line=text) for n, text in enumerate(texts)]
    changes = rows_of(
        archive.merge_export(table, create_input_df(spark, "export_lines", lines))
    )
    assert Counter(row["outcome"] for row in changes) == dict(updated=600, inserted=600)


def test_merge_indicators_is_idempotent(spark, tmp_path):
    store = archive.get_indicator_store(spark, str(tmp_path))
    indicators_df = stix.indicators(
        dataset.dated(
            create_input_df(
                spark, "stored_messages", [record(1, hashes=f"{MD5},{MD5}")]
            )
        )
    )
    [first], stored = rows_of(archive.merge_indicators(store, indicators_df)), rows_of(
        store.read()
    )
    [second] = rows_of(archive.merge_indicators(store, indicators_df))
    assert (first["outcome"], second["outcome"]) == ("inserted", "kept")
    assert re.fullmatch("indicator--[-0-9a-f]{36}", second["previous_id"])
    assert rows_of(store.read()) == stored


def test_poll_interrupted_before_cursor_commit_emits_no_duplicates(
    small, tmp_path, monkeypatch
):
    spark = small.spark
    state_dir = str(tmp_path / "cursors")
    outbox_dir = str(tmp_path / "outbox")
    run_time = START_TIME + timedelta(minutes=10)

    def poll(fetches):
        fetches_df = create_input_df(spark, "raw_messages", fetches)
        return [
            row["message_id"]
            for row in rows_of(
                connector.run_poll(
                    fetches_df,
                    small.table("connectors"),
                    state_dir,
                    run_time,
                    outbox_dir,
                )
            )
        ]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(KeyedTable, "upsert", interrupt)
        poll(FETCHES)
    assert rows_of(connector.cursors(spark, state_dir).read()) == []
    assert poll(FETCHES) == []
    assert rows_of(connector.cursors(spark, state_dir).read()) == [
        dict(connector_id=1, last_run=run_time.timestamp())
    ]
    assert poll(
        [make_raw_message(1, minutes, minutes=minutes) for minutes in (9, 10, 11)]
    ) == [11]
    assert connector.outbox(spark, outbox_dir).read().count() == 6


def test_poll_uses_latest_fetch_when_message_timestamp_crosses_cursor(spark, tmp_path):
    versions = [(1, 20, 0), (1, 5, 1), (2, 5, 0), (2, 20, 1), (2, 20, 1), (3, 5, 0)]
    fetches = [
        make_raw_message(1, message_id, minutes=minutes, fetched=hour)
        for message_id, minutes, hour in versions
    ]
    connector_configs = [
        dict(connector_id=connector_id, channels="channel_1", last_run=cursor)
        for connector_id, cursor in enumerate([int(START_TIME.timestamp()) + 600, None])
    ]

    def poll(connectors):
        input_dfs = create_input_df(spark, "raw_messages", fetches), create_input_df(
            spark, "connectors", connectors
        )
        folder = tmp_path / str(len(connectors))
        sent_df = connector.run_poll(
            *input_dfs, f"{folder}/cursors", START_TIME, f"{folder}/outbox"
        )
        return sorted(
            (row["connector_id"], row["message_id"]) for row in rows_of(sent_df)
        )

    assert poll(connector_configs[:1]) == [(0, 2)]
    assert poll(connector_configs) == [(0, 2), (1, 1), (1, 2), (1, 3)]


def test_cli_writes_query_results(small, tmp_path):
    cli.main(
        [
            "query",
            "keyword_messages",
            "--data",
            small.data_dir,
            "--output",
            str(tmp_path),
        ],
        small.spark,
    )
    assert read_published(small.spark, str(tmp_path)).count() == 7


def test_cluster_ids_are_stable_across_partition_counts_without_sorting_text(
    small, tmp_path, settings, written_plans
):
    def publish(num_partitions):
        settings({"spark.sql.shuffle.partitions": num_partitions})
        args = (
            str(tmp_path / "in"),
            str(tmp_path),
            small.base_scorer(),
            small.table("stop_words"),
        )
        published_df = analysis.publish_messages(small.spark, *args)
        return dict(published_df.select("message_key", "cluster").collect())

    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    (tmp_path / "in").mkdir()
    lines = "".join(f"2024-01-02 03:04:{n:02d},word{n % 12}\n" for n in range(36))
    (tmp_path / "in" / "batch.csv").write_text(f"Date,Message\n{lines}")
    clusters = publish("2")
    assert set(clusters.values()) == set(range(12)) and publish("3") == clusters
    sorted_columns = re.findall(
        r"Input \[\d+\]: (.*)\nArguments: rangepart", "".join(written_plans)
    )
    assert not any("message#" in columns for columns in sorted_columns)
