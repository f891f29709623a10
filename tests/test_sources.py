"""Tests for file readers and writers. All messages and malformed files are synthetic."""

import csv
import random
from pathlib import Path

import pytest

from tests.brute_force import rules
from tests.odd_rows import CSV_HEADER, TEXTS, make_raw_message, line, record
from tests.support import assert_same_rows, rows_of, create_input_df
from threatsift.operators import dataset
from threatsift.sources import batches, exports, folders, tables, whole_files
from threatsift.sources.output_tables import (
    AppendTable,
    KeyedTable,
    publish_table,
    read_published,
)
from threatsift.sources.scratch import IterationState, materialize, scope, scratch_path


def generate_random_texts(fragments, count, max_fragments):
    rng = random.Random(7)
    return [
        "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))
        for _ in range(count)
    ]


def test_batch_round_trip_is_lossless(spark, tmp_path):
    fragments = [*'"\\,\r\n \t#aé\0', "\r\n", "\ufeff", "\u2028", "👍", "null"]
    texts = [
        text for text in TEXTS + generate_random_texts(fragments, 2_000, 6) if text
    ]
    null_record = dict.fromkeys(batches.RECORD_COLUMNS)
    records = [
        null_record | dict(sender_id=text, message=text, hashes=text, compound=0.0001)
        for text in texts
    ]
    folder = tmp_path / "batches"
    batches.write_batches(
        create_input_df(spark, "stored_messages", records), str(folder), 100
    )

    for reader in (batches.read_written, batches.read_dataset, batches.read_batches):
        assert_same_rows(rows_of(reader(spark, str(folder))), records)
    contents = [path.read_bytes().decode() for path in folder.glob("*.csv")]
    assert_same_rows(
        [row for content in contents for row in rules.parse_csv_records(content)],
        records,
    )
    assert all(
        content.startswith(CSV_HEADER + "\n")
        and len(rules.parse_csv(content)[2]) <= 100
        for content in contents
    )


def test_malformed_csv_parsing_matches_reference(spark):
    contents = [
        "Message,URLs,Date\n" + text
        for text in generate_random_texts(
            ['"', '"', ",", "\n", "\r\n", "a", "b c", "\\"], 3_000, 9
        )
    ]
    files = [
        dict(file_id=n, file_name="", content=content)
        for n, content in enumerate(contents)
    ]
    parsed_df = batches.parse_files(create_input_df(spark, "batch_files", files))
    expected_statuses = [
        dict(file_id=n, status=rules.parse_csv(content)[0])
        for n, content in enumerate(contents)
    ]
    assert_same_rows(rows_of(batches.audit(parsed_df)), expected_statuses)
    expected_records = [
        row | {"file_id": n}
        for n, content in enumerate(contents)
        for row in rules.parse_csv_records(content)
    ]
    assert_same_rows(rows_of(batches.to_records(parsed_df)), expected_records)


def test_parses_csv_with_bom_and_large_field(spark):
    message = 'a "quote", then\n' * 50_000
    content = '\ufeffMessage\n"' + message.replace('"', '""') + '"\n'
    files_df = create_input_df(
        spark, "batch_files", [dict(file_id=1, file_name="", content=content)]
    )
    assert [
        row["message"]
        for row in rows_of(batches.to_records(batches.parse_files(files_df)))
    ] == [message]


def test_read_dataset_maps_columns_by_header(spark, tmp_path):
    with open(tmp_path / "dataset.csv", "w", newline="") as file:
        csv.writer(file).writerows(
            [["Message", "Note", "Compound_Sentiment"], ["two\nlines", "x", "-0.5"]]
        )
    expected = dict.fromkeys(batches.RECORD_COLUMNS) | dict(
        message="two\nlines", compound=-0.5
    )
    assert rows_of(batches.read_dataset(spark, str(tmp_path / "dataset.csv"))) == [
        expected
    ]


def test_whole_file_round_trip_preserves_bytes(spark, tmp_path):
    files = [
        dict(file_id=n - 1, content=content)
        for n, content in enumerate(["", "é\r", "a\n"])
    ]
    folder = str(tmp_path / "a folder, 100% é")
    whole_files.write_files(
        create_input_df(spark, "batch_files", files), folder, "file_id", "csv"
    )
    Path(folder, "notes.txt").write_text("not a batch")
    files_df = whole_files.read_files(spark, folder, "*.csv", with_empty=True)
    assert_same_rows(
        rows_of(files_df.select(whole_files.extract_file_id("file_id"), "content")),
        files,
    )


def test_read_partition_count_scales_with_input_size(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1m"})
    partition_counts = []
    for file_count in (40, 400):
        for file_id in range(file_count):
            (tmp_path / f"{file_id}.csv").write_bytes(
                b"x" * whole_files.OPEN_COST_BYTES
            )
        files_df = whole_files.read_files(spark, str(tmp_path), "*.csv")
        partition_counts.append(
            files_df.selectExpr("spark_partition_id()").distinct().count()
        )
    parallelism = spark.sparkContext.defaultParallelism
    assert partition_counts == [min(max(parallelism, 6), 40), max(parallelism, 51)]


def test_export_lines_are_numbered_in_file_order(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    lines = [line(message_id=n) if n % 10 else "" for n in range(60)]
    (tmp_path / "a.jsonl").write_text("\n".join(lines[:25]) + "\n")
    (tmp_path / "b.jsonl").write_text("\n".join(lines[25:]))
    expected = [dict(line_id=n, line=text) for n, text in enumerate(lines, 1)]
    assert_same_rows(rows_of(exports.read_lines(spark, str(tmp_path))), expected)


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_read_messages_supports_other_formats(spark, tmp_path, file_format):
    messages = [
        make_raw_message(message_id=n, text=text) for n, text in enumerate(TEXTS)
    ]
    create_input_df(spark, "raw_messages", messages).write.save(
        str(tmp_path / "messages"), file_format
    )
    assert_same_rows(
        rows_of(tables.read_messages(spark, str(tmp_path / "messages"), file_format)),
        messages,
    )


def test_missing_columns_are_added_and_strict_cast_rejects_invalid_date(spark):
    records_df = create_input_df(
        spark, "stored_messages", [record(1, None, date_text="unknown")]
    )
    [row] = rows_of(
        dataset.conform_schema(records_df.select("message"), null_text="nan")
    )
    assert row == dict(
        message="nan",
        sender_id=None,
        date_text=None,
        channel_name="nan",
        affiliated_channel="nan",
    )
    with pytest.raises(Exception, match="Bad date: unknown"):
        dataset.typed(records_df, strict=True).collect()


def test_failed_write_preserves_previous_version(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    publish_table(spark.range(1), str(tmp_path))
    with pytest.raises(InterruptedError):
        folders.publish_version(spark, str(tmp_path), write_then_fail)
    assert read_published(spark, str(tmp_path)).count() == 1
    publish_table(spark.range(2), str(tmp_path))
    assert read_published(spark, str(tmp_path)).count() == 2


def test_keyed_table_handles_replays_and_snapshots(spark, tmp_path):
    def read_pairs(**options):
        return sorted(
            (row["key"], row["value"]) for row in rows_of(table.read(**options))
        )

    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], snapshot_every=3
    )
    assert read_pairs() == []
    for commit_id in range(6):
        table.upsert(
            spark.sql(f"VALUES (-1, {commit_id}), ({commit_id}, 0) AS t(key, value)"),
            commit_id,
        )
    table.upsert(spark.sql("VALUES (-1, 99) AS t(key, value)"), 5)
    assert read_pairs() == [(-1, 5), *((key, 0) for key in range(6))]
    assert read_pairs(before=3) == [(-1, 2), (0, 0), (1, 0), (2, 0)]
    assert len({Path(uri).parent for uri in table.read().inputFiles()}) <= 3


def test_small_upserts_and_lookups_avoid_full_rewrite_and_scan(
    spark, tmp_path, written_plans
):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value long", ["id"], snapshot_every=3
    )
    table.upsert(spark.range(50_000).selectExpr("id", "xxhash64(id) AS value"))
    for value in range(1, 7):
        table.upsert(
            spark.range(value, 7, numPartitions=1).selectExpr(
                "id", f"{value}L AS value"
            )
        )
    assert {path.suffix for path in tmp_path.iterdir()} == {".changes", ".merged"}
    matched_df = materialize(table.lookup(spark.range(1, 7)))
    assert "In(id, [1,2,3,4,5,6])" in written_plans[-1]
    assert all(row["stored"]["value"] == row["id"] for row in rows_of(matched_df))
    assert table.read().count() == 50_000


def test_append_table_skips_existing_keys(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long", ["id"])
    assert [table.append_missing(spark.range(end)).count() for end in (2, 3, 3)] == [
        2,
        1,
        0,
    ]
    assert table.read().count() == 3


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_path(spark, "anything").startswith(checkpoint_dir)
    assert all(
        checkpoint_dir in uri for uri in materialize(spark.range(1)).inputFiles()
    )


def test_scope_removes_only_its_own_scratch_tables(spark):
    outer_df = materialize(spark.range(1))
    with scope(spark):
        scoped_files = materialize(spark.range(1)).inputFiles()
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in scoped_files)
    assert outer_df.count() == 1


def test_iteration_state_retains_only_latest_table(spark):
    state = IterationState(spark)
    first_df, _ = state.replace(spark.range(3))
    first_files = first_df.inputFiles()
    second_df, count = state.replace(first_df.filter("id > 0"))
    assert not any(Path(uri.removeprefix("file://")).exists() for uri in first_files)
    assert second_df.count() == count == 2
