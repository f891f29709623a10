"""Test KeySet prefiltering at any size: no false negatives, few false positives and no shuffle."""

import pytest

from tests.support import get_physical_plan, rows_of, parse_shuffles
from threatsift.operators import narrowing
from threatsift.operators.narrowing import KeySet
from threatsift.sources.output_tables import AppendTable

KEYS = ["number", "name", "time"]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("narrowing") / "table")
    columns = (
        "id - 10000 AS number",
        "string(id % 7) AS name",
        "timestamp_micros(id) AS time",
    )
    spark.range(20_000).selectExpr("id", *columns, "'words' AS text").write.parquet(
        path
    )
    return spark.read.parquet(path)


def test_prefilter_keeps_all_matches_with_few_false_positives(table, key_set_size):
    filtered_df = KeySet(table.filter("id % 40 = 3").select(KEYS), KEYS).screen(table)
    candidate_ids = {row["id"] for row in rows_of(filtered_df)}
    assert candidate_ids >= set(range(3, 20_000, 40))
    assert len(candidate_ids) < 700 or key_set_size == "full bloom filter"
    assert filtered_df.columns == table.columns
    assert not any(
        "text" in columns
        for _, columns in parse_shuffles(get_physical_plan(filtered_df))
    )


def test_size_capped_bloom_filter_loses_precision_but_not_recall(table, monkeypatch):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_KEYS", -1)
    monkeypatch.setattr(narrowing, "MAX_FILTER_WORDS", 128)
    filtered_df = KeySet(table.filter("id % 10 = 0").select(KEYS), KEYS).screen(table)
    assert filtered_df.filter("id % 10 = 0").count() == 2_000
    # Four bits per key gives a false positive rate of about 1/6.
    assert 3_000 < filtered_df.count() < 6_000


def test_range_and_in_predicates_are_pushed_down(table, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    key_set = KeySet(table.filter("id IN (10005, 10009)").select(KEYS), KEYS)
    pushed_filters = next(
        line
        for line in get_physical_plan(key_set.screen(table)).splitlines()
        if "Pushed" in line
    )
    assert "In(number, [5,9])" in pushed_filters
    assert (
        "GreaterThanOrEqual(time," in pushed_filters
        and "LessThanOrEqual(time," in pushed_filters
    )


def test_prefilter_handles_nulls_duplicates_and_narrower_key_types(
    spark, table, key_set_size
):
    def get_matching_ids(values):
        key_set = KeySet(
            spark.createDataFrame([(value,) for value in values], "id int"), ["id"]
        )
        matched_df = key_set.screen(table).join(key_set.table, "id", "left_semi")
        return sorted(row["id"] for row in rows_of(matched_df))

    assert get_matching_ids([None, 4, 4, 9]) == [4, 9]
    assert get_matching_ids([None]) == get_matching_ids([]) == []


def test_with_stored_joins_only_exact_key_matches(spark, table, key_set_size):
    incoming_df = spark.range(-300, 300).selectExpr("id * 50 AS number", "'0' AS name")
    for row in rows_of(KeySet(incoming_df, KEYS[:2]).with_stored(table)):
        row_id = row["number"] + 10_000
        expected = row_id if 0 <= row_id < 20_000 and row_id % 7 == 0 else None
        assert (row["stored"] and row["stored"]["id"]) == expected


@pytest.mark.parametrize("recent", [50, 3_000])
def test_single_late_row_does_not_trigger_full_history_scan(
    spark, settings, tmp_path, recent
):
    settings({"spark.sql.adaptive.enabled": "false"})
    history_table = AppendTable(
        spark, str(tmp_path), "second long, name string", ["second", "name"]
    )
    unsorted_df = spark.range(0, 400_000, 1, 1).selectExpr(
        "id * 7919 % 400000 AS second", "'a' AS name"
    )
    history_table.append_missing(unsorted_df)

    incoming_df = spark.range(recent).selectExpr(
        "IF(id = 0, 5, 399990 + id) AS second", "'a' AS name"
    )
    joined_df = KeySet(incoming_df, history_table.keys).with_stored(
        history_table.read()
    )
    assert sum(row.stored is not None for row in joined_df.collect()) == 10
    history_scan = (
        joined_df._jdf.queryExecution().executedPlan().collectLeaves().apply(1)
    )
    assert "run-" in history_scan.relation().location().inputFiles()[0]
    assert history_scan.metrics().apply("numOutputRows").value() <= 40_000


@pytest.mark.parametrize(
    "values", [[], [None], [7], [None, -(2**63), -3, 7, 2**63 - 1]]
)
def test_lookup_handles_empty_input_nulls_and_int64_bounds(spark, table, values):
    incoming_df = spark.createDataFrame([(value,) for value in values], "number long")
    rows = rows_of(KeySet(incoming_df, ["number"]).with_stored(table))
    assert {row["number"]: bool(row["stored"]) for row in rows} == {
        n: n in (-3, 7) for n in values
    }
