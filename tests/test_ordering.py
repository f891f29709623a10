"""Tests for ranks, lag columns and record keys when a group spans multiple partitions."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.brute_force.rules import group
from tests.support import assert_same_rows, rows_of
from threatsift.operators import ordering
from threatsift.operators.dataset import with_record_keys

ROWS = [
    dict(key=["hot", "hot", "hot", None, f"rare{n % 7}"][n % 5], value=n * 37 % 400)
    for n in range(400)
]
GROUPS = group(
    sorted(ROWS, key=lambda row: row["value"]), lambda row: row["key"]
).values()


@pytest.fixture
def table(spark, many_tasks):
    return spark.createDataFrame(pa.Table.from_pylist(ROWS))


def test_number_rows_within_groups(table):
    expected = [row | {"place": n} for rows in GROUPS for n, row in enumerate(rows)]
    assert_same_rows(
        rows_of(ordering.number_rows(table, ["value"], "place", ["key"], start=0)),
        expected,
    )


def test_number_rows_globally(table):
    expected = [row | {"place": 400 - row["value"]} for row in ROWS]
    assert_same_rows(
        rows_of(ordering.number_rows(table, [F.desc("value")], "place")), expected
    )


@pytest.mark.parametrize("at_most", [len(ROWS), 10**9])
def test_rank_rows_with_small_and_large_row_bounds(table, at_most):
    result = ordering.rank_rows(table, ["-value"], at_most)
    assert result.dtypes == [("rank", "bigint"), *table.dtypes]
    assert_same_rows(
        rows_of(result), [row | {"rank": 400 - row["value"]} for row in ROWS]
    )


def test_lag_columns_cross_partition_boundaries(table):
    expected = [
        row | {"before": rows[n - 1]["value"] if n and row["key"] else None}
        for rows in GROUPS
        for n, row in enumerate(rows)
    ]
    assert_same_rows(
        rows_of(
            ordering.with_lag_columns(table, ["key"], ["value"], {"before": "value"})
        ),
        expected,
    )


@pytest.mark.parametrize("early_pruning_limit", ["1000", "2"])
def test_top_per_group_with_and_without_salting(table, settings, early_pruning_limit):
    settings({"spark.sql.optimizer.windowGroupLimitThreshold": early_pruning_limit})
    expected = [
        row | {"place": n} for rows in GROUPS for n, row in enumerate(rows[:15], 1)
    ]
    assert_same_rows(
        rows_of(
            ordering.top_per_group(table, ["key"], ["value"], 15, "place", "value")
        ),
        expected,
    )


def test_duplicate_records_are_numbered_across_partitions(table):
    keyed_rows = rows_of(with_record_keys(table.select("key"), copies_per_task=40))
    assert_same_rows(
        keyed_rows,
        [
            dict(key=row["key"], occurrence=n)
            for rows in GROUPS
            for n, row in enumerate(rows, 1)
        ],
    )
    assert len({row["message_key"] for row in keyed_rows}) == len(ROWS)
    assert_same_rows(
        keyed_rows, rows_of(with_record_keys(table.select("key").repartition(2)))
    )
