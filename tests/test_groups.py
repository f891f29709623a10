"""Tests for joins on skewed keys."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, rows_of, run_queries
from threatsift.operators import groups

SKEWED_JOIN_QUERIES = [
    "mention_edges",
    "channel_influence_rank",
    "channel_communities",
    "known_indicator_sightings",
    "ioc_infrastructure_groups",
    "dense_message_clusters",
]


@pytest.fixture
def table(spark, many_tasks, settings, monkeypatch):
    """Return a skewed DataFrame: 600 rows with key 0, 200 with null keys, 200 with unique keys."""
    settings({"spark.sql.shuffle.partitions": "8"})
    monkeypatch.setattr(groups, "MIN_HOT_ROWS", 100)
    return spark.range(1000).selectExpr(
        "id", "IF(id < 600, 0, IF(id < 800, NULL, id)) AS key"
    )


def get_hot_key_tasks(df):
    rows = rows_of(df.withColumn("task", F.spark_partition_id()))
    return {row["task"] for row in rows if row["key"] == 0}


def test_group_size_is_correct_and_spreads_hot_key_across_partitions(table):
    result_df = groups.with_group_size(table, "key", "size")
    expected = [
        row | {"size": {0: 600, None: 200}.get(row["key"], 1)} for row in rows_of(table)
    ]
    assert_same_rows(rows_of(result_df), expected)
    assert len(get_hot_key_tasks(result_df)) >= 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_spreads_hot_key(spark, table, how):
    lookup_df = spark.range(8).selectExpr(
        "array(0L, 900L, 5L, NULL)[id % 4] AS key", "id AS value"
    )
    salted_df = groups.HotKeys.of(table, 1000, "key").join(
        table, lookup_df, ["key"], how
    )
    unsalted_df = table.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert_same_rows(rows_of(salted_df), rows_of(unsalted_df))
    assert how == "left_anti" or len(get_hot_key_tasks(salted_df)) >= 4


def test_salting_preserves_query_results(spark, world, results, salted_joins):
    salted_results = run_queries(spark, world.folder, SKEWED_JOIN_QUERIES)
    for name in SKEWED_JOIN_QUERIES:
        assert_same_rows(salted_results(name), results(name))
    assert salted_joins >= {
        "source",
        "target",
        "destination",
        "folded",
        "value",
        "component",
        "id",
    }
