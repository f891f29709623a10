"""Tests for physical plan properties that affect query scalability."""

import re

import pytest

from threatsift.plans.catalog import QUERIES


@pytest.fixture
def plan_of(spark, world, capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(name):
        QUERIES[name](spark, world.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


def get_shuffled_columns(plan):
    exchange_inputs = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in exchange_inputs]


@pytest.mark.parametrize(
    "name",
    [
        "enrich_messages",
        "clean_messages",
        "stix_indicators",
        "batch_file_audit",
        "tfidf_weights",
    ],
)
def test_row_level_transforms_do_not_shuffle(plan_of, name):
    assert get_shuffled_columns(plan_of(name)) == []


@pytest.mark.parametrize(
    "name", ["ioc_catalog", "channel_mentions", "keyword_trends", "top_url_hosts"]
)
def test_text_column_and_duplicates_are_dropped_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert get_shuffled_columns(plan) and not any(
        "text" in columns for columns in get_shuffled_columns(plan)
    )
    assert "row_number(), 1, Partial" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["top_threats", "threat_spike_days", "monthly_threat_rollup"]
)
def test_scoring_uses_single_arrow_udf_evaluation(plan_of, name):
    assert re.findall(r"\(\d+\) (\w+EvalPython)", plan_of(name)) == ["ArrowEvalPython"]


def test_scans_prune_unused_columns(plan_of):
    assert "ReadSchema: struct<date_text:string,message:string>" in plan_of(
        "daily_sentiment_timeline"
    )
    assert "text:string" not in plan_of("channel_title_history")


@pytest.mark.parametrize(
    "name", ["similar_message_pairs", "threat_overview", "channel_frontier"]
)
def test_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(name))


def test_keyword_filter_lowercases_once_and_uses_contains_with_codegen(plan_of):
    plan = plan_of("keyword_messages")
    assert re.search(
        r"\(\d+\) Filter \[codegen id : \d+\]\n.*\n.*Contains\(lowered", plan
    )
    assert plan.count("lower(text") == 1
    assert not re.search("RLIKE|Python", plan)
