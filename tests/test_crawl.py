"""Test that the depth limit and crawl give the same results at any scale and prune unneeded data.

All channels and messages are synthetic.
"""

import re

import pytest

from tests.brute_force import channels, collection
from tests.odd_rows import make_raw_message
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    parse_shuffles,
    create_input_df,
    write_tables,
)
from threatsift.operators import crawl, messages, narrowing
from threatsift.operators.crawl import CrawlSettings
from threatsift.plans.catalog import QUERIES
from threatsift.plans.inputs import Inputs

SEEDS = (1, 11, 21)


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory):
    """Create 40 channels with 10 messages each, where every message mentions the next channel."""
    fetches = [
        make_raw_message(
            channel_id,
            message_id,
            f"hack @channel_{channel_id + 1}",
            minutes=message_id,
        )
        for channel_id in range(1, 41)
        for message_id in range(10)
    ]
    links = [{"link": f"channel_{channel_id}"} for channel_id in SEEDS]
    data_dir = tmp_path_factory.mktemp("chain")
    return Inputs(
        spark, write_tables(data_dir, raw_messages=fetches, initial_links=links)
    )


def collected(inputs, **depth_limits):
    tables = inputs.table("raw_messages"), inputs.table("initial_links")
    return crawl.collect(*tables, CrawlSettings(["hack"], **depth_limits), "text")


@pytest.mark.parametrize("key_set_size", ["broadcast", "bloom filter"], indirect=True)
@pytest.mark.parametrize(
    "plain",
    [
        collection.latest_per_channel,
        channels.discover_channels,
        collection.affiliated_messages,
    ],
)
def test_results_match_brute_force_for_large_key_sets(
    spark, world, plain, key_set_size, many_tasks
):
    assert_same_rows(
        rows_of(QUERIES[plain.__name__](spark, world.folder)), plain(world)
    )


@pytest.mark.parametrize(
    "key_set_size", ["bloom filter", "full bloom filter"], indirect=True
)
def test_without_broadcasts_texts_are_shuffled_once_by_fetch_key(
    chain, key_set_size, many_tasks, written_plans
):
    def get_text_shuffle_keys(df):
        plans = "".join([*written_plans, get_physical_plan(df)])
        written_plans.clear()
        return [keys for keys, columns in parse_shuffles(plans) if "text" in columns]

    fetch_key = set(messages.FETCH_KEY)
    latest_df = QUERIES["latest_per_channel"](chain.spark, chain.data_dir, depth=4)
    assert get_text_shuffle_keys(latest_df) == [fetch_key]
    # Each crawl level shuffles its own texts.
    assert get_text_shuffle_keys(collected(chain, channel_depth=2)) == [
        fetch_key,
        fetch_key,
    ]


def test_long_history_is_pruned_when_bloom_filter_is_saturated(spark, monkeypatch):
    for name, value in dict(
        MAX_LISTED_KEYS=-1, MAX_BROADCAST_KEYS=-1, MAX_FILTER_WORDS=1
    ).items():
        monkeypatch.setattr(narrowing, name, value)
    monkeypatch.setattr(messages, "MAX_LONG_HISTORIES", 4)
    regular_rows = [
        make_raw_message(channel_id, n, minutes=n)
        for channel_id in range(100)
        for n in range(3)
    ]
    hot_key_rows = [make_raw_message(50, n, minutes=n) for n in range(3, 3_000)]
    fetches = create_input_df(spark, "raw_messages", regular_rows + hot_key_rows)
    limit = messages.DepthLimit(messages.get_latest_fetches(fetches, "ts"), 3)
    candidates = limit.candidates(fetches)
    assert candidates.filter("channel_id = 50").count() == 3
    assert limit.apply(candidates).count() == 300


@pytest.mark.parametrize("channel_depth", [1, 3])
def test_crawl_searches_only_messages_reachable_from_seeds(
    chain, monkeypatch, channel_depth
):
    searched_keys = []
    original_keyword_matches = crawl.keyword_matches

    def spy_keyword_matches(fetches, keywords):
        searched_keys.extend(
            map(tuple, fetches.select(*messages.MESSAGE_KEY).collect())
        )
        return original_keyword_matches(fetches, keywords)

    monkeypatch.setattr(crawl, "keyword_matches", spy_keyword_matches)
    actual = rows_of(collected(chain, message_depth=2, channel_depth=channel_depth))
    expected = [
        dict(
            channel_id=seed + depth,
            message_id=message_id,
            depth=depth,
            affiliated_channel=f"Channel {seed + depth - 1}" if depth else None,
        )
        for seed in SEEDS
        for depth in range(channel_depth)
        for message_id in (8, 9)
    ]
    assert_same_rows(actual, expected)
    assert sorted(searched_keys) == [
        (row["channel_id"], row["message_id"]) for row in expected
    ]


def test_crawl_pushes_down_channel_filters_and_ranks_without_text_column(
    chain, written_plans
):
    last_level_plan = get_physical_plan(collected(chain, channel_depth=2))
    scan_pattern = r"raw_messages.*\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)"
    lookup_scan, *level_scans = re.findall(
        scan_pattern, "".join([*written_plans, last_level_plan])
    )
    assert lookup_scan[1] == "struct<channel:string,channel_id:bigint>"
    assert ["text:" in schema for _, schema in level_scans] == [
        False,
        True,
        False,
        True,
    ]
    pushed_ids = [
        re.search(r"In\(channel_id, \[(.*?)]", filters)[1].split(",")
        for filters, _ in level_scans
    ]
    assert [sorted(map(int, ids)) for ids in pushed_ids] == [[1, 11, 21]] * 2 + [
        [2, 12, 22]
    ] * 2
    # The plan lists operators from the scan upwards.
    assert last_level_plan.index("Join type: LeftSemi") < last_level_plan.index(
        "lower(text"
    )


def test_renamed_channel_messages_use_handle_from_latest_fetch(spark):
    fetches = [
        make_raw_message(1, 1, "hack first", minutes=1, channel="old_name"),
        make_raw_message(1, 2, "hack @new_name", minutes=2, channel="old_name"),
        make_raw_message(1, 3, "hack moved", minutes=3, channel="old_name"),
        make_raw_message(1, 3, "hack moved", minutes=3, fetched=1, channel="New_Name"),
    ]
    links = create_input_df(spark, "initial_links", [{"link": "old_name"}])
    settings = CrawlSettings(["hack"], message_depth=2)
    result_df = crawl.collect(
        create_input_df(spark, "raw_messages", fetches), links, settings
    )
    assert_same_rows(
        rows_of(result_df), [dict(message_id=2, depth=0), dict(message_id=3, depth=1)]
    )


def test_skewed_channel_history_is_not_shuffled_to_one_partition(
    spark, key_set_size, many_tasks, salted_joins
):
    regular_rows = [
        make_raw_message(channel_id, n, f"text {n}")
        for channel_id in range(2, 40)
        for n in range(2)
    ]
    hot_key_rows = [
        make_raw_message(1, n, f"text {n}", channel="Channel_1") for n in range(300)
    ]
    fetches = create_input_df(
        spark, "raw_messages", regular_rows + hot_key_rows + hot_key_rows[:1]
    )
    handles = [("channel_1",), ("channel_1",), ("channel_7",), ("unknown",), (None,)]
    history = crawl.get_channel_history(
        fetches, spark.createDataFrame(handles, "handle string")
    )

    shuffle_keys = [
        keys
        for keys, columns in parse_shuffles(get_physical_plan(history))
        if "text" in columns
    ]
    assert shuffle_keys == ([{"handle", "salt"}] if "bloom" in key_set_size else [])
    assert history.columns == fetches.columns
    assert_same_rows(rows_of(history), rows_of(fetches.filter("channel_id IN (1, 7)")))


def test_latest_timestamps_use_last_fetch_even_when_backdated(spark):
    fetches = create_input_df(
        spark,
        "raw_messages",
        [
            make_raw_message(1, 1, minutes=9),
            make_raw_message(1, 1, minutes=2, fetched=5),
            make_raw_message(1, 1, minutes=2, fetched=5),
            make_raw_message(1, 2, minutes=3),
            make_raw_message(2, 1, minutes=4),
        ],
    )
    timestamps_df = messages.get_latest_timestamps(fetches)
    assert "Sort" not in get_physical_plan(timestamps_df)
    assert_same_rows(
        rows_of(timestamps_df), rows_of(messages.get_latest_fetches(fetches, "ts"))
    )
