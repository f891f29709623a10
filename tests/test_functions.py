"""Test column expressions against hand-computed results. All addresses and names are synthetic."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.odd_rows import MD5, SHA256
from tests.support import rows_of, parse_utc
from threatsift.functions import indicators, levels, links, packing, stix, text, times
from threatsift.functions.json_values import is_json_object
from threatsift.functions.literals import contains_any

ADDRESSES = "2001:db8:0:0:0:0:0:1 192.0.2.1 192.0.2.256 192.0.2.01 2001:db8::1"
LINK = "(https://a.example:8080/p?q=1), x"
NAN = float("nan")

CASES = [
    (indicators.url_origins, LINK, ["https://a.example"]),
    (indicators.full_urls, LINK, ["https://a.example:8080/p?q=1),"]),
    (indicators.full_urls, "http://a.example/p#top", ["http://a.example/p"]),
    (indicators.valid_ips, ADDRESSES, ["192.0.2.1", "2001:db8:0:0:0:0:0:1"]),
    (indicators.ipv4_candidates, ADDRESSES, ["192.0.2.1", "192.0.2.256", "192.0.2.01"]),
    (indicators.ipv4_candidates, "я192.0.2.1 𝐀192.0.2.2 👍192.0.2.3", ["192.0.2.3"]),
    (indicators.hashes_by_type, f"{SHA256} {MD5}0 {MD5}", [MD5, SHA256]),
    (indicators.hashes_in_order, f"{SHA256} {MD5}0 {MD5}", [SHA256, MD5]),
    (
        links.mentioned_handles,
        "t.example/Alpha_1 @alpha_1 @abcd bob@example.com",
        ["alpha_1", "example"],
    ),
    (links.registry_handle, " Alpha_1\n", "@Alpha_1"),
    (links.link_handle, "https://links.example/s/Alpha_1", "alpha_1"),
    (links.link_handle, "https://t.example/alpha_1/12", None),
    (
        links.clean_link,
        "https://t.example/joinchat/Ab-1) x",
        "https://t.example/joinchat/Ab-1",
    ),
    (links.clean_link, "@alpha_1", None),
    (text.clean_text, "Zero-Day 42: Привет! https://a.example", "zeroday 42 привет"),
    (text.sanitize, b"a\xffb", "ab"),
    (text.sanitize, "a\ufffdb", "a\ufffdb"),
    (text.sanitize, 12, "12"),
    (levels.analysis_level, -0.5, "High"),
    (levels.analysis_level, -0.2, "Medium"),
    (levels.analysis_level, -0.1999, "Low"),
    (levels.collection_level, -0.2, "Low"),
    (levels.collection_level, NAN, None),
    (levels.confidence, -0.5, 85),
    (levels.confidence, -0.2, 65),
    (levels.confidence, NAN, 45),
    (packing.unpack_list, ",a,, b", ["a", " b"]),
    (packing.packed_length, ",a,, b", 4),
    (packing.unpack_shares, "{'neg': 0.2, 'neu': 0.8, 'pos'", None),
    (times.parse_stored_time, "2024-03-10 02:30:00", parse_utc("2024-03-10 02:30:00")),
    (times.parse_stored_time, "2024-02-30 00:00:00", None),
    (
        times.parse_iso_time,
        "2024-01-01T05:30:00,5+05:30",
        parse_utc("2024-01-01 00:00:00.5"),
    ),
    (times.parse_iso_time, "2024-01-01T00:00:00", None),
    (times.stored_time_text, parse_utc("2024-03-10 02:30:00.9"), "2024-03-10 02:30:00"),
    (
        times.utc_hour,
        parse_utc("2024-03-10 02:59:59"),
        parse_utc("2024-03-10 02:00:00"),
    ),
    (times.utc_week, parse_utc("2024-04-01 00:10:00"), date(2024, 4, 1)),
    (times.utc_month, parse_utc("2024-04-01 00:10:00"), date(2024, 4, 1)),
    (is_json_object, ' {"a": [1]}\n', True),
    (is_json_object, "{}, 1", False),
    (is_json_object, "{}]", False),
]


def evaluate(spark, column):
    return rows_of(spark.range(1, numPartitions=1).select(column.alias("value")))[0][
        "value"
    ]


@pytest.mark.parametrize(("function", "value", "expected"), CASES)
def test_column_function_returns_expected_value(spark, function, value, expected):
    assert evaluate(spark, function(F.lit(value))) == expected


@pytest.mark.parametrize(
    ("value", "keywords", "expected"),
    [
        ("The SHACK", ["hack"], True),
        ("c loader", ["c++ loader", "c.loader"], False),
        ("anything", [], False),
        ("anything", [None], False),
        (" ", [""], True),
        ("", [""], False),
        (None, [""], False),
    ],
)
def test_keywords_match_as_literal_substrings(spark, value, keywords, expected):
    assert evaluate(spark, contains_any(F.lower(F.lit(value)), keywords)) is expected


def test_link_hosts_are_configurable(spark):
    handles = links.mentioned_handles(
        F.lit("chat.test/alpha_1 chatxtest/alpha_2 t.example/alpha_3"), ["chat.test"]
    )
    assert evaluate(spark, handles) == ["alpha_1"]


def test_stix_ids_match_uuid5(spark):
    ids_df = spark.range(50).select(
        "id", stix.stix_id("indicator", "id", F.lit("é")).alias("stix_id")
    )
    for row in rows_of(ids_df):
        expected = uuid.uuid5(stix.ID_NAMESPACE, f"indicator|{row['id']}|é")
        assert row["stix_id"] == f"indicator--{expected}"
