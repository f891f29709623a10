"""Tests for STIX documents: IDs, required properties and references between objects.

All records and messages are synthetic.
"""

import json
import re
from collections import Counter
from datetime import datetime

import pytest

from tests.odd_rows import START_TIME, make_raw_message, record
from tests.support import rows_of, create_input_df
from threatsift.jobs import connector, export
from threatsift.operators import dataset, stix
from threatsift.operators.connectors import TLP_WHITE
from threatsift.operators.stix import Producer
from threatsift.sources import batches, documents

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-5[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
REQUIRED_PROPERTIES = {
    "identity": {"name", "identity_class"},
    "indicator": {"pattern", "pattern_type", "valid_from", "labels", "confidence"},
    "threat-actor": {"name", "sophistication", "resource_level", "primary_motivation"},
    "campaign": {"name", "first_seen", "last_seen", "objective"},
    "relationship": {"relationship_type", "source_ref", "target_ref"},
    "report": {"name", "published", "object_refs", "labels"},
}
RECORDS = [
    record(
        n, urls="https://a.example,https://a.example", channel_name=f"Channel {n % 4}"
    )
    for n in range(12)
]


def assert_well_formed(bundle, external_report_refs=()):
    assert bundle["type"] == "bundle" and re.fullmatch(
        f"bundle--{UUID_PATTERN}", bundle["id"]
    )
    ids = [obj["id"] for obj in bundle["objects"]]
    assert len(set(ids)) == len(ids)
    for obj in bundle["objects"]:
        assert re.fullmatch(f"{obj['type']}--{UUID_PATTERN}", obj["id"])
        assert obj["spec_version"] == "2.1" and None not in obj.values()
        assert obj.keys() >= REQUIRED_PROPERTIES[obj["type"]]
        assert re.fullmatch(r"[-\d]{10}T[:\d]{8}\.\d{3,6}Z", obj["created"])
        assert obj["created"] <= obj["modified"]
        assert {value for name, value in obj.items() if name.endswith("_ref")} <= set(
            ids
        )
        if obj["type"] == "report":
            assert sorted([*obj["object_refs"], obj["id"]]) == sorted(
                [*ids, *external_report_refs]
            )
            assert obj["labels"][0] == "threat-report"


def read_latest_bundles(folder):
    paths = max(folder.glob("version-*")).glob("*.json")
    bundles = [
        json.loads(text) for path in paths for text in path.read_text().splitlines()
    ]
    return sorted(bundles, key=lambda bundle: bundle["id"])


def validate_and_index_objects(bundles):
    """Validate the bundles and return their objects by ID, excluding part reports.

    Objects that share an ID must be identical, and all must be reachable from one summary report.
    """
    objects = {}
    for bundle in bundles:
        refs = bundle["objects"][-1]["object_refs"]
        assert_well_formed(bundle, [ref for ref in refs if ref.startswith("report--")])
        assert all(
            objects.setdefault(obj["id"], obj) == obj for obj in bundle["objects"]
        )
    reports = [obj for obj in objects.values() if obj["type"] == "report"]
    [summary_id] = (
        report["id"] for report in reports if ", part" not in report["name"]
    )
    reachable_ids = [summary_id]
    for ref in reachable_ids:
        reachable_ids += objects[ref].get("object_refs", [])
    assert set(reachable_ids) == set(objects)
    part_report_ids = {report["id"] for report in reports} - {summary_id}
    return {ref: obj for ref, obj in objects.items() if ref not in part_report_ids}


def test_part_reports_are_nested_when_index_limit_is_exceeded(spark, tmp_path):
    publication = stix.Publication(START_TIME)
    records_df = dataset.dated(create_input_df(spark, "stored_messages", RECORDS))
    bundles_df = publication.bundles(
        publication.objects(records_df, "row_id"), 20, reports_per_index=3
    )
    documents.write_bundles(bundles_df, str(tmp_path / "version-1"))
    bundles = read_latest_bundles(tmp_path)
    assert (
        len(bundles) == 20 + 7 + 3 + 1
        and len(validate_and_index_objects(bundles)) == 38
    )


def test_campaign_export_deduplicates_shared_objects_and_is_deterministic(
    spark, tmp_path
):
    texts = ["first campaign", "second wave"]
    rows = [
        row | dict(message=texts[n // 6], compound=-n / 12)
        for n, row in enumerate(RECORDS)
    ]
    inputs = create_input_df(spark, "stored_messages", rows), create_input_df(
        spark, "stop_words", []
    )

    def run():
        export.export_campaigns(
            *inputs, str(tmp_path), published=START_TIME, objects_per_bundle=8
        )
        return read_latest_bundles(tmp_path)

    bundles = run()
    type_counts = Counter(
        obj["type"] for obj in validate_and_index_objects(bundles).values()
    )
    assert [
        type_counts[stix_type]
        for stix_type in ("campaign", "indicator", "threat-actor")
    ] == [2, 1, 4]
    assert type_counts["relationship"] == 10 and run() == bundles


def test_export_writes_self_contained_bundles_and_is_deterministic(spark, tmp_path):
    def run():
        paths = str(tmp_path / "dataset"), str(tmp_path / "no report"), str(tmp_path)
        manifest_df = export.run_export(
            spark, *paths, Producer(name="Team 'A'"), START_TIME, objects_per_bundle=10
        )
        return rows_of(manifest_df), read_latest_bundles(tmp_path / "bundles")

    records = [*RECORDS, record(99, date_text="unknown", urls="https://b.example")]
    batches.write_dataset(
        create_input_df(spark, "stored_messages", records), str(tmp_path / "dataset")
    )
    manifest, bundles = run()
    assert len(bundles) == len(list(tmp_path.glob("bundles/*/*.json"))) == 4 + 1
    objects = validate_and_index_objects(bundles)
    assert sorted(objects) == sorted(row["object_id"] for row in manifest)
    expected_counts = {
        "identity": 1,
        "report": 1,
        "indicator": 24,
        "threat-actor": 4,
        "campaign": 4,
        "relationship": 4,
    }
    assert Counter(obj["type"] for obj in objects.values()) == expected_counts
    indicator = next(obj for obj in objects.values() if obj["type"] == "indicator")
    assert (indicator["labels"], indicator["valid_from"]) == (
        ["malicious-activity"],
        "2024-03-10T02:30:00.000000Z",
    )
    assert objects[indicator["created_by_ref"]]["name"] == "Team 'A'"
    assert [
        row.date_text
        for row in spark.read.parquet(str(tmp_path / "quarantine" / "*")).collect()
    ] == ["unknown"]
    assert run()[1] == bundles


def test_channel_bundles_are_deterministic_and_audit_detects_dangling_refs(
    spark, tmp_path
):
    def run():
        export.export_channel_bundles(
            create_input_df(spark, "stored_messages", RECORDS),
            str(tmp_path),
            4,
            published=START_TIME,
        )
        return read_latest_bundles(tmp_path)

    bundles = run()
    assert len({bundle["id"] for bundle in bundles}) == 8
    for bundle in bundles:
        assert_well_formed(bundle)
    assert run() == bundles

    without_campaign = [
        obj for obj in bundles[0]["objects"] if obj["type"] != "campaign"
    ]
    (tmp_path / "damaged.json").write_text(
        json.dumps(bundles[0] | {"objects": without_campaign})
    )
    [audit] = rows_of(
        stix.audit_channel_bundles(
            documents.read_bundles(spark, str(tmp_path / "damaged.json"))
        )
    )
    assert audit["dangling_refs"] == 1


def test_relationship_supports_standard_campaign_to_actor_direction(spark):
    records_df = dataset.dated(create_input_df(spark, "stored_messages", RECORDS[:1]))
    [row] = rows_of(
        stix.build_actors_and_campaigns(records_df, campaign_is_source=True)
    )
    assert row["source_ref"].startswith("campaign--") and row["target_ref"].startswith(
        "threat-actor--"
    )


@pytest.mark.parametrize(
    ("query", "column"),
    [
        ("stix_indicators", "indicator_id"),
        ("stix_actors_and_campaigns", "relationship_id"),
        ("stix_actors_and_campaigns", "source_ref"),
        ("stix_actors_and_campaigns", "target_ref"),
        ("export_stix_bundle", "object_id"),
        ("upsert_known_indicators", "indicator_id"),
        ("compact_batch_files", "message_key"),
    ],
)
def test_ids_are_unique_and_not_null(results, query, column):
    assert len({row[column] for row in results(query)} - {None}) == len(results(query))


def test_message_versions_share_indicator_id(results):
    rows = results("stream_connector_outbox")
    pairs = {
        (
            (row["connector_id"], row["channel_id"], row["message_id"]),
            row["indicator_id"],
        )
        for row in rows
    }
    assert len(dict(pairs)) == len(set(dict(pairs).values())) == len(pairs) < len(rows)


def test_connector_bundle_contains_identity_and_message_indicator(results):
    for row in results("connector_poll"):
        bundle = json.loads(row["bundle_json"])
        assert_well_formed(bundle)
        identity, indicator = bundle["objects"]
        assert (identity["name"], identity["identity_class"]) == (
            "Chat Threat Intelligence",
            "organization",
        )
        assert datetime.fromisoformat(indicator["valid_from"]) == row["valid_from"]
        assert all(
            indicator.get(name) == row[name]
            for name in ("name", "description", "confidence")
        )


def test_backfill_writes_identity_and_uses_custom_platform_name(spark, tmp_path):
    messages_df = create_input_df(
        spark,
        "raw_messages",
        [make_raw_message(channel="Alpha_1", text=None, fetched=1)],
    )
    [row] = rows_of(
        connector.run_backfill(
            messages_df, str(tmp_path), Producer("Forum"), "[url:value = 'x']"
        )
    )
    [identity] = [
        json.loads(path.read_text()) for path in tmp_path.glob("identity/*/part-*")
    ]
    indicator = json.loads(row["indicator_json"])
    assert identity["name"] == "Forum Threat Intelligence"
    assert re.fullmatch(f"indicator--{UUID_PATTERN}", indicator.pop("id"))
    assert indicator == dict(
        type="indicator",
        spec_version="2.1",
        created="2024-03-10T06:30:00.000000Z",
        modified="2024-03-10T07:30:00.000000Z",
        created_by_ref=identity["id"],
        name="Forum Threat Intel - alpha_1",
        labels=["forum", "alpha_1"],
        pattern="[url:value = 'x']",
        pattern_type="stix",
        valid_from="2024-03-10T06:30:00.000000Z",
        confidence=75,
        object_marking_refs=[TLP_WHITE],
        x_opencti_main_observable_type="Message",
        x_opencti_detection=True,
        x_opencti_score=75,
        x_forum_channel="alpha_1",
        x_forum_message_id=1,
    )
