"""Reference results for STIX objects, bundles and connector deliveries."""

import json
import re
from decimal import Decimal

from tests.brute_force import rules
from tests.brute_force.loading import load_analysis_reports, get_nested_value, listed
from tests.brute_force.rules import group, select_fields
from tests.brute_force.world import span


def confidence(record):
    level = (
        rules.classify_analysis_level(record["compound"])
        if rules.has_score(record["compound"])
        else "Low"
    )
    return dict(High=85, Medium=65, Low=45)[level]


def ioc_occurrences(world):
    for row in world.stored:
        for position, (kind, value) in enumerate(rules.typed(rules.unpacked(row))):
            yield dict(row_id=row["row_id"], position=position, kind=kind, value=value)


def _format_indicator_name(kind, value):
    if kind == "url":
        return "URL - " + re.split("[/?#]", value.partition("://")[2])[0]
    if kind == "hash":
        return f"{rules.infer_hash_algorithm(value).replace('-', '')} Hash - {value[:8]}..."
    return f"IPv{kind[-1]} - {value}"


def _build_indicators(rows):
    for row in sorted(rows, key=lambda row: row["row_id"]):
        for position, (kind, value) in enumerate(rules.typed(rules.unpacked(row))):
            yield dict(
                row_id=row["row_id"],
                position=position,
                name=_format_indicator_name(kind, value),
                pattern=rules.pattern(kind, value),
                valid_from=row["ts"],
                confidence=confidence(row),
            )


def stix_indicators(world):
    return _build_indicators(world.dated)


def _group_by_channel_name(world):
    return group(
        [row for row in world.dated if row["channel_name"]],
        lambda row: row["channel_name"],
    )


def stix_actors_and_campaigns(world):
    for name, rows in _group_by_channel_name(world).items():
        yield span(rows) | dict(
            actor_name=name,
            sophistication="intermediate",
            resource_level="organization",
            primary_motivation="unknown",
            campaign_name=f"Campaign - {name}",
            objective="unknown",
            relationship_type="attributed-to",
        )


def stix_report_digest(world):
    def format_line(label, *path):
        value = get_nested_value(*path)
        if isinstance(value, float):
            value = format(Decimal(str(value)).normalize(), "f")
        return f"{label}: {json.dumps(value) if isinstance(value, bool) else value}"

    for file, report in load_analysis_reports(world):
        threats = listed(report, "top_threats")
        threat_lines = ["No top threats found."] if threats is None else []
        for threat in (threats or [])[:5]:
            threat_lines += [
                format_line(label, threat, label.lower().replace(" ", "_"))
                for label in ("Channel", "Date", "Sentiment Score")
            ]
            threat_lines += [
                f"{label}: {len(listed(threat, label.lower()) or [])}"
                for label in ("URLs", "IPs", "Hashes")
            ]
            threat_lines.append("---")
        summary = report["summary"]
        summary_lines = [
            "Threat Intelligence Report",
            "-" * 25,
            format_line("Total Messages", summary, "total_messages"),
            format_line("Unique Channels", summary, "unique_channels"),
            "Threat Levels:",
            *(
                format_line(f"- {level}", summary, "threat_levels", level.lower())
                for level in ("High", "Medium", "Low")
            ),
            "Date Range:",
            *(
                format_line(f"- {bound}", summary, "date_range", bound.lower())
                for bound in ("Start", "End")
            ),
            "Top Threats:",
        ]
        yield dict(
            report_id=file["report_id"],
            top_threats_text="\n".join(threat_lines),
            description="\n".join(summary_lines + threat_lines),
        )


def export_stix_bundle(world):
    def build_object(object_type, name, **values):
        defaults = dict.fromkeys(
            ("pattern", "confidence", "first_seen", "last_seen", "description")
        )
        return dict(object_type=object_type, name=name) | defaults | values

    descriptions = [
        None,
        *(digest["description"] for digest in stix_report_digest(world)),
    ]
    yield build_object("identity", "Chat Threat Intelligence")
    yield build_object(
        "report", "Chat Threat Intelligence Summary", description=descriptions[-1]
    )
    for row in stix_indicators(world):
        yield build_object(
            "indicator",
            row["name"],
            first_seen=row["valid_from"],
            **select_fields(row, "pattern", "confidence"),
        )
    for name, rows in _group_by_channel_name(world).items():
        yield build_object("threat-actor", name)
        yield build_object("relationship", name)
        yield build_object("campaign", f"Campaign - {name}", **span(rows))


def stix_channel_bundles(world):
    for name, rows in _group_by_channel_name(world).items():
        timestamps = [indicator["valid_from"] for indicator in _build_indicators(rows)]
        for bundle_no, start in enumerate(range(0, len(timestamps) or 1, 100)):
            chunk = timestamps[start : start + 100]
            yield dict(
                actor_name=name,
                bundle_no=bundle_no,
                indicators=len(chunk),
                objects=len(chunk) + 5,
                report_refs=len(chunk) + 4,
                dangling_refs=0,
                first_valid_from=min(chunk, default=None),
                last_valid_from=max(chunk, default=None),
            )


def _message_to_indicator(row):
    name = f"Chat Threat Intel - {row['channel'].lower()}"
    return select_fields(row, "channel_id", "message_id") | dict(
        name=name, description=row["text"], valid_from=row["ts"]
    )


def message_indicators(world):
    pattern = "[file:hashes.md5 = 'd41d8cd98f00b204e9800998ecf8427e']"
    for row in world.latest:
        yield _message_to_indicator(row) | dict(
            labels=f"chat,{row['channel'].lower()}", confidence=75, pattern=pattern
        )


def _parse_connector_handles(connector):
    entries = connector["channels"].split(",")
    return {entry.strip().removeprefix("@").lower() for entry in entries} - {""}


def iter_deliveries(world, rows, time_column="ts"):
    for connector in world.table("connectors"):
        handles = _parse_connector_handles(connector)
        cursor = connector["last_run"]
        for row in rows:
            is_after_cursor = not cursor or row[time_column].timestamp() > cursor
            if is_after_cursor and row["channel"].lower() in handles:
                yield _message_to_indicator(row) | dict(
                    connector_id=connector["connector_id"],
                    channel=row["channel"].lower(),
                    confidence=(
                        75
                        if connector["confidence"] is None
                        else connector["confidence"]
                    ),
                )


def connector_poll(world):
    return iter_deliveries(world, world.latest)


def connector_handover(world):
    deliveries = {}
    for sender, rows in (("poll", world.latest), ("stream", world.raw)):
        for row in iter_deliveries(world, rows):
            version = select_fields(
                row,
                *("connector_id", "channel_id", "message_id"),
                *("channel", "description", "valid_from"),
            )
            deliveries.setdefault(
                tuple(version.values()), version | {"sent_by": sender}
            )
    return deliveries.values()


def connector_catch_up(world):
    deliveries = {}
    for time_column in ("ts", "fetched_at"):
        for row in iter_deliveries(world, world.latest, time_column):
            key = select_fields(row, "connector_id", "channel_id", "message_id")
            payload = select_fields(row, "channel", "description", "valid_from")
            deliveries.setdefault(
                tuple(key.values()), key | payload | {"caught_up": time_column != "ts"}
            )
    return deliveries.values()


def connector_backlog(world):
    pending = group(
        connector_poll(world), lambda row: (row["connector_id"], row["channel"])
    )
    for connector in world.table("connectors"):
        for handle in _parse_connector_handles(connector):
            timestamps = [
                row["valid_from"] for row in pending[connector["connector_id"], handle]
            ]
            yield select_fields(connector, "connector_id") | dict(
                channel=handle,
                messages=len(timestamps),
                oldest=min(timestamps, default=None),
                newest=max(timestamps, default=None),
            )


def upsert_known_indicators(world):
    existing = group(world.table("known_indicators"), lambda row: row["pattern"])
    incoming = group(stix_indicators(world), lambda row: row["pattern"])
    for pattern in {*existing, *incoming}:
        rows = existing[pattern] + incoming[pattern]
        previous = existing[pattern][0] if existing[pattern] else None
        merged = dict(
            valid_from=min(row["valid_from"] for row in rows),
            confidence=max({row["confidence"] for row in rows} - {None}, default=None),
        )
        outcome = (
            "inserted"
            if not previous
            else "kept" if select_fields(previous, *merged) == merged else "updated"
        )
        yield merged | dict(
            pattern=pattern,
            previous_id=previous and previous["indicator_id"],
            occurrences=len(incoming[pattern]),
            outcome=outcome,
        )


def export_campaign_graph(world):
    clusters = world.space.clusters(2)
    rows_with_terms = [row for row in world.dated if world.space.counts[row["row_id"]]]
    for cluster, rows in group(
        rows_with_terms, lambda row: clusters[row["row_id"]]
    ).items():
        rows_by_source = {}
        for row in rows if cluster >= 0 else ():
            for pattern in {
                indicator["pattern"] for indicator in _build_indicators([row])
            }:
                rows_by_source.setdefault(("indicates", pattern), []).append(row)
            if row["channel_name"]:
                rows_by_source.setdefault(
                    ("attributed-to", row["channel_name"]), []
                ).append(row)
        campaign_span = {f"campaign_{name}": ts for name, ts in span(rows).items()}
        for (kind, source), source_rows in rows_by_source.items():
            edge = dict(
                cluster=cluster,
                relationship_type=kind,
                source=source,
                messages=len(source_rows),
            )
            yield edge | span(source_rows) | campaign_span
