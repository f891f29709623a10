"""Reference implementations for loading exports, batch files, the stored dataset and reports."""

import ast
import re
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta

from tests.brute_force import rules
from tests.brute_force.rules import select_fields
from tests.brute_force.world import message_key


def ingest_message_export(context):
    for row in context.table("export_lines"):
        status, fields = rules.parse_line(row["line"])
        yield dict(line_id=row["line_id"], status=status, **fields)


def merge_export_into_archive(context):
    archive = {message_key(row): row | {"outcome": "kept"} for row in context.latest}
    accepted = [
        row for row in ingest_message_export(context) if row["status"] == "accepted"
    ]
    accepted.sort(key=lambda row: (row["fetched_at"], row["line_id"]))
    incoming = {
        message_key(row): select_fields(row, *rules.MESSAGE_FIELDS) for row in accepted
    }
    for key, row in incoming.items():
        if key not in archive:
            archive[key] = row | {"outcome": "inserted"}
        elif row["fetched_at"] > archive[key]["fetched_at"]:
            archive[key] = row | {"outcome": "updated"}
    return archive.values()


def read_batch_files(context):
    return context.batch_records


def batch_file_audit(context):
    required_columns = (
        "Message",
        "Channel Name",
        "Affiliated Channel",
        "Date",
        "Sender ID",
    )
    for file in context.table("batch_files"):
        status, header, records = rules.parse_csv(file["content"])
        metrics = dict(
            records=len(records),
            short_records=sum(len(record) < len(header) for record in records),
            bad_dates=len(records)
            - len(context.with_dates(rules.parse_csv_records(file["content"]))),
            missing_columns=",".join(
                name for name in required_columns if name not in header
            ),
        )
        if status != "ok":
            metrics = dict.fromkeys(metrics)
        yield select_fields(file, "file_id", "file_name") | {"status": status} | metrics


def compact_batch_files(context):
    occurrence_counts = Counter()
    for record in context.batch_records:
        fields = select_fields(record, *rules.CSV_COLUMNS.values())
        occurrence_counts[tuple(fields.values())] += 1
        yield fields | {"occurrence": occurrence_counts[tuple(fields.values())]}


def union_batches(context):
    """Union stored and batch records, omitting ``compound`` because NaN never compares equal."""
    for row in context.stored + context.batch_records:
        yield dict(row_id=None, file_id=None) | select_fields(
            row, *row.keys() - {"compound"}
        )


def load_stored_dataset(context):
    for row in context.stored:
        try:
            sentiment = select_fields(
                ast.literal_eval(row["sentiment"] or ""), "neg", "neu", "pos"
            )
        except (SyntaxError, ValueError, KeyError):
            sentiment = dict(neg=None, neu=None, pos=None)
        counts = dict(
            zip(
                ("url_count", "ip_count", "hash_count"),
                map(len, rules.unpacked(row).values()),
            )
        )
        yield select_fields(
            row, "row_id", "sender_id", "channel_name", "message"
        ) | sentiment | counts | dict(
            ts=rules.parse_stored_timestamp(row["date_text"]),
            compound=row["compound"] if rules.has_score(row["compound"]) else None,
        )


def validate_stored_dataset(context):
    for row in context.stored:
        iocs = rules.unpacked(row)
        violations = dict(
            bad_date=rules.parse_stored_timestamp(row["date_text"]) is None,
            no_channel=not row["channel_name"],
            bad_score=row["compound"] is None or not -1 <= row["compound"] <= 1,
            bad_url=sum(
                not url.startswith(("http://", "https://")) for url in iocs["urls"]
            ),
            bad_ip=sum(not rules.is_ip(entry) for entry in iocs["ip_addresses"]),
            bad_hash=sum(not rules.is_hash(entry) for entry in iocs["hashes"]),
        )
        yield from (
            dict(row_id=row["row_id"], problem=name, entries=int(n))
            for name, n in violations.items()
            if n
        )


def get_nested_value(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def listed(value, key):
    return (
        get_nested_value(value, key)
        if isinstance(get_nested_value(value, key), list)
        else None
    )


def load_analysis_reports(context):
    """Return a (file, parsed report) pair for each analysis report, oldest first."""
    files = sorted(
        context.table("report_files"),
        key=lambda file: (file["saved_at"], file["report_id"]),
    )
    parsed = ((file, rules.parse_json_object(file["content"])) for file in files)
    return [
        (file, report)
        for file, report in parsed
        if isinstance(get_nested_value(report, "summary"), dict)
    ]


def read_threat_reports(context):
    def parse_count(*path):
        value = get_nested_value(*path)
        is_digits = isinstance(value, str) and value.isascii() and value.isdigit()
        return int(value) if is_digits or type(value) is int else None

    for file in context.table("report_files"):
        report = rules.parse_json_object(file["content"])
        if isinstance(get_nested_value(report, "summary"), dict):
            report_type, summary = "analysis", report["summary"]
        elif get_nested_value(report, "total_messages") is not None:
            report_type, summary = "collection", report
        else:
            report_type, summary, report = "broken", None, None
        threats = listed(report, "top_threats")
        yield dict(
            report_id=file["report_id"],
            shape=report_type,
            **{
                name: parse_count(summary, name)
                for name in ("total_messages", "unique_channels")
            },
            **{
                f"date_{bound}": get_nested_value(summary, "date_range", bound)
                for bound in ("start", "end")
            },
            **{
                name: parse_count(summary, "threat_levels", name)
                for name in ("high", "medium", "low")
            },
            **{
                name: parse_count(report, "ioc_summary", name)
                for name in ("total_urls", "total_ips", "total_hashes")
            },
            top_threats=None if threats is None else len(threats),
        )


def report_channel_history(context):
    previous_entries = {}
    for file, report in load_analysis_reports(context):
        for position, entry in enumerate(listed(report, "channel_statistics") or [], 1):
            name = get_nested_value(entry, "Channel Name")
            yield select_fields(file, "report_id", "saved_at") | dict(
                position=position,
                channel_name=name,
                messages=get_nested_value(entry, "Message"),
                mean_compound=get_nested_value(entry, "Compound_Sentiment"),
                url_count=get_nested_value(entry, "URLs"),
                ip_count=get_nested_value(entry, "IP_Addresses"),
                hash_count=get_nested_value(entry, "Hashes"),
                previous_messages=get_nested_value(previous_entries, name, "Message"),
                previous_mean=get_nested_value(
                    previous_entries, name, "Compound_Sentiment"
                ),
            )
            if name is not None:
                previous_entries[name] = entry


def _get_date_candidates(text):
    """Return the detected date format and candidate ISO 8601 strings, in order of preference."""
    if match := re.fullmatch(
        r"(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d(?::\d\d)?)?", text, re.ASCII
    ):
        return "slashes", [match.expand(r"\3-\1-\2\4"), match.expand(r"\3-\2-\1\4")]
    time_patterns = {
        "standard": r" \d\d:\d\d:\d\d",
        "day": "",
        "iso": r"[T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:[0-5]\d)?",
    }
    for date_format, time_pattern in time_patterns.items():
        if re.fullmatch(r"\d{4}-\d\d-\d\d" + time_pattern, text, re.ASCII):
            return date_format, [text]
    return None, []


def repair_stored_dates(context):
    for row in context.stored:
        date_format, candidates = _get_date_candidates((row["date_text"] or "").strip())
        valid_timestamps = []
        for candidate in candidates:
            with suppress(ValueError, OverflowError):
                timestamp = datetime.fromisoformat(candidate).replace(microsecond=0)
                timestamp = timestamp.replace(tzinfo=timestamp.tzinfo or UTC)
                if abs(timestamp.utcoffset()) <= timedelta(hours=18):
                    valid_timestamps.append(timestamp.astimezone(UTC))
        yield dict(
            row_id=row["row_id"],
            date_form=date_format if valid_timestamps else "unreadable",
            is_ambiguous=len(set(valid_timestamps)) > 1,
            ts=valid_timestamps[0] if valid_timestamps else None,
            repaired_text=str(valid_timestamps[0])[:19] if valid_timestamps else None,
        )
