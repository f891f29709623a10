"""Reference implementations for filtering, enriching and saving fetched messages."""

from tests.brute_force import channels, rules
from tests.brute_force.rules import select_fields
from tests.brute_force.world import channel_name, message_key

MESSAGE_KEY = ("channel_id", "message_id")
FETCH_KEY = (*MESSAGE_KEY, "fetched_at")


def build_base_columns(row):
    return dict(
        sender_id=str(row["sender_id"] or "Unknown"),
        date_text=row["ts"].strftime("%Y-%m-%d %H:%M:%S"),
        message=row["text"],
        channel_name=channel_name(row),
    )


def serialize_ioc_lists(row):
    return rules.serialize_lists(rules.extract_collection_iocs(row["text"]), ",")


def scan_messages(world):
    return [row for row in world.raw if row["channel"].lower() in world.seeds]


def latest_per_channel(world):
    return [
        select_fields(row, *MESSAGE_KEY, "recency", "channel", "ts", "text")
        for row in world.newest(10)
    ]


def keyword_messages(world):
    return [
        select_fields(row, *FETCH_KEY) | build_base_columns(row)
        for row in world.matches(world.raw)
    ]


def collector_iocs(world):
    return [
        select_fields(row, *FETCH_KEY) | serialize_ioc_lists(row) for row in world.raw
    ]


def enrich_messages(world):
    for row in world.matches(world.raw):
        scores = world.security.scores(row["text"])
        yield select_fields(row, *FETCH_KEY) | build_base_columns(
            row
        ) | scores | serialize_ioc_lists(row)


def saved_records(world):
    for row in world.matches(world.raw):
        ioc_fields = {
            name: value or None for name, value in serialize_ioc_lists(row).items()
        }
        yield build_base_columns(row) | ioc_fields | {
            "compound": world.security.compound(row["text"])
        }


def write_message_batches(world):
    return [record | {"affiliated_channel": None} for record in saved_records(world)]


def _iter_collected_messages(world):
    for handle, (depth, title) in world.discovered.items():
        if depth < 2:
            yield from ((row, depth, title) for row in world.kept[handle])


def affiliated_messages(world):
    for row, depth, title in _iter_collected_messages(world):
        yield select_fields(row, *MESSAGE_KEY) | dict(
            channel=row["channel"].lower(),
            depth=depth,
            channel_name=channel_name(row),
            affiliated_channel=title,
        )


def collect_channel_messages(world):
    for row, depth, _ in _iter_collected_messages(world):
        extra_fields = dict(depth=depth, compound=world.security.compound(row["text"]))
        yield select_fields(row, *MESSAGE_KEY) | build_base_columns(
            row
        ) | serialize_ioc_lists(row) | extra_fields


def audit_collection_coverage(world):
    recent_keys = {message_key(row) for row in world.newest(1000)}
    collected_iocs = {
        ioc
        for row, _, _ in _iter_collected_messages(world)
        for ioc in rules.indicators(row["text"])
    }

    def classify_outcome(row):
        checks = dict(
            not_reached=world.discovered.get(row["channel"].lower(), [2])[0] < 2,
            too_old=message_key(row) in recent_keys,
            no_text=row["text"],
            no_keyword=world.keywords_in(row),
        )
        return next(
            (reason for reason, passed in checks.items() if not passed), "collected"
        )

    groups = rules.group(
        world.latest, lambda row: (row["channel_id"], classify_outcome(row))
    )
    for (channel, outcome), rows in groups.items():
        iocs = {ioc for row in rows for ioc in rules.indicators(row["text"])}
        yield dict(
            channel_id=channel,
            outcome=outcome,
            messages=len(rows),
            matches=len(world.matches(rows)),
            high=sum(world.security.compound(row["text"]) <= -0.5 for row in rows),
            indicators=len(iocs),
            missed_indicators=len(iocs - collected_iocs),
        )


def resume_collection(world):
    registry = {
        row["handle"]: row["processed"] for row in channels.channel_registry(world)
    }
    mentioned = set()
    for handle, processed in registry.items():
        rows = [] if processed else world.kept[handle]
        mentioned.update(*(rules.mentions(row["text"]) for row in rows))
        status = (
            "done_before"
            if processed
            else "read" if handle in world.by_handle else "unknown"
        )
        yield dict(handle=handle, status=status, messages=len(rows))
    yield from (
        dict(handle=handle, status="pending", messages=0)
        for handle in mentioned - set(registry)
    )


def collection_summary(world):
    def count_iocs(column):
        return sum(row[column].count(",") + 1 for row in world.stored if row[column])

    dates = [row["date_text"] for row in world.dated]
    if world.stored:
        yield dict(
            total_messages=len(world.stored),
            unique_channels=len({row["channel_name"] for row in world.stored} - {None}),
            date_start=min(dates, default=None),
            date_end=max(dates, default=None),
            **rules.count_levels(
                rules.classify_collection_level(row["compound"]) for row in world.stored
            ),
            total_urls=count_iocs("urls"),
            total_ips=count_iocs("ip_addresses"),
            total_hashes=count_iocs("hashes"),
        )


def resume_collection_twice(world):
    def build_entry(handle, status, run):
        discovery_fields = dict(handle=handle, status=status, found_run=run)
        return discovery_fields | dict(taken_run=None, messages=0, run_records=None)

    registry = {
        row["handle"]: build_entry(
            row["handle"], "done_before" if row["processed"] else "pending", 0
        )
        for row in channels.channel_registry(world)
    }
    for run in (1, 2):
        pending = [
            handle for handle, row in registry.items() if row["status"] == "pending"
        ]
        rows = [row for handle in pending for row in world.kept[handle]]
        for handle in pending:
            status = "read" if handle in world.by_handle else "unknown"
            registry[handle].update(
                status=status,
                taken_run=run,
                messages=len(world.kept[handle]),
                run_records=len(rows),
            )
        for handle in {
            handle for row in rows for handle in rules.mentions(row["text"])
        }:
            registry.setdefault(handle, build_entry(handle, "pending", run))
    return registry.values()
