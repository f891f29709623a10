"""Expected output of each streaming query after all input has been processed."""

from datetime import timedelta
from math import floor

from tests.brute_force import analysis, channels, collection, hunting, rules, sharing
from tests.brute_force.rules import group, select_fields
from tests.brute_force.world import channel_name, message_key, span


def stream_enrich_batches(world):
    return collection.saved_records(world)


def stream_connector_outbox(world):
    return {
        tuple(row.values()): row for row in sharing.iter_deliveries(world, world.raw)
    }.values()


def stream_batch_folder_timeline(world):
    for day, rows in analysis.group_by_day(world.clean(world.batch_records)).items():
        yield {"day": day} | analysis.summarize_sentiment(
            rows
        ) | analysis.count_threat_levels(rows)


def stream_hourly_threat_levels(world):
    rows_by_hour = group(
        world.matches(world.latest),
        lambda row: row["ts"].replace(minute=0, second=0, microsecond=0),
    )
    for hour, rows in rows_by_hour.items():
        levels = (
            rules.classify_collection_level(world.security.compound(row["text"]))
            for row in rows
        )
        yield dict(hour_start=hour, messages=len(rows), **rules.count_levels(levels))


def stream_new_indicators(world):
    known_patterns = {row["pattern"].lower() for row in world.table("known_indicators")}
    for (kind, value), rows in hunting.group_by_indicator(world.raw).items():
        if rules.pattern(kind, value).lower() not in known_patterns:
            earliest_row = min(rows, key=hunting.posting_order)
            first_sighting = select_fields(earliest_row, "channel_id", "message_id")
            yield dict(kind=kind, value=value) | first_sighting | span(rows)


def stream_channel_discovery(world):
    known_handles = {row["handle"] for row in channels.channel_registry(world)}
    rows_by_mention = hunting.build_inverted_index(
        world.matches(world.raw), lambda row: rules.mentions(row["text"])
    )
    for handle, rows in rows_by_mention.items():
        if handle not in known_handles:
            latest_row = max(
                rows, key=lambda row: (row["fetched_at"], *message_key(row))
            )
            yield dict(handle=handle, source_title=channel_name(latest_row)) | span(
                rows
            )


def stream_posting_bursts(world):
    posts = {
        (row["channel_id"], row["ts"], row["message_id"])
        for row in world.matches(world.raw)
    }
    bursts, session_gap = [], timedelta(minutes=30)
    for channel_id, ts, _ in sorted(posts):
        current = bursts[-1] if bursts else None
        if (
            current
            and current["channel_id"] == channel_id
            and ts - current["burst_end"] <= session_gap
        ):
            current.update(burst_end=ts, posts=current["posts"] + 1)
        else:
            bursts.append(
                dict(channel_id=channel_id, burst_start=ts, burst_end=ts, posts=1)
            )
    return [burst for burst in bursts if burst["posts"] >= 3]


def stream_channel_progress(world):
    for channel_id, rows in group(world.raw, lambda row: row["channel_id"]).items():
        delays = [
            floor(row["fetched_at"].timestamp()) - floor(row["ts"].timestamp())
            for row in rows
        ]
        yield dict(
            channel_id=channel_id,
            fetches=len(rows),
            newest_ts=max(row["ts"] for row in rows),
            highest_message_id=max(row["message_id"] for row in rows),
            last_fetched=max(row["fetched_at"] for row in rows),
            late_fetches=sum(delay > 86_400 for delay in delays),
            max_delay_seconds=max(delays),
        )
