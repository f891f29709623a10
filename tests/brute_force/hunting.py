"""Reference implementations for indicator, keyword, sender and title queries on the archive."""

import re
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise

from tests.brute_force import rules
from tests.brute_force.rules import group, select_fields
from tests.brute_force.world import channel_name, message_key, reach, span


def month(row):
    return row["ts"].date().replace(day=1)


def posting_order(row):
    return row["ts"], *message_key(row)


def build_inverted_index(rows, extract_values):
    """Map each extracted value to its rows, listing a row once per occurrence."""
    pairs = group(
        ((value, row) for row in rows for value in extract_values(row)),
        lambda pair: pair[0],
    )
    return {value: [row for _, row in members] for value, members in pairs.items()}


def group_by_indicator(rows):
    return build_inverted_index(rows, lambda row: rules.indicators(row["text"]))


def _deduplicate_messages(rows):
    return list({message_key(row): row for row in rows}.values())


def validate_ip_candidates(context):
    for family, pattern in (("ipv4", rules.IPV4_PATTERN), ("ipv6", rules.IPV6_PATTERN)):
        rows_by_candidate = build_inverted_index(
            context.latest, lambda row: re.findall(pattern, row["text"] or "")
        )
        for value, rows in rows_by_candidate.items():
            yield dict(
                candidate=value,
                family=family,
                is_valid=rules.is_ip(value),
                occurrences=len(rows),
                messages=len(_deduplicate_messages(rows)),
            )


def ioc_catalog(context):
    for (kind, value), rows in group_by_indicator(context.latest).items():
        first_channel_id = min(rows, key=posting_order)["channel_id"]
        entry = dict(
            kind=kind,
            value=value,
            occurrences=len(rows),
            first_channel_id=first_channel_id,
        )
        yield entry | reach(_deduplicate_messages(rows)) | span(rows)


def known_indicator_sightings(context):
    rows_by_pattern = {
        rules.pattern(*indicator).lower(): rows
        for indicator, rows in group_by_indicator(context.latest).items()
    }
    for known_ioc in context.table("known_indicators"):
        rows = _deduplicate_messages(
            rows_by_pattern.get(known_ioc["pattern"].lower(), [])
        )
        earlier_count = sum(row["ts"] < known_ioc["valid_from"] for row in rows)
        yield dict(
            pattern=known_ioc["pattern"], earlier_messages=earlier_count
        ) | reach(rows) | span(rows)


def _find_rare_indicators(context):
    channels_by_ioc = {
        key: {row["channel_id"] for row in rows}
        for key, rows in group_by_indicator(context.latest).items()
    }
    return {
        ":".join(key): channels
        for key, channels in channels_by_ioc.items()
        if len(channels) <= 20
    }


def channels_sharing_iocs(context):
    channel_sets = _find_rare_indicators(context).values()
    ioc_counts = Counter(channel for channels in channel_sets for channel in channels)
    pair_counts = Counter(
        pair for channels in channel_sets for pair in combinations(sorted(channels), 2)
    )
    for (a, b), shared in pair_counts.items():
        if shared >= 2:
            yield dict(
                channel_a=a,
                channel_b=b,
                shared=shared,
                jaccard=shared / (ioc_counts[a] + ioc_counts[b] - shared),
            )


def ioc_infrastructure_groups(context):
    rare_iocs = _find_rare_indicators(context)
    message_iocs = (
        [":".join(ioc) for ioc in rules.indicators(row["text"])]
        for row in context.latest
    )
    edges = [
        pair
        for iocs in message_iocs
        for pair in pairwise(ioc for ioc in iocs if ioc in rare_iocs)
    ]
    for members in {
        id(members): members for members in rules.components(rare_iocs, edges).values()
    }.values():
        group_id = min(members)
        yield from (
            dict(indicator=ioc, group_id=group_id, group_size=len(members))
            for ioc in members
        )


def top_url_hosts(context):
    def extract_hosts(row):
        return {
            url.split("://")[1].lower().rstrip(".")
            for url in rules.extract_collection_iocs(row["text"])["urls"]
        } - {""}

    for month_start, rows in group(context.latest, month).items():
        rows_by_host = build_inverted_index(rows, extract_hosts)
        ranking = sorted(
            rows_by_host, key=lambda host: (-len(rows_by_host[host]), host)
        )
        for rank, host in enumerate(ranking[:10], 1):
            yield dict(month=month_start, rank=rank, host=host) | reach(
                rows_by_host[host]
            )


def group_values_by_month_and_kind(context):
    """Group indicator values by month and kind, keeping duplicates."""
    occurrences = [
        (month(row), *indicator)
        for row in context.latest
        for indicator in rules.indicators(row["text"])
    ]
    return {
        key: [entry[2] for entry in entries]
        for key, entries in group(occurrences, lambda entry: entry[:2]).items()
    }


def distinct_iocs_approx(context):
    return [
        dict(month=month_start, kind=kind, occurrences=len(values))
        for (month_start, kind), values in group_values_by_month_and_kind(
            context
        ).items()
    ]


def threat_spike_days(context):
    threats = [
        row
        for row in context.matches(context.latest)
        if context.security.compound(row["text"]) <= -0.5
    ]
    daily_counts = Counter((row["channel_id"], row["ts"].date()) for row in threats)
    for (channel, day), high_count in daily_counts.items():
        previous_week_count = sum(
            daily_counts[channel, day - timedelta(lag)] for lag in range(1, 8)
        )
        if high_count >= 3 and 7 * high_count > 3 * previous_week_count:
            yield dict(
                channel_id=channel,
                day=day,
                high=high_count,
                previous_week=previous_week_count,
            )


def keyword_trends(context):
    def get_keyword_week_pairs(row):
        return [
            (keyword, row["ts"].date() - timedelta(row["ts"].weekday()))
            for keyword in context.keywords_in(row)
        ]

    rows_by_keyword_week = build_inverted_index(context.latest, get_keyword_week_pairs)
    for (keyword, week), rows in rows_by_keyword_week.items():
        yield reach(rows) | dict(
            keyword=keyword,
            week=week,
            sole_matches=sum(len(context.keywords_in(row)) == 1 for row in rows),
            previous_messages=len(
                rows_by_keyword_week.get((keyword, week - timedelta(7)), [])
            ),
        )


def suggest_keywords(context):
    matched, unmatched = Counter(), Counter()
    for row in context.latest:
        (matched if context.keywords_in(row) else unmatched).update(
            set(rules.terms(row["text"])) - context.stop_words
        )
    match_rates = {
        term: n / (n + unmatched[term])
        for term, n in matched.items()
        if n >= 5 and unmatched[term]
    }
    ranking = sorted(
        match_rates, key=lambda term: (-match_rates[term], -matched[term], term)
    )
    for rank, term in enumerate(ranking[:100], 1):
        yield dict(
            rank=rank,
            term=term,
            matched=matched[term],
            missed=unmatched[term],
            share=match_rates[term],
        )


def sender_activity(context):
    for sender, rows in group(
        context.matches(context.latest), lambda row: row["sender_id"]
    ).items():
        post_counts = Counter(row["channel_id"] for row in rows)
        if sender:
            yield reach(rows) | span(rows) | dict(
                sender_id=sender,
                high=sum(
                    context.security.compound(row["text"]) <= -0.5 for row in rows
                ),
                main_channel_id=min(
                    post_counts, key=lambda channel: (-post_counts[channel], channel)
                ),
            )


def repost_origins(context):
    posts = sorted(context.matches(context.latest), key=posting_order)
    for text, rows in group(posts, lambda row: rules.clean_text(row["text"])).items():
        cross_posts = [
            row for row in rows if row["channel_id"] != rows[0]["channel_id"]
        ]
        if text and cross_posts:
            delay = (cross_posts[0]["ts"] - rows[0]["ts"]) // timedelta(seconds=1)
            yield select_fields(rows[0], "channel_id", "message_id") | reach(
                rows
            ) | span(rows) | dict(clean_text=text, seconds_to_spread=delay)


def channel_title_history(context):
    for channel, rows in group(context.raw, lambda row: row["channel_id"]).items():
        rows.sort(key=lambda row: (row["fetched_at"], row["message_id"]))
        titles = {row["fetched_at"]: row["channel_title"] for row in rows}
        periods = [list(polls) for _, polls in groupby(titles, titles.get)]
        for version, (polls, next_polls) in enumerate(pairwise([*periods, [None]]), 1):
            yield dict(
                channel_id=channel,
                version=version,
                channel_title=titles[polls[0]],
                valid_from=polls[0],
                valid_to=next_polls[0],
                polls=len(polls),
            )


def attribute_stored_messages(context):
    periods = list(channel_title_history(context))
    current_names = {period["channel_id"]: channel_name(period) for period in periods}
    periods_by_title = group(periods, lambda period: channel_name(period).lower())
    for row in context.dated:
        matching_periods = periods_by_title[
            row["channel_name"] and row["channel_name"].lower()
        ]
        active_periods = [
            period
            for period in matching_periods
            if period["version"] == 1 or period["valid_from"] <= row["ts"]
            if period["valid_to"] is None or row["ts"] < period["valid_to"]
        ]
        candidates = {
            period["channel_id"] for period in active_periods or matching_periods
        }
        resolved_id = min(candidates) if len(candidates) == 1 else None
        statuses = "unknown", "at_time" if active_periods else "other_time", "ambiguous"
        yield dict(
            row_id=row["row_id"],
            status=statuses[min(len(candidates), 2)],
            candidates=len(candidates),
            channel_id=resolved_id,
            current_name=current_names.get(resolved_id),
        )
