"""Reference implementations for message cleaning and reports on cleaned records."""

from collections import Counter
from fnmatch import fnmatchcase
from statistics import fmean

from tests.brute_force import collection, rules, sharing
from tests.brute_force.rules import group, select_fields
from tests.brute_force.world import VectorSpace, span

IOC_TOTAL_COLUMNS = ("total_urls", "total_ips", "total_hashes")


def count_threat_levels(rows):
    return rules.count_levels(row["threat_level"] for row in rows)


def summarize_sentiment(rows):
    return dict(
        messages=len(rows), mean_compound=fmean(row["compound"] for row in rows)
    )


def group_by_day(rows):
    return group(rows, lambda row: row["ts"].date())


def _count_ioc_occurrences(rows):
    return [
        sum(len(row["lists"][name]) for row in rows)
        for name in ("urls", "ips", "hashes")
    ]


def _compute_summary_stats(rows):
    return dict(
        total_messages=len(rows),
        unique_channels=len({row["channel_name"] for row in rows} - {None}),
        date_start=min(group_by_day(rows), default=None),
        date_end=max(group_by_day(rows), default=None),
        **count_threat_levels(rows),
        **dict(zip(IOC_TOTAL_COLUMNS, _count_ioc_occurrences(rows))),
    )


def processor_iocs(context):
    return [
        select_fields(row, "row_id")
        | rules.serialize_lists(rules.extract_analysis_iocs(row["message"]), " ")
        for row in context.stored
    ]


def clean_message_text(context):
    return [
        dict(row_id=row["row_id"], clean_text=rules.clean_text(row["message"]))
        for row in context.stored
    ]


def clean_messages(context):
    for row in context.cleaned:
        fields = select_fields(
            row, "row_id", "ts", "sender_id", "channel_name", "compound", "threat_level"
        )
        yield fields | rules.serialize_lists(row["lists"], " ") | {
            "clean_text": rules.clean_text(row["message"])
        }


def channel_statistics(context):
    channels = group(context.cleaned, lambda row: row["channel_name"])
    channels.pop(None, None)
    for rank, name in enumerate(
        sorted(channels, key=lambda name: (-len(channels[name]), name)), 1
    ):
        counts = dict(
            zip(
                ("url_count", "ip_count", "hash_count"),
                _count_ioc_occurrences(channels[name]),
            )
        )
        yield dict(
            rank=rank,
            channel_name=name,
            **summarize_sentiment(channels[name]),
            **counts,
        )


def top_channel_stats(context):
    for stats in list(channel_statistics(context))[:10]:
        rows = [
            row
            for row in context.cleaned
            if row["channel_name"] == stats["channel_name"]
        ]
        yield select_fields(stats, *stats.keys() - {"rank"}) | count_threat_levels(
            rows
        ) | span(rows)


def threat_distribution(context):
    return [
        dict(threat_level=level.title(), messages=count)
        for level, count in count_threat_levels(context.cleaned).items()
    ]


def threat_overview(context):
    stats = _compute_summary_stats(context.cleaned)
    dates = {name: str(stats[name] or "Unknown") for name in ("date_start", "date_end")}
    lines = [
        f"{row['channel_name']}: {row['messages']}"
        for row in channel_statistics(context)
    ]
    return [stats | dates | {"top_channels": "\n".join(lines[:10])}]


def _get_top_threats(context):
    high_threats = [row for row in context.cleaned if row["threat_level"] == "High"]
    return sorted(high_threats, key=lambda row: (row["compound"], row["row_id"]))[:5]


def _format_threat(row):
    return dict(
        message=row["message"][:500],
        channel=row["channel_name"],
        sentiment_score=row["compound"],
    )


def top_threats(context):
    for rank, row in enumerate(_get_top_threats(context), 1):
        yield {"rank": rank} | select_fields(
            row, "row_id", "date_text"
        ) | _format_threat(row) | rules.serialize_lists(row["lists"], " ")


def threat_report(context):
    def flatten(value, *path):
        if isinstance(value, (dict, list)):
            for key, child in (
                value.items() if isinstance(value, dict) else enumerate(value)
            ):
                yield from flatten(child, *path, str(key))
        else:
            text, number = (
                (value, None)
                if value is None or isinstance(value, str)
                else (None, float(value))
            )
            yield dict(path=".".join(path), text_value=text, number_value=number)

    [stats] = threat_overview(context)
    keys = (
        "Channel Name",
        "Message",
        "Compound_Sentiment",
        "URLs",
        "IP_Addresses",
        "Hashes",
    )
    report = dict(
        summary=select_fields(stats, "total_messages", "unique_channels")
        | dict(
            date_range=dict(start=stats["date_start"], end=stats["date_end"]),
            threat_levels=select_fields(stats, "high", "medium", "low"),
        ),
        top_threats=[
            _format_threat(row) | row["lists"] | {"date": row["date_text"]}
            for row in _get_top_threats(context)
        ],
        channel_statistics=[
            dict(zip(keys, list(row.values())[1:]))
            for row in channel_statistics(context)
        ][:10],
        ioc_summary=select_fields(stats, *IOC_TOTAL_COLUMNS),
        generated_at="2025-01-02 00:00:00",
    )
    return flatten(report) if context.cleaned else []


def daily_sentiment_timeline(context):
    return [
        dict(day=day, **summarize_sentiment(rows))
        for day, rows in group_by_day(context.cleaned).items()
    ]


def monthly_threat_rollup(context):
    for grain in ("channel_month", "channel", "month", "all"):

        def grouping_key(row):
            month = row["ts"].date().replace(day=1)
            name = row["channel_name"] if "channel" in grain else None
            return name, month if "month" in grain else None

        for (name, month), rows in group(context.cleaned, grouping_key).items():
            counts = dict(
                messages=len(rows),
                indicators=sum(_count_ioc_occurrences(rows)),
                **count_threat_levels(rows),
            )
            yield dict(grain=grain, channel_name=name, month=month, **counts)


def get_stored_scores_by_channel(context):
    """Return the stored scores in ascending order, keyed by lowercased channel name."""
    rows = [
        row
        for row in context.stored
        if row["channel_name"] is not None and rules.has_score(row["compound"])
    ]
    channels = group(rows, lambda row: row["channel_name"].lower())
    return {
        name: sorted(row["compound"] for row in channel_rows)
        for name, channel_rows in channels.items()
    }


def score_quantiles_approx(context):
    return [
        dict(channel_name=name, messages=len(scores))
        for name, scores in get_stored_scores_by_channel(context).items()
    ]


def process_batches_to_report(context):
    statuses = [
        rules.parse_csv(file["content"])[0] for file in context.table("batch_files")
    ]
    rows = list(context.clean(context.batch_records))
    if rows:
        space = VectorSpace(
            dict(enumerate(row["message"] for row in rows)), context.stop_words
        )
        sizes = Counter(
            cluster for cluster in space.clusters(2).values() if cluster >= 0
        )
        yield _compute_summary_stats(rows) | dict(
            files_read=statuses.count("ok"),
            files_skipped=len(statuses) - statuses.count("ok"),
            rows_loaded=len(context.batch_records),
            rows_dropped=len(context.batch_records) - len(rows),
            worst_compound=min(row["compound"] for row in rows),
            timeline_days=len(group_by_day(rows)),
            clusters=len(sizes),
            largest_cluster=max(sizes.values(), default=0),
        )


def collect_analyse_export(context):
    collected = collection.collect_channel_messages(context)
    for name, records in group(
        collected, lambda record: record["channel_name"].lower()
    ).items():
        rows = list(context.clean(records))
        confidences = [
            sharing.confidence(record)
            for record in records
            for _ in rules.typed(rules.unpacked(record))
        ]
        yield summarize_sentiment(rows) | span(rows) | dict(
            channel_name=name,
            high=count_threat_levels(rows)["high"],
            url_count=_count_ioc_occurrences(rows)[0],
            indicators=len(confidences),
            confident_indicators=confidences.count(85),
            actors=len({record["channel_name"] for record in records}),
        )


def publish_analysed_messages(context):
    matching_files = [
        file
        for file in context.table("batch_files")
        if fnmatchcase(file["file_name"].rpartition("/")[2], "*_batch_*.csv")
    ]
    records = [
        record
        for file in matching_files
        for record in rules.parse_csv_records(file["content"])
    ]
    rows = list(context.clean(records if matching_files else context.stored))
    space = VectorSpace(
        dict(enumerate(row["message"] for row in rows)), context.stop_words
    )
    clusters = space.clusters(2)
    sizes = Counter(cluster for cluster in clusters.values() if cluster >= 0)
    for index, row in enumerate(rows):
        fields = select_fields(
            row,
            "ts",
            "sender_id",
            "channel_name",
            "message",
            "compound",
            "threat_level",
        )
        yield fields | rules.serialize_lists(row["lists"], " ") | {
            "cluster_size": sizes.get(clusters[index])
        }
