"""Transform fetched rows into collection records.

A message is keyed by ``(channel_id, message_id)``. It may have been fetched many times, with edits.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName
from threatsift.functions.indicators import extract_collection_iocs
from threatsift.functions.packing import serialize_list
from threatsift.functions.times import stored_time_text
from threatsift.operators.keywords import Keywords, mask_irrelevant
from threatsift.operators.narrowing import KeySet
from threatsift.operators.ordering import top_per_group
from threatsift.operators.scoring import Scorer

MESSAGE_KEY = ("channel_id", "message_id")
FETCH_KEY = (*MESSAGE_KEY, "fetched_at")
BASE_COLUMNS = ("sender_id", "date_text", "message", "channel_name")
LIST_COLUMNS = ("urls", "ip_addresses", "hashes")

MAX_LONG_HISTORIES = 1_000_000

# The timestamp column that a cursor is compared with: post time or fetch time.
TimeColumn = Literal["ts", "fetched_at"]


def handle() -> Column:
    """Return the lowercased channel handle, the join key for links and mentions."""
    return F.lower("channel").alias("handle")


def channel_name() -> Column:
    """Return the channel's title, falling back to its id."""
    return F.expr(
        "coalesce(nullif(channel_title, ''), string(channel_id)) AS channel_name"
    )


def get_latest_fetches(fetches: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate messages, keeping the latest fetch of each.

    If ``columns`` are given, the result holds only these and the fetch key. They are computed
    before the shuffle, so a job that needs only derived values never shuffles the text. Spark also
    drops superseded rows before the shuffle, so a frequently fetched message causes no skew.
    """
    rows = fetches.select(*FETCH_KEY, *columns) if columns else fetches
    row_number = F.row_number().over(
        Window.partitionBy(*MESSAGE_KEY).orderBy(F.desc("fetched_at"))
    )
    return rows.withColumn("age", row_number).filter("age = 1").drop("age")


def get_latest_timestamps(fetches: DataFrame) -> DataFrame:
    """Return the fetch key and ``ts`` of each message's latest fetch.

    Unlike :func:`get_latest_fetches`, this needs no sort because the columns are fixed-width.
    """
    aggregates = F.max("fetched_at").alias("fetched_at"), F.max_by(
        "ts", "fetched_at"
    ).alias("ts")
    return fetches.groupBy(*MESSAGE_KEY).agg(*aggregates)


def get_latest_matches(
    fetches: DataFrame, keywords: Keywords, *columns: ColumnOrName
) -> DataFrame:
    """Return the given columns of the messages whose latest fetch contains a keyword."""
    latest = get_latest_fetches(
        mask_irrelevant(fetches, keywords), "is_match", *columns
    )
    return latest.filter("is_match").drop("is_match")


def score_latest_fetches(
    fetches: DataFrame, keywords: Keywords, scorer: Scorer, *columns: ColumnOrName
) -> DataFrame:
    """Return each message's latest fetch with ``is_match`` and a ``compound`` score for matches."""
    scored = scorer(
        mask_irrelevant(fetches, keywords).withColumnRenamed("text", "message")
    )
    return get_latest_fetches(scored, "is_match", "compound", *columns)


def get_newest_per_channel(messages: DataFrame, depth: int) -> DataFrame:
    """Return each channel's ``depth`` newest messages, with their 1-based rank as ``recency``."""
    newest_first = [F.desc("ts"), F.desc("message_id")]
    return top_per_group(
        messages, ["channel_id"], newest_first, depth, "recency", "message_id"
    )


class DepthLimit:
    """Select each channel's ``depth`` newest messages by key and timestamp, before reading text.

    ``latest`` holds the fetch key and ``ts`` of every message's latest fetch. If ``requested`` is
    given, only messages that join it on their common columns are selected, but all messages still
    count towards the limit.

    Text is never shuffled by channel. :meth:`candidates` drops nearly all unselected rows in the
    scan stage, and :meth:`apply` shuffles the rest once, by the fetch key.
    """

    def __init__(
        self, latest: DataFrame, depth: int, requested: DataFrame | None = None
    ) -> None:
        selected = get_newest_per_channel(latest, depth)
        if requested is not None:
            join_keys = [name for name in requested.columns if name in latest.columns]
            selected = selected.join(requested, join_keys)
        # Message ids are sequential, so the last selected id estimates how many messages are older.
        self._older = F.expr(
            f"IF(recency = {depth}, greatest(double(message_id), 1), 0)"
        )
        self._chosen = KeySet(selected, FETCH_KEY, older=F.sum(self._older))

    def candidates(self, fetches: DataFrame) -> DataFrame:
        """Prefilter to the selected fetches without a shuffle.

        Duplicates and a few false positives remain.
        """
        if not self._chosen.is_small:
            fetches = self._without_long_histories(fetches)
        return self._chosen.screen(fetches)

    def apply(self, candidates: DataFrame) -> DataFrame:
        """Return the selected fetches in ``candidates``, deduplicated and with their ``recency``.

        Any columns of ``latest`` and ``requested`` that they lack are also added.
        """
        selected = self._chosen.table
        extra_columns = [
            name for name in selected.columns if name not in candidates.columns
        ]
        row_number = F.row_number().over(
            Window.partitionBy(*FETCH_KEY).orderBy("fetched_at")
        )
        deduplicated = (
            candidates.withColumn("copy", row_number).filter("copy = 1").drop("copy")
        )
        return deduplicated.join(
            selected.select(*FETCH_KEY, *extra_columns), list(FETCH_KEY)
        )

    def _without_long_histories(self, fetches: DataFrame) -> DataFrame:
        """Drop fetches older than the cutoff for the channels with the longest histories.

        Unlike a Bloom filter, this never saturates. Each such channel holds more than a fixed
        share of all older messages, which bounds the number of cutoffs to broadcast.
        """
        has_long_history = (
            self._older > (self._chosen.facts["older"] or 0) / MAX_LONG_HISTORIES
        )
        cutoffs = self._chosen.table.filter(has_long_history).selectExpr(
            "channel_id", "ts AS oldest_ts"
        )
        with_cutoffs = fetches.join(F.broadcast(cutoffs), "channel_id", "left")
        return with_cutoffs.filter("(ts < oldest_ts) IS NOT TRUE").drop("oldest_ts")


def messages_since(
    messages: DataFrame, cursor: Column | int | None, clock: TimeColumn = "ts"
) -> DataFrame:
    """Return the messages strictly after ``cursor`` (epoch seconds), or all if it is null or 0."""
    seconds = F.nullif(F.lit(cursor).cast("long"), F.lit(0))
    return messages.filter(
        seconds.isNull() | (F.col(clock) > F.timestamp_seconds(seconds))
    )


def to_base_columns(fetches: DataFrame) -> DataFrame:
    """Add the four :data:`BASE_COLUMNS` as strings. A hidden sender becomes 'Unknown'."""
    return fetches.withColumns(
        {
            "sender_id": F.expr("coalesce(string(nullif(sender_id, 0)), 'Unknown')"),
            "date_text": stored_time_text("ts"),
            "message": F.col("text"),
            "channel_name": channel_name(),
        }
    )


def with_packed_indicators(rows: DataFrame, text: str) -> DataFrame:
    """Add the :data:`LIST_COLUMNS`: comma-separated IOCs extracted with the collection rules."""
    return rows.withColumns(
        {
            name: serialize_list(iocs)
            for name, iocs in extract_collection_iocs(text).items()
        }
    )


def enrich(fetches: DataFrame, scorer: Scorer) -> DataFrame:
    """Convert fetched rows to collection records with base columns, scores and indicator lists."""
    return with_packed_indicators(scorer(to_base_columns(fetches)), "message")
