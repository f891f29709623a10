"""Crawl the archive by following mentions between channels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.links import LINK_HOSTS, link_handle, mentioned_handles
from threatsift.operators import messages
from threatsift.operators.dataset import union_by_name
from threatsift.operators.directory import ChannelDirectory
from threatsift.operators.keywords import Keywords, keyword_matches
from threatsift.operators.narrowing import KeySet
from threatsift.sources.scratch import materialize


@dataclass(frozen=True)
class CrawlSettings:
    """Keyword filter, depth limits and link hosts for a crawl.

    ``message_depth`` is the number of newest messages read per channel, before keyword filtering.
    ``channel_depth`` is the number of levels read: 1 reads only the seed channels.
    """

    keywords: Keywords
    message_depth: int = 1_000
    channel_depth: int = 2
    hosts: Sequence[str] = LINK_HOSTS

    def __post_init__(self) -> None:
        if self.message_depth < 1 or self.channel_depth < 1:
            raise ValueError(
                "The message depth and the channel depth must be at least 1"
            )


def extract_valid_handles(
    links: DataFrame, hosts: Sequence[str] = LINK_HOSTS
) -> DataFrame:
    """Return the distinct handles parsed from the ``link`` column, skipping invalid links."""
    return links.select(link_handle("link", hosts).alias("handle")).dropna().distinct()


def get_channel_history(fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """Return all fetches for the given handles, ignoring the case of archived handles."""
    handle_keys = KeySet(channels.select("handle"), ["handle"])
    return handle_keys.matching(fetches.select("*", messages.handle())).drop("handle")


def read_channels(
    fetches: DataFrame, channels: KeySet, settings: CrawlSettings, *columns: str
) -> DataFrame:
    """Return the keyword matches among the newest messages of the located channels.

    Only these channels' message keys are ranked, and only texts within the depth limit are
    searched. Each row has ``ts``, ``channel_name``, ``mentions``, the requested fetch ``columns``
    and all columns of its channel.
    """
    channel_fetches = channels.screen(fetches)
    latest = messages.get_latest_fetches(channel_fetches, "ts", messages.handle())
    depth_limit = messages.DepthLimit(latest, settings.message_depth, channels.table)
    matches = keyword_matches(
        depth_limit.candidates(channel_fetches), settings.keywords
    ).select(
        *messages.FETCH_KEY,
        messages.channel_name(),
        mentioned_handles("text", settings.hosts).alias("mentions"),
        *columns,
    )
    return depth_limit.apply(matches).drop("recency")


class Crawl:
    """A breadth-first crawl from seed links that visits each handle once.

    After one scan of the archive's ids and handles, the cost scales with the channels reached.
    """

    def __init__(
        self,
        fetches: DataFrame,
        links: DataFrame,
        settings: CrawlSettings,
        *columns: str,
    ) -> None:
        self.directory = ChannelDirectory(fetches)
        self._read = lambda level: read_channels(fetches, level, settings, *columns)
        seeds = extract_valid_handles(links, settings.hosts)
        seed_level = seeds.selectExpr(
            "handle", "0 AS depth", "string(NULL) AS source_title"
        )
        self._levels = [self.directory.locate(seed_level)]
        self._finished = []
        for depth in range(1, settings.channel_depth):
            self._finished.append(materialize(self._read(self._levels[-1])))
            new_handles = _find_new_mentions(self._finished[-1], self._located())
            level = self.directory.locate(new_handles.withColumn("depth", F.lit(depth)))
            if not level.size:
                break
            self._levels.append(level)

    def channels(self) -> DataFrame:
        """Return the ``handle``, ``depth`` and ``source_title`` of every attempted channel."""
        return self._located().drop("channel_id").distinct()

    def kept(self) -> DataFrame:
        """Return the :func:`read_channels` output for every channel in :meth:`channels`."""
        pending_levels = self._levels[len(self._finished) :]
        return union_by_name(*self._finished, *map(self._read, pending_levels))

    def _located(self) -> DataFrame:
        return union_by_name(*(level.table for level in self._levels))


def collect(
    fetches: DataFrame, links: DataFrame, settings: CrawlSettings, *columns: str
) -> DataFrame:
    """Crawl from ``links`` and return the matching messages.

    Each row has its channel's ``depth`` and the referring channel as ``affiliated_channel``.
    """
    matches = Crawl(fetches, links, settings, *columns).kept()
    return matches.withColumnRenamed("source_title", "affiliated_channel")


def discover(
    fetches: DataFrame, links: DataFrame, settings: CrawlSettings
) -> DataFrame:
    """Return every handle discovered from ``links``, with ``resolved`` and ``was_read`` flags.

    ``source_title`` is the channel at the previous ``depth`` that last mentioned the handle.
    """
    crawl = Crawl(fetches, links, settings)
    max_depth = settings.channel_depth
    visited = crawl.channels()
    frontier = _find_new_mentions(
        crawl.kept().filter(f"depth = {max_depth - 1}"), visited
    )
    discovered = visited.unionByName(frontier.withColumn("depth", F.lit(max_depth)))
    return crawl.directory.confirm(discovered).selectExpr(
        "handle",
        "depth",
        "resolved",
        f"resolved AND depth < {max_depth} AS was_read",
        "source_title",
    )


def registry(crawl_log: DataFrame, hosts: Sequence[str] = LINK_HOSTS) -> DataFrame:
    """Aggregate a crawl log into one state row per normalized handle."""
    entries = crawl_log.filter("entry_kind IN ('discovered', 'processed')").withColumn(
        "handle", link_handle("link", hosts)
    )
    title_sort_key = "IF(entry_kind = 'discovered' AND source_title != '', struct(logged_at, entry_id), NULL)"
    states = entries.groupBy("handle").agg(
        F.expr("count_if(entry_kind = 'discovered') AS discoveries"),
        F.expr("bool_or(entry_kind = 'processed') AS processed"),
        F.expr("min(logged_at) AS first_logged"),
        F.expr(f"max_by(source_title, {title_sort_key}) AS source_title"),
    )
    return states.filter("handle IS NOT NULL")


def get_frontier(channels: DataFrame, fetches: DataFrame) -> DataFrame:
    """Resolve a registry's unprocessed channels and flag the smallest handle as ``is_next``."""
    pending = materialize(channels.filter("NOT processed").select("handle"))
    next_handle = pending.agg(F.min("handle")).scalar()
    resolved = ChannelDirectory(fetches).resolve(pending)
    return resolved.withColumn("is_next", F.col("handle") == next_handle)


def build_initial_state(channels: DataFrame) -> DataFrame:
    """Convert a :func:`registry` to the state table that :func:`advance_registry` updates."""
    return channels.selectExpr(
        "handle",
        "IF(processed, 'done_before', 'pending') AS status",
        "0L AS messages",
        "processed",
        "source_title",
        "0 AS found_run",
        "int(NULL) AS taken_run",
    )


def advance_registry(
    state: DataFrame, directory: ChannelDirectory, collected: DataFrame, run: int
) -> DataFrame:
    """Mark pending channels as processed in ``run`` and enqueue new mentions from ``collected``."""
    pending = state.filter("NOT processed").select(
        "handle", "source_title", "found_run"
    )
    counts = collected.groupBy("handle").agg(F.expr("count(*) AS collected"))
    updated = (
        directory.resolve(pending)
        .join(counts, "handle", "left")
        .selectExpr(
            *pending.columns,
            "IF(resolved, 'read', 'unknown') AS status",
            "nvl(collected, 0) AS messages",
            "true AS processed",
            f"{run} AS taken_run",
        )
    )
    discovered = build_initial_state(
        _find_new_mentions(collected, state).withColumn("processed", F.lit(False))
    )
    return union_by_name(
        state.filter("processed"),
        updated,
        discovered.withColumn("found_run", F.lit(run)),
    )


def _find_new_mentions(kept: DataFrame, known_handles: DataFrame) -> DataFrame:
    """Return newly mentioned handles, each with the ``source_title`` of its latest mention."""
    title_expr = (
        "max_by(channel_name, struct(ts, channel_id, message_id)) AS source_title"
    )
    mentions = kept.withColumn("handle", F.explode("mentions"))
    return (
        mentions.groupBy("handle")
        .agg(F.expr(title_expr))
        .join(known_handles, "handle", "left_anti")
    )
