"""Build and analyse the channel mention graph for the whole archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.links import LINK_HOSTS, mentioned_handles
from threatsift.operators import graph, messages
from threatsift.operators.communities import find_communities
from threatsift.operators.groups import HotKeys, with_group_size
from threatsift.operators.keywords import Keywords, mask_irrelevant
from threatsift.sources.scratch import materialize_with_count


def message_mentions(
    fetches: DataFrame, hosts: Sequence[str] = LINK_HOSTS
) -> DataFrame:
    """Return one row per message and ``handle`` that it mentions or links to."""
    latest = messages.get_latest_fetches(
        fetches, mentioned_handles("text", hosts).alias("handles")
    )
    return latest.selectExpr(*messages.MESSAGE_KEY, "explode(handles) AS handle")


class MentionGraph:
    """Mentions in keyword matches, counted per pair of handles in one pass over the archive."""

    def __init__(
        self, fetches: DataFrame, keywords: Keywords, hosts: Sequence[str] = LINK_HOSTS
    ) -> None:
        latest = messages.get_latest_fetches(
            mask_irrelevant(fetches, keywords),
            "ts",
            messages.handle(),
            mentioned_handles("text", hosts).alias("mentions"),
        )
        # Append a null target to every message so that each channel gets one null-target row.
        target_expr = "explode(array_append(mentions, string(NULL))) AS target"
        self._pairs, self._pair_count = materialize_with_count(
            latest.selectExpr("handle AS source", target_expr, "ts")
            .groupBy("source", "target")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("min(ts) AS first_seen"),
                F.expr("max(ts) AS last_seen"),
            )
        )

    def channels(self) -> DataFrame:
        """Return the ``handle`` of every channel in the archive."""
        return self._pairs.filter("target IS NULL").selectExpr("source AS handle")

    def edges(self) -> DataFrame:
        """Return one row per ``source`` and ``target``, ``resolved`` if the target is archived."""
        known_targets = self.channels().selectExpr(
            "handle AS target", "true AS resolved"
        )
        mentions = self._pairs.filter("target IS NOT NULL")
        hot_keys = HotKeys.of(mentions, self._pair_count, "target")
        joined = hot_keys.join(mentions, known_targets, ["target"], "left")
        return joined.selectExpr(
            *self._pairs.columns, "resolved IS NOT NULL AS resolved"
        )

    def reachable_from(self, seeds: DataFrame) -> DataFrame:
        """Return every handle reachable from ``seeds``, with its ``hops`` and ``origin``."""
        paths = graph.shortest_paths(
            self._pairs.filter("target IS NOT NULL"), seeds.toDF("node")
        )
        return paths.withColumnRenamed("node", "handle")

    def influence(self, damping: float = 0.85, iterations: int = 20) -> DataFrame:
        """Return each channel's PageRank ``score`` and its in-degree as ``mentioned_by``."""
        links = self._links()
        scores = graph.page_rank(
            self.channels().toDF("node"), links, damping, iterations
        )
        in_degrees = links.groupBy(F.col("target").alias("node")).count()
        return scores.join(in_degrees, "node", "left").selectExpr(
            "node AS handle", "score", "nvl(count, 0) AS mentioned_by"
        )

    def networks(self) -> DataFrame:
        """Return each channel's weakly connected component as ``network``."""
        edges = self._links().selectExpr("source AS a", "target AS b")
        components = graph.connected_components(
            edges.union(self.channels().select("handle", "handle"))
        )
        return with_group_size(
            components.toDF("handle", "network"), "network", "channels"
        )

    def communities(self) -> DataFrame:
        """Return each channel's ``community``, a group whose members mostly mention one another."""
        members = find_communities(self.channels().toDF("node"), self._links())
        return with_group_size(
            members.toDF("handle", "community"), "community", "channels"
        )

    def _links(self) -> DataFrame:
        channel_edges = self.edges().filter("resolved AND source != target")
        return channel_edges.selectExpr("source", "target", "messages AS weight")
