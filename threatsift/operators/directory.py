"""Look up channels by handle without shuffling the rest of the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators.messages import handle, get_latest_fetches
from threatsift.operators.narrowing import KeySet
from threatsift.sources.scratch import materialize


class ChannelDirectory:
    """A lookup of each channel id's current and past handles, built in one two-column scan.

    A message's handle comes from its latest fetch, and depth limits apply per channel id, so
    filtering the archive to a crawl's or a connector's channels must be done by id.
    """

    def __init__(self, fetches: DataFrame) -> None:
        self._fetches = fetches
        self._names = materialize(fetches.select("channel_id", handle()).distinct())

    def locate(self, channels: DataFrame) -> KeySet:
        """Left join each row to every ``channel_id`` that has ever used its ``handle``."""
        return KeySet(channels.join(self._names, "handle", "left"), ["channel_id"])

    def confirm(self, channels: DataFrame) -> DataFrame:
        """Add ``resolved``: whether the ``handle`` appears in the latest fetch of any message.

        Handles of never-renamed channels always resolve, so messages are read only for the rest.
        """
        channels = materialize(channels)
        sole_handle = F.expr("IF(count(*) = 1, min(handle), NULL) AS handle")
        confirmed = (
            self._names.groupBy("channel_id").agg(sole_handle).select("handle").dropna()
        )
        unconfirmed = self.locate(
            channels.select("handle").join(confirmed, "handle", "left_anti")
        )
        current = get_latest_fetches(
            unconfirmed.screen(self._fetches), handle()
        ).select("handle")
        resolved = (
            confirmed.union(current).distinct().withColumn("resolved", F.lit(True))
        )
        return channels.join(resolved, "handle", "left").fillna({"resolved": False})

    def resolve(self, channels: DataFrame) -> DataFrame:
        """Add each handle's ``resolved`` flag, ``messages`` count and ``newest`` timestamp.

        ``channels`` must have one row per handle. Only their message keys are shuffled.
        """
        channel_keys = self.locate(channels)
        message_stats = (
            get_latest_fetches(channel_keys.screen(self._fetches), handle(), "ts")
            .groupBy("handle")
            .agg(F.expr("count(*) AS messages"), F.expr("max(ts) AS newest"))
        )
        deduped = channel_keys.table.drop("channel_id").dropDuplicates(["handle"])
        return deduped.join(message_stats, "handle", "left").selectExpr(
            *channels.columns,
            "messages IS NOT NULL AS resolved",
            "nvl(messages, 0) AS messages",
            "newest",
        )
