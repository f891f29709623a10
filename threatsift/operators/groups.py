"""Salted joins between rows and per-group values, for data with heavily skewed group sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.sources.scratch import materialize_with_count, materialize_with_metrics

MIN_HOT_ROWS = 20_000

_MAX_HOT_GROUPS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys. Each covers over 0.1% of a table's rows, so the list stays small."""

    hashes: Sequence[int] = ()

    @classmethod
    def of(cls, rows: DataFrame, total: int, *keys: str) -> HotKeys:
        """Detect the hot keys in a table of ``total`` rows.

        ``keys`` are SQL expressions whose values are counted together, such as both edge endpoints.
        """
        threshold = _max_unsalted_rows(total * len(keys))
        if total <= threshold:
            return cls()
        hash_exprs = ", ".join(f"xxhash64({key})" for key in keys)
        counts = (
            rows.selectExpr(f"explode(array({hash_exprs})) AS hash")
            .groupBy("hash")
            .count()
        )
        return cls(
            [row["hash"] for row in counts.filter(f"count > {threshold}").collect()]
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``rows`` to ``lookup``, salting hot keys to avoid skew.

        Supports inner joins and all left join types. Join keys must have the same names and types
        on both sides. Rows with a hot key are salted across the shuffle partitions, and the
        matching ``lookup`` rows are replicated for every salt.
        """
        if not self.hashes:
            return rows.join(lookup, list(keys), how)
        num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        is_hot = f"xxhash64({', '.join(keys)}) IN ({', '.join(map(str, self.hashes))})"
        row_salt = f"IF({is_hot}, pmod(hash(*), {num_salts}), 0) AS salt"
        all_salts = f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0))) AS salt"
        left = rows.selectExpr("*", row_salt)
        right = lookup.selectExpr("*", all_salts)
        return left.join(right, [*keys, "salt"], how).drop("salt")


class GroupTable:
    """A materialized ``table`` with one row per group, along with its ``hot`` keys.

    ``keys`` are SQL expressions that identify a group, ``size`` names the member count column, and
    ``total`` is the number of members across all groups.
    """

    def __init__(
        self, groups: DataFrame, keys: Sequence[str], size: str, total: int
    ) -> None:
        self._key = f"struct({', '.join(keys)})"
        is_hot = f"{size} > {_max_unsalted_rows(total)}"
        hot_hashes = F.expr(f"collect_list(IF({is_hot}, xxhash64({self._key}), NULL))")
        self.table, metrics = materialize_with_metrics(groups, hot=hot_hashes)
        self.hot = HotKeys(metrics["hot"])

    def hand_out(
        self,
        members: DataFrame,
        lookup: DataFrame,
        columns: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join ``columns`` from ``lookup`` onto ``members`` by group key.

        ``lookup`` must have at most one row per group. The join is null-safe.
        """
        key_expr = f"{self._key} AS group_key"
        left = members.selectExpr("*", key_expr)
        right = lookup.selectExpr(key_expr, *columns)
        return self.hot.join(left, right, ["group_key"], how).drop("group_key")


def with_group_size(members: DataFrame, group: str, name: str) -> DataFrame:
    """Add each row's group size as column ``name``, without shuffling a hot group to one task."""
    members, total = materialize_with_count(members)
    sizes = GroupTable(
        members.groupBy(group).agg(F.count("*").alias(name)), [group], name, total
    )
    return sizes.hand_out(members, sizes.table, [name])


def relabel_by_min_node(members: DataFrame, group: str) -> DataFrame:
    """Return each ``node`` with its group label replaced by the smallest node in the group."""
    members, total = materialize_with_count(members)
    aggregates = F.min("node").alias("smallest"), F.count("*").alias("nodes")
    groups = GroupTable(
        members.groupBy(group).agg(*aggregates), [group], "nodes", total
    )
    labeled = groups.hand_out(members, groups.table, ["smallest"])
    return labeled.selectExpr("node", f"smallest AS {group}")


def _max_unsalted_rows(total: int) -> int:
    return max(MIN_HOT_ROWS, total // _MAX_HOT_GROUPS)
