"""Community detection on a weighted graph by greedy modularity maximization.

Modularity (Newman and Girvan, 2004) is the fraction of edge weight within groups, minus the
fraction expected by chance. A hub that every node links to therefore does not merge two groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators.groups import HotKeys, relabel_by_min_node
from threatsift.sources.scratch import (
    IterationState,
    materialize_with_metrics,
    materialize_scoped,
)

_PASSES_PER_RELABELLING = 6


def find_communities(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each ``node`` to a ``community``, labelled by the community's smallest node.

    Edges ``(source, target, weight)`` are treated as undirected. Each pass merges many groups in
    parallel and contracts the graph, until no merge improves modularity.
    """
    return materialize_scoped(nodes.sparkSession, lambda: _merge_greedily(nodes, edges))


def _merge_greedily(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    state = IterationState(nodes.sparkSession)
    # A group's self-loop stores its volume: the total weight of its incident edges.
    symmetric_edges = "stack(4, source, target, target, source, source, source, target, target) AS (a, b)"
    graph, row_count = state.replace(
        _sum_edge_weights(edges.selectExpr(symmetric_edges, "weight"))
    )
    total_volume = graph.selectExpr("nvl(sum(weight), 2) / 2").first()[0]
    passes = []
    while True:
        hot_keys = HotKeys.of(graph, row_count, "a")
        proposals, metrics = materialize_with_metrics(
            _propose_merges(graph, total_volume, hot_keys),
            wishing=F.expr("count_if(mover != destination)"),
        )
        if not metrics["wishing"]:
            return relabel_by_min_node(
                _resolve_final_groups(nodes, passes), "community"
            )
        # Accept a merge only if the destination group has not proposed a move of its own.
        destinations = proposals.selectExpr(
            "mover AS destination", "mover = destination AS stays"
        )
        moves = hot_keys.join(proposals, destinations, ["destination"]).selectExpr(
            "mover", "IF(stays, destination, mover) AS destination"
        )
        passes.append((moves, hot_keys))
        merged = hot_keys.join(graph, moves.toDF("a", "x"), ["a"])
        merged = hot_keys.join(merged, moves.toDF("b", "y"), ["b"]).filter(
            "a = b OR x != y"
        )
        graph, row_count = state.replace(
            _sum_edge_weights(merged.selectExpr("x AS a", "y AS b", "weight"))
        )


def _propose_merges(
    graph: DataFrame, total_volume: float, hot_keys: HotKeys
) -> DataFrame:
    """Propose a merge ``destination`` for each group.

    This is the neighbour with the highest positive modularity gain if that neighbour is larger,
    and otherwise the group itself.
    """
    volumes = graph.filter("a = b").selectExpr("a", f"weight / {total_volume}D")
    shares = hot_keys.join(graph, volumes.toDF("a", "share_a"), ["a"])
    candidates = hot_keys.join(shares, volumes.toDF("b", "share_b"), ["b"]).selectExpr(
        "a",
        "b",
        f"IF(a = b, 0, 2 * (weight / {total_volume}D - share_a * share_b)) AS gain",
        "share_a < share_b OR share_a = share_b AND xxhash64(a) < xxhash64(b) AS is_smaller",
    )
    best_expr = (
        "max(struct(gain, xxhash64(b), b, is_smaller)) FILTER (WHERE gain > 0) AS best"
    )
    best_candidates = candidates.groupBy("a").agg(F.expr(best_expr))
    return best_candidates.selectExpr(
        "a AS mover", "IF(best.is_smaller, best.b, a) AS destination"
    )


def _resolve_final_groups(
    nodes: DataFrame, passes: list[tuple[DataFrame, HotKeys]]
) -> DataFrame:
    """Resolve each node's community, replaying passes in reverse to avoid joining on community."""
    state = IterationState(nodes.sparkSession)
    members = nodes.selectExpr("node", "node AS community").limit(0)
    for iteration, (moves, hot_keys) in enumerate(reversed(passes), 1):
        resolved = members.toDF("destination", "community")
        members = hot_keys.join(moves, resolved, ["destination"], "left").selectExpr(
            "mover AS node", "nvl(community, destination) AS community"
        )
        if iteration % _PASSES_PER_RELABELLING == 0:
            members, _ = state.replace(members)
    assignments = nodes.join(members, "node", "left")
    return assignments.selectExpr("node", "nvl(community, node) AS community")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a", "b").agg(F.expr("sum(weight) AS weight"))
