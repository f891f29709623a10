"""Graph algorithms over edge tables: connected components, shortest paths and PageRank."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators.groups import GroupTable, HotKeys, relabel_by_min_node
from threatsift.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# One task can process this many edges within a second, using a few megabytes.
EDGES_PER_TASK = 200_000

_HOPS_PER_JOB = 5
_HOPS_PER_COMPACTION = 40
_ITERATIONS_PER_JOB = 7


class Adjacency:
    """Directed edges ``(source, target, ...)`` materialized on shared storage for repeated joins.

    Small edge tables are broadcast. Larger ones are joined on source, and any source with too many
    edges for one task is salted into several buckets, identified by ``lane``.
    """

    def __init__(self, edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> None:
        self.edges, edge_count = materialize_with_count(edges)
        self._hubs: DataFrame | None = None
        self._is_small = edge_count <= edges_per_task
        if self._is_small:
            return
        salt_counts = self.edges.groupBy("source").agg(
            F.expr(f"ceil(count(*) / {edges_per_task}) AS lanes")
        )
        hubs, hub_count = materialize_with_count(salt_counts.filter("lanes > 1"))
        if hub_count:
            self._hubs = F.broadcast(hubs) if hub_count <= EDGES_PER_TASK else hubs
            self.edges = materialize(
                self._in_lanes(self.edges, "pmod(xxhash64(target), {lanes})")
            )

    def follow(self, df: DataFrame) -> DataFrame:
        """Join each row to the outgoing edges of its ``source``."""
        if self._hubs is None:
            return df.join(
                F.broadcast(self.edges) if self._is_small else self.edges, "source"
            )
        replicated = self._in_lanes(df, "explode(sequence(0L, {lanes} - 1))")
        return replicated.join(self.edges, ["source", "lane"]).drop("lane")

    def _in_lanes(self, df: DataFrame, salt_template: str) -> DataFrame:
        with_salt_counts = df.join(self._hubs, "source", "left")
        return with_salt_counts.withColumn(
            "lane", F.expr(salt_template.format(lanes="nvl(lanes, 1)"))
        ).drop("lanes")


def shortest_paths(
    edges: DataFrame, seeds: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return every ``node`` reachable from ``seeds`` along directed edges, with no depth limit.

    ``hops`` is the shortest distance from a seed, and ``origin`` is the smallest seed at that
    distance. The frontier advances several hops per job before visited nodes are filtered out.
    """
    adjacency = Adjacency(edges.select("source", "target"), edges_per_task)
    frontier = visited = seeds.distinct().selectExpr(
        "node", "0 AS hops", "node AS origin"
    )
    max_hops = 0
    while True:
        max_hops += _HOPS_PER_JOB
        start_paths = frontier.selectExpr(
            "node AS source", "struct(hops, origin) AS path"
        )
        best_paths = start_paths
        for _ in range(_HOPS_PER_JOB):
            extended = adjacency.follow(best_paths).selectExpr(
                "target AS source", "struct(path.hops + 1 AS hops, path.origin) AS path"
            )
            best_paths = (
                start_paths.union(extended)
                .groupBy("source")
                .agg(F.min("path").alias("path"))
            )
        new_nodes, metrics = materialize_with_metrics(
            best_paths.selectExpr("source AS node", "path.*").join(
                visited, "node", "left_anti"
            ),
            at_horizon=F.expr(f"count_if(hops = {max_hops})"),
        )
        visited = visited.union(new_nodes)
        if not metrics["at_horizon"]:
            return visited
        if max_hops % _HOPS_PER_COMPACTION == 0:
            visited = materialize(visited)
        frontier = new_nodes.filter(f"hops = {max_hops}")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    iterations: int = 20,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node`` (a string).

    Edges are ``(source, target, weight)``. Teleport mass and the scores of dangling nodes are
    redistributed uniformly, which would normally need a global sum per iteration. A virtual node
    holds that mass instead: it links to every node, and for each contribution along an edge it
    receives the fraction that the target will not propagate. Each iteration is then a single join
    and aggregation.
    """
    edges, edge_count = materialize_with_count(
        edges.select("source", "target", "weight")
    )
    hubs = HotKeys.of(edges, edge_count, "source", "target")
    outgoing = edges.select("source", "weight").union(nodes.selectExpr("node", "0D"))
    totals = outgoing.groupBy("source").agg(F.expr("sum(weight) AS total"))
    out_weights, node_count = materialize_with_count(totals)
    node_count = max(node_count, 1)
    # Prefix node names to reserve the empty string for the virtual node.
    transitions = (
        hubs.join(edges, out_weights, ["source"])
        .selectExpr(
            "'+' || source AS source", "target", f"{damping}D * weight / total AS share"
        )
        .union(out_weights.selectExpr("''", "source", "1D"))
    )
    teleport_probs = out_weights.selectExpr(
        "source AS target", f"IF(total > 0, 1 - {damping}D, 1D) AS part"
    )
    teleport_edges = (
        hubs.join(transitions, teleport_probs, ["target"])
        .groupBy("source")
        .agg(
            F.expr("'' AS target"), F.expr(f"sum(share * part) / {node_count} AS share")
        )
    )
    all_edges = teleport_edges.union(
        transitions.selectExpr("source", "'+' || target", "share")
    )
    adjacency = Adjacency(all_edges, edges_per_task)

    # Initialize every node's score from the virtual node's outgoing edges.
    virtual_edges = adjacency.edges.filter("source = ''")
    scores = virtual_edges.selectExpr(
        "target AS source", f"share / {node_count} AS score"
    )
    target_key = F.expr("target AS source")
    score_sum = F.expr("sum(score * share) AS score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_JOB == 0:
            scores = materialize(scores)
        scores = adjacency.follow(scores).groupBy(target_key).agg(score_sum)
    return scores.filter("source != ''").selectExpr(
        "substr(source, 2) AS node", "score"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected ``component``.

    Edges ``(a, b)`` are undirected; pass an isolated node as a self-loop. Uses randomised
    contraction (Bögeholz, Brand and Todor, ICDE 2020): every node merges into the neighbour with
    the lowest hash. This takes logarithmically many rounds even on long chains, and never generates
    pairs of neighbours. Hubs and giant components are salted. Once at most ``edges_per_task``
    edges remain, they are solved in memory.
    """
    edge_state = IterationState(edges.sparkSession)
    component_state = IterationState(edges.sparkSession)
    edges, edge_count = edge_state.replace(edges.select("a", "b"))
    contractions = []
    while edge_count > edges_per_task:
        leaders = GroupTable(
            _select_leaders(edges, seed=len(contractions)),
            ["node"],
            "degree",
            2 * edge_count,
        )
        contractions.append(leaders)
        edges, edge_count = edge_state.replace(_contract(edges, leaders))

    remaining = edges.toDF("node", "component")
    components = remaining
    if edge_count:
        components = remaining.coalesce(1).mapInArrow(
            _solve_components_locally, remaining.schema
        )
    if not contractions:
        return components
    first_round, *later_rounds = contractions
    for leaders in reversed(later_rounds):
        components, _ = component_state.replace(_expand(components, leaders))
    return relabel_by_min_node(_expand(components, first_round), "component")


def label_local_components(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Label each node index with the smallest index in its component, given edges ``(a, b)``."""
    labels = np.arange(node_count)
    while len(a):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
        unmerged = labels[a] != labels[b]
        a, b = labels[a[unmerged]], labels[b[unmerged]]
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = f"IF(xxhash64(a, {seed}) < xxhash64(b, {seed}), a, b)"
    endpoints = edges.selectExpr(
        "explode(array(a, b)) AS node", f"{min_hash_node} AS candidate"
    )
    return endpoints.groupBy("node").agg(
        F.expr(f"min_by(candidate, xxhash64(candidate, {seed})) AS leader"),
        F.expr("count(*) AS degree"),
    )


def _contract(edges: DataFrame, leaders: GroupTable) -> DataFrame:
    merged = leaders.hot.join(
        edges, leaders.table.selectExpr("node AS a", "leader AS x"), ["a"]
    )
    merged = leaders.hot.join(
        merged, leaders.table.selectExpr("node AS b", "leader AS y"), ["b"]
    )
    return (
        merged.filter("x != y")
        .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        .distinct()
    )


def _expand(components: DataFrame, leaders: GroupTable) -> DataFrame:
    """Assign each node of a round its leader's component. Only hub leaders can skew the join."""
    leader_components = components.toDF("leader", "component")
    joined = leaders.hot.join(leaders.table, leader_components, ["leader"], "left")
    return joined.selectExpr("node", "coalesce(component, leader) AS component")


def _solve_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if batches:
        a, b = pa.concat_batches(batches).columns
        nodes = pc.unique(pa.concat_arrays([a, b])).sort()
        endpoint_indices = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in (a, b)
        )
        labels = label_local_components(*endpoint_indices, len(nodes))
        yield pa.record_batch({"node": nodes, "component": nodes.take(labels)})
