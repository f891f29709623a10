"""Cluster near-duplicates from tiled pairwise comparisons without materializing the pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.operators.graph import connected_components, label_local_components
from threatsift.sources.scratch import materialize

LINK_COUNTS_SCHEMA = "node long, root long, links long"


class LinkAccumulator:
    """Accumulate one tile's links as per-node counts and a spanning forest.

    Each node represents ``copies`` identical rows, so a link to it is weighted by that count.
    """

    def __init__(self, nodes: np.ndarray, copies: np.ndarray) -> None:
        self._nodes, self._copies = nodes, copies
        self._roots = np.arange(len(nodes))
        self._links = np.zeros(len(nodes), np.int64)
        self._unmerged: list[np.ndarray] = []
        self._unmerged_links = 0

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        """Record links between the nodes at these indices. Each link must be added only once."""
        np.add.at(self._links, a, self._copies[b])
        np.add.at(self._links, b, self._copies[a])
        self._unmerged.append(np.stack([a, b]))
        self._unmerged_links += len(a)
        # A merge scans all nodes, so buffer at least that many links to amortize the cost.
        if self._unmerged_links >= len(self._nodes):
            self._merge()

    def table(self) -> pa.Table:
        """Return one row for each node with at least one link."""
        self._merge()
        columns = {
            "node": self._nodes,
            "root": self._nodes[self._roots],
            "links": self._links,
        }
        return pa.table(columns).filter(self._links > 0)

    def _merge(self) -> None:
        if self._unmerged_links:
            edges, self._unmerged, self._unmerged_links = (
                np.hstack(self._unmerged),
                [],
                0,
            )
            edges = self._roots[edges]
            self._roots = label_local_components(*edges, len(self._nodes))[self._roots]


def with_link_components(nodes: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``n_links`` to ``(node, copies)`` rows.

    ``n_links`` includes links to the node's own exact duplicates.
    """
    link_counts = materialize(link_counts)
    components = connected_components(link_counts.selectExpr("node AS a", "root AS b"))
    combined = components.unionByName(
        link_counts.drop("root"), allowMissingColumns=True
    )
    node_stats = combined.groupBy("node").agg(
        F.max("component").alias("component"), F.sum("links").alias("links")
    )
    return nodes.join(node_stats, "node", "left").selectExpr(
        *nodes.columns,
        "nvl(component, node) AS component_id",
        "nvl(links, 0) + copies - 1 AS n_links",
    )
