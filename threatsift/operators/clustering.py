"""Detect campaigns (groups of near-duplicate messages) with density-based clustering (DBSCAN)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.levels import is_high
from threatsift.operators.graph import connected_components
from threatsift.operators.groups import GroupTable, HotKeys
from threatsift.operators.neighbours import NeighbourSearch
from threatsift.operators.ordering import rank_rows
from threatsift.operators.scoring import Scorer
from threatsift.operators.tfidf import VOCABULARY_SIZE, Vectorizer, to_clean_text
from threatsift.sources.scratch import materialize, materialize_with_count

RADIUS = 0.3
NOISE = -1

# Join rows to their representative on a 128-bit hash of the vector to reduce shuffle size.
_VECTOR_HASH = ("xxhash64(terms, counts)", "xxhash64(counts, terms)")


class Corpus:
    """Term vectors for a DataFrame of ``row_id`` and ``message``.

    Rows with identical term counts are deduplicated to one representative, whose ``id`` is their
    smallest ``row_id``. Searches run only on representatives, so frequently posted texts add no
    search cost. Two vectors are neighbours if they are within ``radius`` of each other.
    """

    def __init__(
        self,
        documents: DataFrame,
        stop_words: DataFrame,
        radius: float = RADIUS,
        vocabulary_size: int = VOCABULARY_SIZE,
    ) -> None:
        if not 0 < radius < 1:
            raise ValueError("The radius must lie between 0 and 1")
        texts, self.size = materialize_with_count(
            to_clean_text(documents.select("row_id", "message"))
        )
        self.vectorizer = Vectorizer(texts, stop_words, vocabulary_size)
        self._rows = materialize(self.vectorizer.count(texts))
        self._copies = self._group_copies(self._rows, self.size)
        self.vectors = self._copies.table
        self._distinct = self.vectors.count()
        self._min_cosine = 1 - radius * radius / 2

    def similar_pairs(self) -> DataFrame:
        """Return all neighbouring representative pairs, with their cosine and duplicate counts."""
        return (
            self._search(self.vectors)
            .pairs()
            .withColumnsRenamed({"a": "row_a", "b": "row_b"})
        )

    def likely_similar_pairs(self) -> DataFrame:
        """Return most of the :meth:`similar_pairs` at lower cost, with no false positives."""
        return (
            self._search(self.vectors).likely_pairs().toDF("row_a", "row_b", "cosine")
        )

    def clusters(self) -> DataFrame:
        """Assign a ``cluster`` to each representative ``id`` that has a neighbour or a duplicate.

        This is DBSCAN with a minimum of two points, which reduces to the connected components of
        the neighbour graph. Clusters are numbered from 0 in order of their smallest ``row_id``.
        """
        return _number_components(self._components())

    def clusters_by_content(self) -> DataFrame:
        """Return the same :meth:`clusters`, numbered by content hash independently of row ids."""
        sort_key = f"struct({', '.join(_VECTOR_HASH)}) AS place"
        return _number_components(
            self._components(), self.vectors.selectExpr("id AS node", sort_key)
        )

    def dense_clusters(self, min_points: int) -> DataFrame:
        """Run DBSCAN with the given ``min_points``.

        Returns ``neighbours``, ``point_kind`` and ``cluster`` for each ``id``. A border point is
        assigned to the lowest-numbered cluster among its core neighbours.
        """
        results, result_count = materialize_with_count(
            self._search(self.vectors).density_links(min_points)
        )
        neighbour_counts = results.filter("b IS NULL").select("a", "nearby")
        partial_counts = self.vectors.select("id", "copies").union(neighbour_counts)
        points = materialize(
            partial_counts.groupBy("id").agg(F.sum("copies").alias("neighbours"))
        )
        is_core = f"neighbours >= {min_points}"
        core_points = points.filter(is_core).select("id")

        links = results.filter("b IS NOT NULL").select("a", "b")
        hot_keys = HotKeys.of(links, result_count, "a", "b")
        links_to_core = hot_keys.join(links, core_points.toDF("b"), ["b"], "left_semi")
        core_links = hot_keys.join(
            links_to_core, core_points.toDF("a"), ["a"], "left_semi"
        )
        edges = core_links.union(core_points.select("id", "id")).distinct()
        core_clusters = _number_components(connected_components(edges))
        symmetric_links = links.selectExpr("stack(2, a, b, b, a) AS (taker, id)")
        candidates = hot_keys.join(symmetric_links, core_clusters, ["id"])
        clusters = core_clusters.union(candidates.select("taker", "cluster")).groupBy(
            "id"
        )
        return points.join(
            clusters.agg(F.min("cluster").alias("cluster")), "id", "left"
        ).selectExpr(
            "id",
            "neighbours",
            f"IF({is_core}, 'core', IF(cluster IS NULL, 'noise', 'border')) AS point_kind",
            f"nvl(cluster, {NOISE}) AS cluster",
        )

    def label_rows(self, labels: DataFrame, how: str = "inner") -> DataFrame:
        """Propagate the ``labels`` columns from each representative ``id`` to its duplicates."""
        return _propagate_to_duplicates(self._rows, self._copies, labels, how)

    def row_clusters(self, clusters: DataFrame) -> DataFrame:
        """Return the ``cluster`` per ``row_id``; rows with no neighbour get -1 and ``is_noise``."""
        return self.label_rows(clusters, "left").selectExpr(
            "row_id", f"nvl(cluster, {NOISE}) AS cluster", "cluster IS NULL AS is_noise"
        )

    def cluster_sizes(self, clusters: DataFrame) -> DataFrame:
        """Count rows per cluster, including noise. ``is_blank`` flags the cluster with no terms."""
        sizes = materialize(
            self.vectors.join(clusters, "id", "left")
            .groupBy(F.expr(f"nvl(cluster, {NOISE}) AS cluster"))
            .agg(
                F.expr("sum(copies) AS messages"),
                F.expr("max(size(terms)) = 0 AS has_no_terms"),
            )
        )
        largest = sizes.filter(f"cluster != {NOISE}").selectExpr(
            "max_by(cluster, struct(messages, -cluster))"
        )
        return sizes.withColumn("largest", largest.scalar()).selectExpr(
            "cluster",
            "messages",
            f"messages / {self.size} AS share",
            f"cluster = {NOISE} AS is_noise",
            f"cluster != {NOISE} AND has_no_terms AS is_blank",
            "cluster <=> largest AS is_largest",
        )

    def campaign_profiles(
        self,
        clusters: DataFrame,
        records: DataFrame,
        scorer: Scorer,
        top_terms: int = 5,
    ) -> DataFrame:
        """Summarize reach, duration, first poster, threat and top terms per cluster with terms.

        ``records`` are the corpus rows with ``ts`` and ``channel_name``. Noise is never scored.
        """
        clusters = materialize(clusters)
        members = records.select(
            "row_id", "ts", "message", F.lower("channel_name").alias("channel")
        )
        cluster_stats = (
            scorer(members.join(self.label_rows(clusters), "row_id"))
            .groupBy("cluster")
            .agg(
                F.expr("count(*) AS messages"),
                F.expr("count(DISTINCT channel) AS channels"),
                F.expr("min(ts) AS first_seen"),
                F.expr("max(ts) AS last_seen"),
                F.expr("min(struct(ts, row_id, channel)).row_id AS first_row_id"),
                F.expr("min(struct(ts, row_id, channel)).channel AS first_channel"),
                F.count_if(is_high("compound")).alias("high"),
                F.expr("min(compound) AS worst_compound"),
            )
        )
        return cluster_stats.join(self._defining_terms(clusters, top_terms), "cluster")

    def match(self, clusters: DataFrame, messages: DataFrame) -> DataFrame:
        """Return the new ``messages`` that are neighbours of clustered rows, without refitting.

        ``message`` is replaced by the lowest matching ``cluster``, the number of matching rows
        (``matches``), and the ``best_cosine``.
        """
        texts = to_clean_text(messages).withColumn(
            "row_id", F.monotonically_increasing_id()
        )
        rows, row_count = materialize_with_count(self.vectorizer.count(texts))
        queries = self._group_copies(rows, row_count)
        search = self._search(materialize(self.vectors.join(clusters, "id")))
        matches = search.matches(_filter_nonempty_vectors(queries.table), "cluster")
        return _propagate_to_duplicates(rows, queries, matches).drop("row_id")

    def _components(self) -> DataFrame:
        links = self._search(self.vectors).links()
        self_loops = self.vectors.filter("copies > 1").select("id", "id")
        return connected_components(links.union(self_loops))

    def _group_copies(self, rows: DataFrame, row_count: int) -> GroupTable:
        deduplicated = rows.groupBy("terms", "counts").agg(
            F.expr("min(row_id) AS id"), F.expr("count(*) AS copies")
        )
        return GroupTable(
            self.vectorizer.weigh(deduplicated), _VECTOR_HASH, "copies", row_count
        )

    def _search(self, vectors: DataFrame) -> NeighbourSearch:
        return NeighbourSearch(
            _filter_nonempty_vectors(vectors), self._distinct, self._min_cosine
        )

    def _defining_terms(self, clusters: DataFrame, limit: int) -> DataFrame:
        term_counts = (
            self.vectors.join(clusters, "id")
            .selectExpr(
                "cluster",
                "copies",
                "inline(arrays_zip(terms, counts)) AS (index, uses)",
            )
            .groupBy("cluster", "index")
            .agg(F.expr("sum(copies * uses) AS uses"))
            .withColumn("term", self.vectorizer.term("index"))
        )
        # collect_list is bounded: each cluster has at most one row per vocabulary term.
        ranked = f"slice(sort_array(collect_list(struct(-uses, term))), 1, {limit})"
        return term_counts.groupBy("cluster").agg(
            F.expr(f"array_join({ranked}.term, ' ') AS top_terms")
        )


def _propagate_to_duplicates(
    rows: DataFrame, duplicates: GroupTable, labels: DataFrame, how: str = "inner"
) -> DataFrame:
    labelled = duplicates.table.join(labels, "id")
    return duplicates.hand_out(rows, labelled, labels.drop("id").columns, how).drop(
        "terms", "counts"
    )


def _filter_nonempty_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter("size(terms) > 0").drop("counts")


def _number_components(
    components: DataFrame, sort_keys: DataFrame | None = None
) -> DataFrame:
    """Number components from 0 by their smallest node, or smallest ``place`` in ``sort_keys``."""
    components, node_count = materialize_with_count(components)
    if sort_keys is None:
        min_keys = components.filter("node = component").selectExpr(
            "component", "node AS place"
        )
    else:
        with_sort_keys = components.join(sort_keys, "node")
        min_keys = with_sort_keys.groupBy("component").agg(
            F.min("place").alias("place")
        )
    ranks = rank_rows(min_keys, ["place"], node_count)
    numbered = HotKeys.of(components, node_count, "component").join(
        components, ranks, ["component"]
    )
    return numbered.selectExpr("node AS id", "rank - 1 AS cluster")
