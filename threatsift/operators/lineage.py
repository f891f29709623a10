"""Keep campaign ids stable across clustering runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.sources.scratch import materialize

RETIRED_STATUSES = ("merged", "dissolved")


def match_clusters_to_campaigns(
    members: DataFrame, previous: DataFrame, first_new_id: int
) -> DataFrame:
    """Match the clusters of ``(row_id, cluster)`` rows to previous ``(row_id, campaign_id)`` rows.

    In both inputs, null means that a message is in no campaign. A cluster continues a campaign if
    each is the other's largest overlap, with ties broken by the smallest ``row_id``. An unmatched
    cluster is ``split`` or ``new`` and gets the id ``first_new_id + cluster``. An unmatched
    campaign is ``merged`` or ``dissolved`` and gets a row with a null ``cluster``.

    ``new_messages`` counts the members missing from ``previous``, and ``parents`` lists the
    previous campaigns of the other members.
    """
    previous_members = previous.selectExpr(
        "row_id", "campaign_id AS previous_id", "true AS was_known"
    )
    overlaps = materialize(
        members.join(previous_members, "row_id", "full")
        .groupBy("cluster", "previous_id")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count_if(was_known IS NULL) AS new_messages"),
            F.expr("min(row_id) AS first_row"),
        )
    )

    def build_best_match_expr(column: str) -> str:
        rank = f"IF({column} IS NULL, NULL, struct(-overlap.messages, first_row))"
        return f"min_by({column}, {rank}) AS best_{column}"

    def aggregate_overlaps(key: str, *agg_exprs: str) -> DataFrame:
        grouped = overlaps.alias("overlap").filter(f"{key} IS NOT NULL").groupBy(key)
        return grouped.agg(*map(F.expr, agg_exprs))

    clusters = aggregate_overlaps(
        "cluster",
        build_best_match_expr("previous_id"),
        "sum(messages) AS messages",
        "sum(new_messages) AS new_messages",
        "array_join(CAST(sort_array(collect_list(previous_id)) AS ARRAY<STRING>), ',') AS parents",
    )
    is_mutual = F.expr("cluster = best_cluster AND previous_id = best_previous_id")
    return clusters.join(
        aggregate_overlaps("previous_id", build_best_match_expr("cluster")),
        is_mutual,
        "full",
    ).selectExpr(
        "cluster",
        f"nvl(previous_id, {first_new_id}L + cluster) AS campaign_id",
        "previous_id",
        """CASE WHEN cluster IS NULL THEN nvl2(best_cluster, 'merged', 'dissolved')
                WHEN previous_id IS NULL THEN nvl2(best_previous_id, 'split', 'new')
                ELSE 'continued' END AS status""",
        "nvl(messages, 0) AS messages",
        "nvl(new_messages, 0) AS new_messages",
        "nvl(parents, '') AS parents",
    )
