"""Model message clusters as STIX campaigns linked to their indicators and channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threatsift.functions.stix import stix_id
from threatsift.operators import stix
from threatsift.operators.clustering import Corpus
from threatsift.operators.dataset import union_by_name
from threatsift.operators.groups import GroupTable
from threatsift.sources.scratch import materialize, materialize_with_count

_SOURCE_KEYS = ["relationship_type", "source"]


class CampaignGraph:
    """Campaigns built from dated records, one per cluster, excluding the cluster with no terms.

    ``relationships`` has one row linking each distinct indicator pattern or channel name in a
    campaign to that campaign, with the count and time range of the supporting messages.
    """

    def __init__(self, dated_records: DataFrame, stop_words: DataFrame) -> None:
        corpus = Corpus(dated_records, stop_words)
        with_terms = corpus.clusters().join(
            corpus.vectors.filter("size(terms) > 0"), "id", "semi"
        )
        metadata = dated_records.drop("message", "sentiment")
        members = materialize(metadata.join(corpus.label_rows(with_terms), "row_id"))
        links, link_count = materialize_with_count(_links(members))

        # Derive the id from the first message: unlike the cluster number, it is stable as the
        # dataset grows.
        campaign_stats = members.groupBy("cluster").agg(
            F.expr("min(ts) AS campaign_first_seen"),
            F.expr("max(ts) AS campaign_last_seen"),
            F.expr("count(*) AS members"),
            stix_id("campaign", F.lit("cluster"), F.min("row_id")).alias("target_ref"),
        )
        source_stats = links.groupBy(*_SOURCE_KEYS).agg(
            F.expr("min(name) AS name"),
            F.expr("min(first_seen) AS valid_from"),
            F.expr("max(confidence) AS confidence"),
            F.expr("count(*) AS campaigns"),
        )
        campaigns = GroupTable(campaign_stats, ["cluster"], "members", corpus.size)
        sources = GroupTable(source_stats, _SOURCE_KEYS, "campaigns", link_count)
        self._campaigns = campaigns.table.drop("members")
        links = campaigns.hand_out(links, self._campaigns, self._campaigns.columns[1:])
        links = sources.hand_out(
            links.drop("name", "confidence"),
            sources.table,
            ["name", "valid_from", "confidence"],
        )
        source_ref = F.when(
            F.expr("relationship_type = 'indicates'"), stix_id("indicator", "source")
        ).otherwise(stix_id("threat-actor", "source"))
        self.relationships = materialize(
            links.withColumn("source_ref", source_ref).withColumn(
                "relationship_id", stix_id("relationship", "source_ref", "target_ref")
            )
        )

    def object_count(self) -> int:
        """Return the row count of :meth:`objects`."""
        return 3 * self.relationships.count() + self._campaigns.count()

    def objects(self, publication: stix.Publication) -> DataFrame:
        """Return the STIX objects for all campaigns and relationships.

        Each relationship is emitted with its source and target objects under the same ``anchor``.
        """
        campaign = publication.make_object(
            "campaign",
            id="target_ref",
            name="'Campaign ' || cluster",
            first_seen="campaign_first_seen",
            last_seen="campaign_last_seen",
            objective="'unknown'",
        )
        relationship = publication.make_object(
            "relationship",
            "relationship_type",
            "source_ref",
            "target_ref",
            id="relationship_id",
        )
        source = F.when(
            F.expr("relationship_type = 'indicates'"), publication.indicator()
        )
        stix_objects = F.array(
            source.otherwise(publication.actor()), campaign, relationship
        )
        aliased = self.relationships.selectExpr(
            "*",
            *("source_ref AS indicator_id", "source AS pattern"),
            *("source_ref AS actor_id", "source AS actor_name"),
        )
        exploded = aliased.select("relationship_id", F.explode(stix_objects)).toDF(
            "anchor", "object"
        )
        return exploded.union(self._campaigns.select("target_ref", campaign))


def _links(members: DataFrame) -> DataFrame:
    indicators = stix.indicators(members).join(
        members.select("row_id", "cluster"), "row_id"
    )
    sightings = union_by_name(
        indicators.selectExpr(
            "*",
            "'indicates' AS relationship_type",
            "pattern AS source",
            "valid_from AS ts",
        ),
        members.filter("channel_name != ''").selectExpr(
            "*", "'attributed-to' AS relationship_type", "channel_name AS source"
        ),
    )
    return sightings.groupBy("cluster", *_SOURCE_KEYS).agg(
        F.expr("count(DISTINCT row_id) AS messages"),
        F.expr("min(ts) AS first_seen"),
        F.expr("max(ts) AS last_seen"),
        F.expr("min(name) AS name"),
        F.expr("max(confidence) AS confidence"),
    )
