"""Campaign tracking job: recluster messages while keeping campaign ids stable across runs.

Each run atomically adds a subdirectory to the state directory::

    run-N/registry/     each campaign's status in this run, plus previously retired campaigns
    run-N/members/      each message's campaign id, or null if unassigned
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threatsift.jobs.parallel import run_concurrently
from threatsift.operators import lineage
from threatsift.operators.clustering import Corpus
from threatsift.operators.groups import HotKeys
from threatsift.sources import folders
from threatsift.sources.scratch import materialize, materialize_with_count

# Each run has its own id range, so ids are never reused and identify the run that created them.
IDS_PER_RUN = 10**12

_SCHEMAS = {
    "registry": """campaign_id long, previous_id long, status string, messages long,
        new_messages long, parents string""",
    "members": "row_id long, campaign_id long",
}


def track_campaigns(
    messages: DataFrame, stop_words: DataFrame, state_dir: str
) -> DataFrame:
    """Cluster ``(row_id, message)`` rows, match them to the last run, and return the new registry.

    Each message's ``row_id`` must be stable across runs. Noise and messages with no vocabulary
    terms are not assigned to a campaign. The first run uses its cluster ids as campaign ids.
    """
    spark = messages.sparkSession
    corpus = Corpus(messages, stop_words)
    clusters = corpus.clusters().join(
        corpus.vectors.filter("size(terms) > 0"), "id", "left_semi"
    )
    clustered, row_count = materialize_with_count(corpus.label_rows(clusters, "left"))
    last_run = max(map(folders.number_of, folders.runs(spark, state_dir)), default=0)
    previous_members = members(spark, state_dir)
    matches = materialize(
        lineage.match_clusters_to_campaigns(
            clustered, previous_members, IDS_PER_RUN * last_run
        )
    )

    previous_registry = registry(spark, state_dir)
    campaign_ids = matches.select("cluster", "campaign_id").dropna()
    labelled = HotKeys.of(clustered, row_count, "cluster").join(
        clustered, campaign_ids, ["cluster"], "left"
    )
    retired = previous_registry.filter(
        previous_registry["status"].isin(*lineage.RETIRED_STATUSES)
    )
    new_registry = matches.drop("cluster").unionByName(retired)

    def write_run(path: str) -> None:
        run_concurrently(
            spark,
            lambda: new_registry.write.parquet(f"{path}/registry"),
            lambda: labelled.select("row_id", "campaign_id").write.parquet(
                f"{path}/members"
            ),
        )

    folders.append(spark, state_dir, write_run)
    return registry(spark, state_dir)


def registry(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return all campaigns, including retired ones, as of the last completed run."""
    return _last(spark, state_dir, "registry")


def members(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return the ``campaign_id`` of each ``row_id`` in the last completed run."""
    return _last(spark, state_dir, "members")


def _last(spark: SparkSession, state_dir: str, table: str) -> DataFrame:
    if run_dirs := folders.runs(spark, state_dir):
        return spark.read.schema(_SCHEMAS[table]).parquet(f"{run_dirs[-1]}/{table}")
    return spark.createDataFrame([], _SCHEMAS[table]).limit(0)
