"""Export job: convert the consolidated dataset and a threat report to STIX 2.1 bundles.

Each run publishes a new version of the following in the output directory::

    bundles/        one JSON file per bundle
    objects/        the same objects as a table, each with its channel
    quarantine/     records excluded for a missing or invalid date
"""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.times import parse_stored_time, utc_now
from threatsift.jobs.parallel import run_concurrently
from threatsift.operators import dataset, saved_reports, stix
from threatsift.operators.campaign_graph import CampaignGraph
from threatsift.operators.stix import Producer, Publication
from threatsift.sources import batches, documents, folders, whole_files
from threatsift.sources.output_tables import publish_table
from threatsift.sources.scratch import materialize

OBJECTS_PER_BUNDLE = 2_000


def run_export(
    spark: SparkSession,
    dataset_path: str,
    report_path: str,
    output_dir: str,
    producer: Producer = Producer(),
    published: datetime | None = None,
    objects_per_bundle: int = OBJECTS_PER_BUNDLE,
    campaign_is_source: bool = False,
) -> DataFrame:
    """Export a CSV dataset, taking its description from the latest report at ``report_path``.

    Bundles hold about ``objects_per_bundle`` objects each. For ``campaign_is_source``, see
    :func:`threatsift.operators.stix.build_actors_and_campaigns`. Returns one row per exported
    object.
    """
    records, description = run_concurrently(
        spark,
        partial(_read_keyed_records, spark, dataset_path),
        partial(_read_latest_report_description, spark, report_path),
    )
    publication = Publication(
        published or utc_now(), producer, description, campaign_is_source
    )
    stix_objects = publication.objects(dataset.dated(records), "message_key")
    published_objects, _ = run_concurrently(
        spark,
        partial(publish_table, stix_objects, f"{output_dir}/objects"),
        partial(
            publish_table, dataset.filter_undated(records), f"{output_dir}/quarantine"
        ),
    )
    bundles = publication.bundles(
        published_objects,
        max(1, math.ceil(published_objects.count() / objects_per_bundle)),
    )
    folders.publish_version(
        spark, f"{output_dir}/bundles", partial(documents.write_bundles, bundles)
    )
    return publication.inventory(published_objects)


def export_channel_bundles(
    records: DataFrame,
    output_dir: str,
    chunk_size: int = 100,
    producer: Producer = Producer(),
    published: datetime | None = None,
    one_per_file: bool = False,
) -> DataFrame:
    """Publish small single-channel bundles and return an audit of the written files.

    Every channel produces at least one bundle, so by default bundles are written one per line
    rather than one per file.
    """
    spark = records.sparkSession
    publication = Publication(published or utc_now(), producer)
    bundles = publication.channel_bundles(dataset.dated(records), chunk_size)
    write_bundles = partial(documents.write_bundles, bundles, one_per_file=one_per_file)
    written_bundles = documents.read_bundles(
        spark, folders.publish_version(spark, output_dir, write_bundles)
    )
    return stix.audit_channel_bundles(written_bundles)


def export_campaigns(
    records: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    producer: Producer = Producer(),
    published: datetime | None = None,
    objects_per_bundle: int = OBJECTS_PER_BUNDLE,
) -> DataFrame:
    """Cluster records into campaigns, publish them as bundles, and return their relationships."""
    graph = CampaignGraph(dataset.dated(records), stop_words)
    publication = Publication(published or utc_now(), producer, title="Campaigns")
    bundle_count = max(1, math.ceil(graph.object_count() / objects_per_bundle))
    bundles = publication.bundles(graph.objects(publication), bundle_count)
    folders.publish_version(
        records.sparkSession, output_dir, partial(documents.write_bundles, bundles)
    )
    return graph.relationships


def _read_keyed_records(spark: SparkSession, dataset_path: str) -> DataFrame:
    """Read the dataset and add stable record keys.

    Only quarantined records need the text columns, so they are set to null for all other records.
    """
    is_undated = parse_stored_time("date_text").isNull()
    text_columns = {
        name: F.when(is_undated, F.col(name)) for name in ("message", "sentiment")
    }
    records = batches.read_dataset(spark, dataset_path).withColumns(text_columns)
    return materialize(dataset.with_record_keys(records))


def _read_latest_report_description(
    spark: SparkSession, report_path: str
) -> str | None:
    if not folders.exists(spark, report_path):
        return None
    files = whole_files.read_files(
        spark, folders.resolve_read_path(spark, report_path), documents.FILE_PATTERN
    )
    latest_digest = saved_reports.build_digests(
        saved_reports.get_latest_analysis(files, "file_name")
    ).first()
    return latest_digest.description if latest_digest else None
