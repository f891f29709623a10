"""Run collection, analysis and export in sequence, each reading the previous stage's output."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.levels import HIGH_CONFIDENCE
from threatsift.jobs.analysis import run_analysis
from threatsift.jobs.collection import BATCH_SIZE, run_collection
from threatsift.jobs.export import run_export
from threatsift.operators.crawl import CrawlSettings
from threatsift.operators.scoring import LexiconScorer, Scorer
from threatsift.operators.stix import Producer
from threatsift.sources import folders
from threatsift.sources.output_tables import read_published

log = logging.getLogger(__name__)


def run_workflow(
    fetches: DataFrame,
    links: DataFrame,
    settings: CrawlSettings,
    lexicon: DataFrame,
    stop_words: DataFrame,
    output_dir: str,
    batch_size: int = BATCH_SIZE,
    producer: Producer = Producer(),
    phrase_rules: bool = False,
) -> DataFrame:
    """Run the three stages and return the result of :func:`summarize_channel_outcomes`.

    Each stage writes to a subdirectory of ``output_dir`` named after it. Completed stages are
    skipped, so rerunning after a failure resumes at the failed stage. A fresh run needs a new
    directory.
    """
    spark = fetches.sparkSession
    collection_dir = f"{output_dir}/collection"
    analysis_dir = f"{output_dir}/analysis"
    export_dir = f"{output_dir}/export"

    def build_scorer(security_terms: bool) -> Scorer:
        return partial(
            LexiconScorer(lexicon, security_terms), phrase_rules=phrase_rules
        )

    def collect() -> None:
        security_scorer = build_scorer(security_terms=True)
        run_collection(
            fetches, links, settings, security_scorer, collection_dir, batch_size
        )

    def analyse() -> None:
        # Read only the latest run: a failed collection attempt may have already written batches.
        batches_path = folders.runs(spark, f"{collection_dir}/batches")[-1]
        run_analysis(
            spark,
            batches_path,
            analysis_dir,
            build_scorer(security_terms=False),
            stop_words,
        )

    def export() -> None:
        run_export(
            spark,
            f"{analysis_dir}/dataset",
            f"{analysis_dir}/report",
            export_dir,
            producer,
        )

    for stage_dir, run_stage in (
        (collection_dir, collect),
        (analysis_dir, analyse),
        (export_dir, export),
    ):
        marker_path = f"{stage_dir}/_FINISHED"
        if folders.exists(spark, marker_path):
            log.info("Keeping the finished stage in %s", stage_dir)
        else:
            run_stage()
            folders.create_marker(spark, marker_path)
    return summarize_channel_outcomes(spark, analysis_dir, export_dir)


def summarize_channel_outcomes(
    spark: SparkSession, analysis_dir: str, export_dir: str
) -> DataFrame:
    """Join per-channel analysis metrics with export metrics on the lowercased channel name."""
    objects = read_published(spark, f"{export_dir}/objects")
    export_metrics = objects.groupBy(F.expr("lower(channel_name) AS channel_name")).agg(
        F.expr("count_if(object.type = 'indicator') AS indicators"),
        F.expr(
            f"count_if(object.confidence = {HIGH_CONFIDENCE}) AS confident_indicators"
        ),
        F.expr("count_if(object.type = 'threat-actor') AS actors"),
        F.expr("min(object.first_seen) AS first_seen"),
        F.expr("max(object.last_seen) AS last_seen"),
    )
    channels = read_published(spark, f"{analysis_dir}/channels")
    analysis_metrics = channels.select(
        "channel_name", "messages", "mean_compound", "high", "url_count"
    )
    return analysis_metrics.join(export_metrics, "channel_name")
