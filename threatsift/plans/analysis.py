"""Analysis queries that clean the stored dataset and build reports from it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.indicators import extract_analysis_iocs
from threatsift.functions.text import clean_text
from threatsift.jobs import analysis
from threatsift.jobs.workflow import run_workflow
from threatsift.operators import dataset, reports
from threatsift.plans.inputs import Inputs
from threatsift.sources import batches, documents
from threatsift.sources.scratch import materialize

_LISTS = ("urls", "ips", "hashes")


def processor_iocs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each stored message's full URLs, IP candidates and hashes, space-delimited."""
    iocs_df = (
        Inputs(spark, data_dir).stored().withColumns(extract_analysis_iocs("message"))
    )
    return iocs_df.select("row_id", *_join_array_columns())


def clean_message_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip links and punctuation from stored messages to get the text used for clustering."""
    return (
        Inputs(spark, data_dir)
        .stored()
        .select("row_id", clean_text("message").alias("clean_text"))
    )


def clean_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute stored scores, threat levels and IOCs; drop undated rows and log their count."""
    inputs = Inputs(spark, data_dir)
    analysis.log_undated(
        dataset.filter_undated(inputs.table("stored_messages")).count()
    )
    return inputs.cleaned().select(
        "row_id",
        "ts",
        "sender_id",
        "channel_name",
        "clean_text",
        "compound",
        "threat_level",
        *_join_array_columns(),
    )


def threat_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of totals, dates, threat levels, IOC counts and top channels."""
    return reports.build_overview(
        materialize(reports.channel_totals(_load_report_facts(spark, data_dir)))
    )


def threat_report(
    spark: SparkSession, data_dir: str, generated_at: datetime = datetime(2025, 1, 2)
) -> DataFrame:
    """Write the nested JSON threat report, then read it back and return its flattened values."""
    inputs = Inputs(spark, data_dir)
    facts_df = materialize(_load_report_facts(spark, data_dir))
    channels_df = reports.channel_totals(facts_df)
    threats_df = reports.top_threats(facts_df, inputs.table("stored_messages"))
    path = analysis.save_threat_report(
        channels_df, threats_df, inputs.output("report"), generated_at
    )
    return reports.flatten_report(documents.read_report(spark, path))


def channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all channels by message count, including mean sentiment and IOC totals."""
    ranked_df = reports.rank_channels(
        reports.channel_totals(_load_report_facts(spark, data_dir))
    )
    return ranked_df.select(
        "channel_name",
        "rank",
        "messages",
        "mean_compound",
        "url_count",
        "ip_count",
        "hash_count",
    )


def top_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment, threat levels, IOCs and active period for the ten most active channels."""
    return reports.top_channels(
        reports.channel_totals(_load_report_facts(spark, data_dir))
    )


def threat_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by threat level, one row per level."""
    return reports.count_by_threat_level(_load_report_facts(spark, data_dir))


def top_threats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five high-threat messages with the lowest sentiment scores, with their IOCs."""
    stored_df = Inputs(spark, data_dir).table("stored_messages")
    return reports.top_threats(_load_report_facts(spark, data_dir), stored_df).select(
        "rank",
        "row_id",
        "message",
        "channel",
        "date_text",
        "sentiment_score",
        *_join_array_columns(),
    )


def daily_sentiment_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count and mean sentiment per day."""
    return reports.build_daily_timeline(_load_report_facts(spark, data_dir)).select(
        "day", "messages", "mean_compound"
    )


def monthly_threat_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up threat levels and IOCs by channel and month, with subtotals and a grand total."""
    return reports.build_monthly_rollup(_load_report_facts(spark, data_dir))


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of stored scores per channel to evaluate the thresholds."""
    return reports.compute_score_quantiles(
        Inputs(spark, data_dir).table("stored_messages")
    )


def process_batches_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis job on the batch files and return its summary metrics."""
    inputs = Inputs(spark, data_dir)
    return analysis.run_analysis(
        spark,
        inputs.batch_folder(),
        inputs.output("analysis"),
        inputs.base_scorer(),
        inputs.table("stop_words"),
    )


def publish_analysed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyse the batch and dataset files and publish messages with threat level and cluster."""
    inputs = Inputs(spark, data_dir)
    basename = F.substring_index("file_name", "/", -1)
    input_dir = inputs.unpacked(
        inputs.table("batch_files", spread=True), "file_id", basename
    )
    batches.write_dataset(
        inputs.table("stored_messages"), f"{input_dir}/{batches.DATASET_FILE}"
    )
    scorer = inputs.base_scorer()
    stop_words = inputs.table("stop_words")
    published_df = analysis.publish_messages(
        spark,
        input_dir,
        inputs.output("analysis"),
        scorer,
        stop_words,
        batches.NUMBERED_BATCHES,
    )
    return published_df.withColumns({name: F.array_join(name, " ") for name in _LISTS})


def collect_analyse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run collection, analysis and export in order and return each stage's results per channel."""
    inputs = Inputs(spark, data_dir)
    return run_workflow(
        inputs.table("raw_messages"),
        inputs.table("initial_links"),
        inputs.crawl_settings(),
        inputs.table("lexicon"),
        inputs.table("stop_words"),
        inputs.output("workflow"),
    )


def _load_report_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.select_report_columns(Inputs(spark, data_dir).cleaned())


def _join_array_columns() -> list[Column]:
    return [F.array_join(name, " ").alias(name) for name in _LISTS]
