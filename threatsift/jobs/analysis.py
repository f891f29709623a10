"""Analysis job: load CSV batches, clean, rescore and cluster them, and save the reports.

Each run publishes a new version of the following in the output directory::

    dataset/        the consolidated CSV dataset, before cleaning
    skipped/        unreadable files and the reason each was skipped
    report/         the JSON threat report
    timeline/       message count and mean sentiment per day
    channels/       per-channel metrics
    clusters/       cluster sizes

:func:`publish_messages` publishes ``messages/`` (each message with its threat level and cluster)
along with ``skipped/`` and ``clusters/``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.times import as_utc, utc_now
from threatsift.jobs.parallel import run_concurrently
from threatsift.operators import dataset, dates, reports
from threatsift.operators.clustering import NOISE, Corpus
from threatsift.operators.scoring import Scorer
from threatsift.sources import batches, documents, folders, whole_files
from threatsift.sources.output_tables import publish_table
from threatsift.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

log = logging.getLogger(__name__)

_LARGE_FILE_RECORD_THRESHOLD = 10_000


class NoReadableInputError(RuntimeError):
    """Raised when the analysis finds no readable input."""


@dataclass(frozen=True)
class _LoadResult:
    """Loaded records with a ``row_id``, plus input row and file counts."""

    records: DataFrame
    rows: int
    files_read: int
    files_skipped: int


def run_analysis(
    spark: SparkSession,
    batches_path: str,
    output_dir: str,
    scorer: Scorer,
    stop_words: DataFrame,
    fallback_dataset: str | None = None,
    generated_at: datetime | None = None,
    batch_pattern: str = batches.FILE_PATTERN,
) -> DataFrame:
    """Analyse all batches at or under ``batches_path`` and return one row of summary metrics.

    Batch files are those matching ``batch_pattern``, excluding any consolidated dataset.
    Unreadable files are skipped and reported; the job fails only if no file is readable. If there
    are no batches, it reads ``fallback_dataset``, which defaults to the dataset stored alongside
    the batches, then to the one this job last saved. If no record has a valid date, both the
    result and the report are empty.
    """
    load_result = _load(
        spark, batches_path, batch_pattern, output_dir, fallback_dataset
    )
    write_dataset = partial(batches.write_dataset, load_result.records)
    _, summary, cluster_sizes = run_concurrently(
        spark,
        lambda: folders.publish_version(spark, f"{output_dir}/dataset", write_dataset),
        lambda: _save_reports(
            load_result, scorer, output_dir, generated_at or utc_now()
        ),
        lambda: _save_clusters(load_result.records, stop_words, output_dir),
    )
    campaign_stats = cluster_sizes.filter("NOT is_noise").selectExpr(
        "struct(count(*) AS count, nvl(max(messages), 0) AS largest)"
    )
    return summary.withColumn("campaigns", campaign_stats.scalar()).selectExpr(
        f"{load_result.files_read}L AS files_read",
        f"{load_result.files_skipped}L AS files_skipped",
        f"{load_result.rows}L AS rows_loaded",
        f"{load_result.rows}L - total_messages AS rows_dropped",
        *summary.columns,
        "campaigns.count AS clusters",
        "campaigns.largest AS largest_cluster",
    )


def publish_messages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    scorer: Scorer,
    stop_words: DataFrame,
    batch_pattern: str = batches.FILE_PATTERN,
) -> DataFrame:
    """Publish and return every dated message with its scores, ``cluster`` and ``cluster_size``.

    Input is resolved as in :func:`run_analysis`. The ``message_key`` and cluster ids are derived
    from record content, so they are deterministic across reruns on the same input.
    """
    records = _load(spark, input_dir, batch_pattern, output_dir).records
    keyed = dataset.with_record_keys(
        dataset.dated(records).select(*batches.RECORD_COLUMNS)
    )
    indexed = materialize(_with_row_id(keyed))
    corpus = Corpus(indexed, stop_words)
    clusters = materialize(corpus.clusters_by_content())
    sizes = publish_table(corpus.cluster_sizes(clusters), f"{output_dir}/clusters")
    clusters_with_size = clusters.join(
        sizes.selectExpr("cluster", "messages AS cluster_size"), "cluster"
    )
    labelled = dataset.clean(indexed, scorer).join(
        corpus.label_rows(clusters_with_size), "row_id", "left"
    )
    analysed = labelled.selectExpr(
        *(
            "message_key",
            "ts",
            "sender_id",
            "channel_name",
            "message",
            "compound",
            "threat_level",
        ),
        *("urls", "ips", "hashes", f"nvl(cluster, {NOISE}) AS cluster", "cluster_size"),
    )
    return publish_table(analysed, f"{output_dir}/messages")


def repair_dates(
    records: DataFrame, output_dir: str, month_first: bool = True
) -> DataFrame:
    """Publish records with normalized dates to ``dataset/`` and unparseable ones to ``quarantine/``.

    Returns every record with its ``date_form``, ``is_ambiguous``, ``ts`` and ``repaired_text``.
    """
    spark = records.sparkSession
    parsed, metrics = materialize_with_metrics(
        dates.with_parsed_dates(records, month_first),
        unreadable=F.expr("count_if(ts IS NULL)"),
    )
    repaired = parsed.filter("ts IS NOT NULL").withColumn(
        "date_text", F.col("repaired_text")
    )
    unparseable = parsed.filter("ts IS NULL").select(*records.columns)
    write_dataset = partial(batches.write_dataset, repaired)
    run_concurrently(
        spark,
        lambda: folders.publish_version(spark, f"{output_dir}/dataset", write_dataset),
        lambda: publish_table(unparseable, f"{output_dir}/quarantine"),
    )
    log_undated(metrics["unreadable"])
    return parsed


def log_undated(count: int) -> None:
    """Log the number of records dropped for lacking a valid date, as a warning if nonzero."""
    level = logging.WARNING if count else logging.INFO
    log.log(level, "Dropped %d records without a usable date", count)


def save_threat_report(
    channel_totals: DataFrame,
    top_threats: DataFrame,
    folder: str,
    generated_at: datetime,
) -> str:
    """Publish the JSON threat report of channel totals and top threats, and return its path."""
    timestamp = as_utc(generated_at).strftime("%Y-%m-%d %H:%M:%S")
    report = reports.threat_report(channel_totals, top_threats, timestamp)
    return folders.publish_version(
        channel_totals.sparkSession, folder, partial(documents.write_report, report)
    )


def compact_batches(
    spark: SparkSession,
    batches_path: str,
    dataset_dir: str,
    batch_pattern: str = batches.FILE_PATTERN,
) -> DataFrame:
    """Compact all batches into a Parquet dataset that replaces the previous version.

    Records are keyed but not cleaned. Batch files are those matching ``batch_pattern``, excluding
    any consolidated dataset.
    """
    records = batches.read_batches(spark, batches_path, batch_pattern).drop("file_name")
    return publish_table(dataset.with_record_keys(records), dataset_dir)


def _load(
    spark: SparkSession,
    path: str,
    pattern: str,
    output_dir: str,
    fallback_path: str | None = None,
) -> _LoadResult:
    """Load the batches, falling back to the consolidated dataset only if there are none."""
    default_paths = (
        f"{path}/{batches.DATASET_FILE}",
        f"{path}/dataset",
        f"{output_dir}/dataset",
    )
    candidates = [fallback_path] if fallback_path else default_paths
    dataset_path = next(
        (candidate for candidate in candidates if folders.exists(spark, candidate)),
        None,
    )
    if folders.exists(spark, path):
        files = batches.batch_files(spark, path, pattern, with_empty=True)
        if fallback_path:
            path_with_slash = F.concat("file_name", F.lit("/"))
            files = files.filter(
                ~path_with_slash.startswith(f"{folders.to_uri(spark, fallback_path)}/")
            )
        load_result = _load_batches(files, f"{output_dir}/skipped")
        if load_result.files_read:
            return load_result
    if dataset_path is None:
        raise NoReadableInputError(
            f"There is no batch at {path}, and no dataset at {candidates[-1]}"
        )
    records = batches.read_dataset(spark, dataset_path)
    return _LoadResult(
        *materialize_with_count(_with_row_id(records)),
        whole_files.count_input_files(records),
        0,
    )


def _load_batches(files: DataFrame, skipped_dir: str) -> _LoadResult:
    """Parse the batch files in a single pass and list the unreadable ones in ``skipped_dir``."""
    parsed, metrics = materialize_with_metrics(
        _with_row_id(batches.to_records(batches.parse_files(files), keep_files=True)),
        rows=F.count("record_no"),
        files_read=F.expr("count_if(status = 'ok' AND nvl(record_no, 0) = 0)"),
        files_skipped=F.expr("count_if(status != 'ok')"),
        has_huge_file=F.expr(f"bool_or(record_no >= {_LARGE_FILE_RECORD_THRESHOLD})"),
    )
    publish_table(
        parsed.filter("status != 'ok'").select("file_name", "status"), skipped_dir
    )
    if metrics["files_skipped"]:
        log.warning(
            "Skipped %d unreadable files; see %s", metrics["files_skipped"], skipped_dir
        )
        if not metrics["files_read"]:
            raise NoReadableInputError(
                f"None of the batch files is readable; see {skipped_dir}"
            )
    records = parsed.filter("record_no IS NOT NULL").select(
        "row_id", *batches.RECORD_COLUMNS
    )
    if metrics.pop("has_huge_file"):
        # A large file is parsed by one task; rebalance to avoid skew in the costlier later stages.
        records = materialize(records.hint("rebalance", "row_id"))
    return _LoadResult(records, **metrics)


def _save_reports(
    load_result: _LoadResult, scorer: Scorer, output_dir: str, generated_at: datetime
) -> DataFrame:
    cleaned = dataset.clean(load_result.records, scorer)
    facts, metrics = materialize_with_metrics(
        reports.select_report_columns(cleaned),
        kept=F.count("*"),
        worst=F.min("compound"),
    )
    log_undated(load_result.rows - metrics["kept"])
    channel_totals = publish_table(
        reports.channel_totals(facts), f"{output_dir}/channels"
    )
    daily_stats = reports.build_daily_timeline(facts).select(
        "day", "messages", "mean_compound"
    )
    timeline = publish_table(daily_stats, f"{output_dir}/timeline")
    top_threats = reports.top_threats(facts, load_result.records)
    save_threat_report(
        channel_totals, top_threats, f"{output_dir}/report", generated_at
    )
    return (
        reports.compute_summary_metrics(channel_totals)
        .filter("total_messages > 0")
        .withColumns(
            {
                "worst_compound": F.lit(metrics["worst"]).cast("double"),
                "timeline_days": timeline.agg(F.count("*")).scalar(),
            }
        )
    )


def _save_clusters(
    records: DataFrame, stop_words: DataFrame, output_dir: str
) -> DataFrame:
    corpus = Corpus(dataset.dated(records), stop_words)
    return publish_table(
        corpus.cluster_sizes(corpus.clusters()), f"{output_dir}/clusters"
    )


def _with_row_id(records: DataFrame) -> DataFrame:
    return records.withColumn("row_id", F.monotonically_increasing_id())
