"""Key generation, type conversion, validation and cleaning for previously collected records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threatsift.functions import indicators
from threatsift.functions.levels import analysis_level, nan_to_null
from threatsift.functions.packing import PROPORTION_COLUMNS, unpack_list, unpack_shares
from threatsift.functions.text import clean_text, sanitize
from threatsift.functions.times import parse_stored_time
from threatsift.operators.messages import BASE_COLUMNS, LIST_COLUMNS
from threatsift.operators.ordering import number_rows
from threatsift.operators.scoring import Scorer

_TEXT_COLUMNS = ("message", "channel_name", "affiliated_channel")
_COPIES_PER_TASK = 100_000


def with_record_keys(
    records: DataFrame, copies_per_task: int = _COPIES_PER_TASK
) -> DataFrame:
    """Add a deterministic, content-based ``message_key`` to records that have no id.

    Duplicates are distinguished by a 1-based ``occurrence``. They are counted and then re-expanded
    in chunks, so that even a record with billions of duplicates is spread across many tasks.
    """
    columns = records.columns
    chunks = (
        records.groupBy(*columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("digest", F.sha2(F.to_json(F.struct(*columns)), 256))
        .withColumn(
            "run_start", F.expr(f"explode(sequence(1L, copies, {copies_per_task}L))")
        )
    )
    num_partitions = records.sparkSession.sparkContext.defaultParallelism
    overflow_chunks = chunks.filter(f"copies > {copies_per_task} AND run_start > 1")
    rebalanced = chunks.filter("run_start = 1").union(
        overflow_chunks.repartition(num_partitions, "digest", "run_start")
    )
    occurrence = f"explode(sequence(run_start, least(copies, run_start + {copies_per_task - 1})))"
    return rebalanced.selectExpr("*", f"{occurrence} AS occurrence").selectExpr(
        "concat(digest, '-', occurrence) AS message_key", "occurrence", *columns
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def append_records(
    records: DataFrame, new_records: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Append records, continuing the ``row_id`` sequence. ``order_by`` must be a total order."""
    max_id = records.selectExpr("nvl(max(row_id), 0)").first()[0]
    return union_by_name(
        records, number_rows(new_records, order_by, "row_id", start=max_id + 1)
    )


def conform_schema(records: DataFrame, null_text: str | None = None) -> DataFrame:
    """Add missing base columns as null and sanitize free-text columns into encodable strings.

    If given, ``null_text`` (such as 'nan') replaces null text for tools that expect a placeholder.
    """
    missing_columns = [
        name
        for name in (*BASE_COLUMNS, "affiliated_channel")
        if name not in records.columns
    ]
    conformed = records.withColumns(
        {name: F.lit(None).cast("string") for name in missing_columns}
    )
    sanitized = conformed.withColumns({name: sanitize(name) for name in _TEXT_COLUMNS})
    return (
        sanitized if null_text is None else sanitized.fillna(null_text, _TEXT_COLUMNS)
    )


def dated(records: DataFrame) -> DataFrame:
    """Parse ``date_text`` into ``ts`` and drop the records that fail to parse."""
    return records.withColumn("ts", parse_stored_time("date_text")).filter(
        "ts IS NOT NULL"
    )


def filter_undated(records: DataFrame) -> DataFrame:
    """Return the records with a missing or invalid ``date_text``, which :func:`dated` drops."""
    return records.filter(parse_stored_time("date_text").isNull())


def with_unpacked_lists(records: DataFrame) -> DataFrame:
    """Split the three comma-separated indicator columns into arrays."""
    return records.withColumns({name: unpack_list(name) for name in LIST_COLUMNS})


def typed(records: DataFrame, strict: bool = False) -> DataFrame:
    """Replace the serialized fields with ``ts``, a ``scores`` struct and indicator arrays.

    An invalid date yields a null ``ts``, or fails the job if ``strict`` is set.
    """
    ts = parse_stored_time("date_text")
    if strict:
        ts = F.coalesce(
            ts, F.expr("raise_error('Bad date: ' || coalesce(date_text, 'none'))")
        )
    scores = F.struct(
        *(f"shares.{name}" for name in PROPORTION_COLUMNS),
        nan_to_null("compound").alias("compound"),
    )
    return (
        with_unpacked_lists(records)
        .withColumns({"ts": ts, "shares": unpack_shares("sentiment")})
        .withColumn("scores", scores)
        .drop("date_text", "sentiment", "compound", "shares")
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records with data quality problems that would fail or corrupt an export.

    ``problems`` maps each failed check to the number of invalid entries in the record.
    """

    def count_invalid_entries(
        column: str, is_valid: Callable[[Column], Column]
    ) -> Column:
        return F.size(F.filter(unpack_list(column), lambda entry: ~is_valid(entry)))

    checks = {
        "bad_date": parse_stored_time("date_text").isNull(),
        "no_channel": F.expr("coalesce(channel_name, '') = ''"),
        "bad_score": F.expr("compound IS NULL OR compound NOT BETWEEN -1 AND 1"),
        "bad_url": count_invalid_entries("urls", indicators.is_valid_url),
        "bad_ip": count_invalid_entries("ip_addresses", indicators.is_valid_ip),
        "bad_hash": count_invalid_entries("hashes", indicators.is_valid_hash),
    }
    failure_counts = F.map_from_arrays(
        F.lit(list(checks)), F.array(*(check.cast("long") for check in checks.values()))
    )
    problems = F.map_filter(failure_counts, lambda _, count: count > 0)
    return records.withColumn("problems", problems).filter("size(problems) > 0")


def clean(records: DataFrame, scorer: Scorer) -> DataFrame:
    """Prepare records for analysis.

    Drops records with invalid dates and lowercases channel names. Stored scores and indicator
    lists may come from older tools, so they are recomputed from the text. The output includes
    ``clean_text``, ``threat_level`` and the arrays ``urls``, ``ips`` and ``hashes``.
    """
    scored = scorer(
        dated(conform_schema(records)).drop("sentiment", "compound", *LIST_COLUMNS)
    )
    return scored.withColumns(
        {
            "channel_name": F.lower("channel_name"),
            "clean_text": clean_text("message"),
            "threat_level": analysis_level("compound"),
            **indicators.extract_analysis_iocs("message"),
        }
    )
