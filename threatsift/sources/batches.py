"""Read and write CSV batches and the consolidated CSV dataset.

Batches come from many runs and tools, so each file has its own header and may be malformed. Spark's
CSV reader assumes one schema per folder and cannot detect truncated files, so batches are parsed
with SQL expressions instead. Files that share a known schema use the CSV reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.packing import serialize_scores
from threatsift.functions.times import parse_stored_time
from threatsift.sources import folders, whole_files

# Maps each stored record column to its CSV header, in file order.
HEADERS = {
    "sender_id": "Sender ID",
    "date_text": "Date",
    "message": "Message",
    "sentiment": "Sentiment",
    "compound": "Compound_Sentiment",
    "channel_name": "Channel Name",
    "affiliated_channel": "Affiliated Channel",
    "urls": "URLs",
    "ip_addresses": "IP_Addresses",
    "hashes": "Hashes",
}
RECORD_COLUMNS = tuple(HEADERS)
# Headers of the columns that analysis cannot recompute from the message text.
BASE_HEADERS = ("Message", "Channel Name", "Affiliated Channel", "Date", "Sender ID")

FILE_PATTERN = "*.csv"
NUMBERED_BATCHES = "*_batch_*.csv"
DATASET_FILE = "complete_dataset.csv"

_TYPES = dict.fromkeys(RECORD_COLUMNS, "string") | {"compound": "double"}
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_BYTE_ORDER_MARK = "\ufeff"

# A quote opens a quoted section only at the start of a field. These patterns never backtrack.
_QUOTED = r'"(?>[^"]+|"")*+'
_PLAIN = r"(?>[^,\r\n]+|\r(?!\n|\z))*+"
_FIELD = f'(?:{_QUOTED}"?+)?+{_PLAIN}'
_RECORD = rf"(?![ \t\r]*+(?:\n|\z)){_FIELD}(?:,{_FIELD})*+"
_ENDS_IN_QUOTES = rf"\A(?:{_FIELD},)*+{_QUOTED}\z"
_DECIMAL = r"\A\s*[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"


def parse_files(files_df: DataFrame) -> DataFrame:
    """Replace each file's ``content`` with its parsed ``header``, raw ``records`` and ``status``.

    The status is the first match among empty, open_quote, extra_fields and ok.
    """
    strip_bom_sql = f"trim(LEADING '{_BYTE_ORDER_MARK}' FROM content)"
    # Wrap each step in a single-row explode so Spark does not re-evaluate it for every reference.
    lines_sql = f"regexp_extract_all({strip_bom_sql}, r'{_RECORD}', 0)"
    fields_sql = (
        f"transform(lines, line -> regexp_extract_all(line || ',', r'({_FIELD}),', 1))"
    )
    tokenized_df = files_df.selectExpr(
        "*", f"explode(array({lines_sql})) AS lines"
    ).selectExpr("*", f"explode(array({fields_sql})) AS fields")
    return tokenized_df.selectExpr(
        *files_df.drop("content").columns,
        f"transform(get(fields, 0), field -> {_unquote_sql('field')}) AS header",
        "slice(fields, 2, size(fields)) AS records",
        rf"""CASE WHEN content NOT RLIKE r'(?U)\S' OR size(lines) = 0 THEN 'empty'
                  WHEN element_at(lines, -1) RLIKE r'{_ENDS_IN_QUOTES}' THEN 'open_quote'
                  WHEN exists(fields, record -> size(record) > size(fields[0])) THEN 'extra_fields'
                  ELSE 'ok' END AS status""",
    )


def to_records(parsed_df: DataFrame, keep_files: bool = False) -> DataFrame:
    """Explode files with status ok into records, matching :data:`RECORD_COLUMNS` by header.

    Missing or empty values become null. With ``keep_files``, rows also include the file's
    ``status`` and a zero-based ``record_no``, and a file without usable records yields one row
    with a null ``record_no``.
    """
    passthrough_columns = parsed_df.drop("header", "records", "status").columns
    generator = "posexplode_outer" if keep_files else "posexplode"
    indexes_sql = ", ".join(_header_index_sql(header) for header in HEADERS.values())
    exploded_df = parsed_df.selectExpr(
        "*", f"array({indexes_sql}) AS places"
    ).selectExpr(
        *passthrough_columns,
        "status",
        "places",
        f"{generator}(IF(status = 'ok', records, NULL)) AS (record_no, record)",
    )
    if keep_files:
        passthrough_columns += ["status", "record_no"]
    value_exprs = (
        f"{_unquote_sql(f'get(record, places[{i}])')} AS {name}"
        for i, name in enumerate(HEADERS)
    )
    is_finite = f"compound RLIKE r'{_DECIMAL}' AND abs(try_cast(compound AS DOUBLE)) < double('inf')"
    return exploded_df.selectExpr(*passthrough_columns, *value_exprs).withColumn(
        "compound", F.expr(f"IF({is_finite}, try_cast(compound AS DOUBLE), NULL)")
    )


def audit(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and, if it is ok, its record counts and missing base columns."""
    dates = F.expr(
        f"transform(records, record -> {_unquote_sql('get(record, date_place)')})"
    )
    missing_sql = ", ".join(
        f"IF({_header_index_sql(header)} < 0, '{header}', NULL)"
        for header in BASE_HEADERS
    )
    invalid_dates = F.filter(dates, lambda text: parse_stored_time(text).isNull())
    short_records_sql = "filter(records, record -> size(record) < size(header))"
    metrics = {
        "records": F.expr("bigint(size(records))"),
        "short_records": F.expr(f"bigint(size({short_records_sql}))"),
        "bad_dates": F.size(invalid_dates).cast("long"),
        "missing_columns": F.expr(f"concat_ws(',', {missing_sql})"),
    }
    is_ok = F.expr("status = 'ok'")
    return parsed_df.selectExpr(
        "*", f"{_header_index_sql('Date')} AS date_place"
    ).select(
        *parsed_df.drop("header", "records").columns,
        *(F.when(is_ok, metric).alias(name) for name, metric in metrics.items()),
    )


def is_dataset_file() -> Column:
    """Check if ``file_name`` is part of a consolidated dataset, which duplicates the batches."""
    return F.col("file_name").rlike(
        rf"/(?:dataset/version-\d+|\Q{DATASET_FILE}\E)(?:/[^/]+)?\z"
    )


def batch_files(
    spark: SparkSession,
    path: str,
    pattern: str = FILE_PATTERN,
    with_empty: bool = False,
) -> DataFrame:
    """Recursively read ``file_name`` and ``content`` of matching files, excluding dataset files."""
    files_df = whole_files.read_files(spark, path, pattern, with_empty)
    return files_df.filter(~is_dataset_file()).drop("saved_at")


def stream_batch_files(
    spark: SparkSession, path: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Read :func:`batch_files` as a stream that emits each file once."""
    return (
        whole_files.stream_files(spark, path, pattern)
        .filter(~is_dataset_file())
        .drop("saved_at")
    )


def read_batches(
    spark: SparkSession, path: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Read the records of all valid :func:`batch_files`, each with its ``file_name``."""
    return to_records(parse_files(batch_files(spark, path, pattern)))


def enriched_to_records(enriched_df: DataFrame) -> DataFrame:
    """Project enriched messages to :data:`RECORD_COLUMNS`, serializing scores into one field."""
    if "affiliated_channel" not in enriched_df.columns:
        enriched_df = enriched_df.withColumn(
            "affiliated_channel", F.lit(None).cast("string")
        )
    return enriched_df.withColumn("sentiment", serialize_scores()).select(
        *RECORD_COLUMNS
    )


def write_batches(records: DataFrame, path: str, batch_size: int) -> None:
    """Write CSV files to a new folder, each with a header and at most ``batch_size`` records."""
    if batch_size < 1:
        raise ValueError("A batch must hold at least one record")
    _write_csv(records, path, maxRecordsPerFile=str(batch_size))


def write_dataset(records: DataFrame, path: str) -> None:
    """Write records to a new folder as CSV, rebalanced so each file is sized for one task."""
    _write_csv(records.select(*RECORD_COLUMNS).hint("rebalance"), path)


def read_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a consolidated CSV dataset, which may come from another tool.

    Files may be any size but must share the same header. Columns are matched by name.
    """
    raw_df = _csv_reader(spark).csv(folders.resolve_read_path(spark, path))
    source_columns = set(raw_df.columns)
    exprs = (
        f"`{header}`" if header in source_columns else "NULL"
        for header in HEADERS.values()
    )
    return raw_df.selectExpr(
        *(
            f"try_cast({expr} AS {_TYPES[name]}) AS {name}"
            for name, expr in zip(HEADERS, exprs)
        )
    )


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the records that :func:`write_batches` wrote under ``path``."""
    schema = ", ".join(f"`{header}` {_TYPES[name]}" for name, header in HEADERS.items())
    return _csv_reader(spark).csv(path, schema).toDF(*RECORD_COLUMNS)


def _csv_reader(spark: SparkSession) -> DataFrameReader:
    # Without charToEscapeQuoteEscaping, the parser drops a NUL character that follows a quote.
    return spark.read.options(
        **_DIALECT,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        charToEscapeQuoteEscaping='"',
    )


def _write_csv(records: DataFrame, path: str, **options: str) -> None:
    renamed_df = records.select(*RECORD_COLUMNS).toDF(*HEADERS.values())
    renamed_df.write.options(**_DIALECT, **options, emptyValue="").csv(path)


def _header_index_sql(header: str) -> str:
    """Build SQL for a header's zero-based index in its file, or -1 if it is missing."""
    return f"int(array_position(header, '{header}') - 1)"


def _unquote_sql(field: str) -> str:
    """Build SQL that unquotes a raw CSV field and converts empty values to null."""
    quoted_pattern = r"""r'\A"((?>[^"]+|"")*+)"'"""
    return f"""CASE
        WHEN {field} IN ('', '""') THEN NULL
        WHEN NOT startswith({field}, '"') THEN {field}
        ELSE replace(regexp_extract({field}, {quoted_pattern}, 1), '""', '"')
            || regexp_replace({field}, {quoted_pattern}, '') END"""
