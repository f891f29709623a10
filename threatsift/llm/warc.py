"""Read and write WARC files (ISO 28500), and derive metadata and plain-text records from responses.

Each record is a row with a ``header`` (the version line and named fields, without the trailing
blank line) and a ``block`` (the content bytes). Deriving records is a projection with no shuffle.
"""

from __future__ import annotations

import gzip
import io
import posixpath
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.llm.arrays import SLICE_BYTES
from threatsift.llm.expressions import let
from threatsift.llm.web_pages import MAX_BODY_BYTES, PAGE_SCHEMA, read_page
from threatsift.sources import folders
from threatsift.sources.whole_files import resolve_arrow_filesystem

WHOLE_FILE_BYTES = 64 << 20

_LINE_END = "\r\n"
_BLANK_LINE = "\r\n\r\n"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
# Base32 alphabets used by Spark's conv() and by RFC 4648, respectively.
_RADIX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,10})\s*$", re.IGNORECASE | re.MULTILINE
)
_MAX_ROW_BYTES = (1 << 31) - 1
_MAX_VERSION_BYTES = 1024
_GZIP_LEVEL = 6
_READ_COLUMNS = {
    "file": pa.string(),
    "header": pa.string(),
    "block": pa.binary(),
    "problem": pa.string(),
}


def field(header: Column, name: str) -> Column:
    """Extract the first non-empty value of a WARC or HTTP field (case-insensitive), or null."""
    pattern = F.lit(rf"(?i)\n{name}:[ \t]*+([^\r\n]*[^\s])")
    return F.get(F.regexp_extract_all(header, pattern, 1), 0)


def fields(header: Column) -> Column:
    """Parse a header into ordered ``(name, value)`` structs, unfolding continuation lines."""

    def parse_line(line: Column) -> Column:
        name = F.substring_index(line, ":", 1)
        value = F.btrim(F.substr(line, F.length(name) + 2), F.lit(" \t\r"))
        return F.struct(name.alias("name"), value.alias("value"))

    lines = F.split(F.regexp_replace(header, r"\r?\n[ \t]+", " "), "\n")
    return F.transform(
        F.filter(lines, lambda line, i: (i > 0) & line.contains(":")), parse_line
    )


def digest(data: Column) -> Column:
    """Compute a SHA-1 digest in the usual WARC format: ``sha1:`` plus 32 Base32 characters."""

    def to_base32(hex_digest: Column) -> Column:
        parts = (
            F.conv(hex_digest.substr(start, 10), 16, 32) for start in range(1, 40, 10)
        )
        padded = F.concat(*(F.lpad(part, 8, "0") for part in parts))
        return F.concat(
            F.lit("sha1:"), F.translate(padded, _RADIX_DIGITS, _BASE32_DIGITS)
        )

    return let(F.sha1(data), to_base32)


def record_id(name: Column) -> Column:
    """Build a deterministic record id (UUIDv5) from ``name``, so ids are stable across reruns."""

    def to_urn(hex_digest: Column) -> Column:
        variant = F.translate(hex_digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
        parts = [
            hex_digest.substr(*span)
            for span in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
        ]
        return F.format_string(
            "<urn:uuid:%s-%s-5%s-%s%s-%s>", *parts[:3], variant, *parts[3:]
        )

    return let(
        F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary"))), to_urn
    )


def make_header(header_fields: Mapping[str, Column], block: Column) -> Column:
    """Build a WARC header from the fields and the block's ``Content-Length``, omitting nulls."""
    lines = (
        F.concat(
            F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]", " ")
        )
        for name, value in {**header_fields, "Content-Length": F.length(block)}.items()
    )
    return F.concat_ws(_LINE_END, F.lit("WARC/1.1"), *lines)


def derive_records(
    records: DataFrame, max_body_bytes: int = MAX_BODY_BYTES
) -> DataFrame:
    """Derive a ``metadata`` record for each response, plus a ``conversion`` record if it has text.

    Both reference the response in ``WARC-Refers-To``, and the metadata record references the
    conversion in ``WARC-Concurrent-To``. The metadata's JSON block contains all WARC and HTTP fields
    of the response (including the declared digests), the computed digests, the title and the links.
    The main fields of each new ``header`` are also returned as columns.

    Non-response records and records with a null header are skipped. An unparseable response,
    including one with a null or empty block, produces only a metadata record with the error in
    ``problem``. An empty page produces an empty conversion. A missing response id is derived from
    the content, and a missing date defaults to the Unix epoch. Rows are not deduplicated, extra
    columns are ignored, and empty input produces empty output.

    Conversion text is never truncated. To guard against decompression bombs, a body that
    decompresses to more than ``max_body_bytes`` is reported in ``problem``, as is a truncated body.
    """
    header = F.col("header")
    block = F.col("block")
    http_header = F.col("head")
    responses = records.filter(
        F.lower(field(header, "WARC-Type")) == "response"
    ).select("header", F.nvl(block.cast("binary"), F.lit(b"")).alias("block"))
    # Latin-1 decodes each byte to one character, so string lengths equal byte lengths in the block.
    http_header_pattern = r"\AHTTP/[^\n]*+\n(?:[^\r\n][^\n]*+\n)*+\r?\n"
    split_responses = responses.withColumn(
        "head", F.regexp_extract(F.decode(block, "ISO-8859-1"), http_header_pattern, 0)
    ).withColumn("body", F.expr("IF(head = '', NULL, substr(block, length(head) + 1))"))
    encodings = (
        field(http_header, f"{prefix}-Encoding") for prefix in ("Content", "Transfer")
    )
    fallback_id = record_id(F.concat(header, F.sha1(block)))
    read_pages = _make_page_udf(max_body_bytes)
    parsed = split_responses.select(
        "header",
        "head",
        F.nvl(field(header, "WARC-Record-ID"), fallback_id).alias("refers_to"),
        field(header, "WARC-Target-URI").alias("target_uri"),
        F.nvl(field(header, "WARC-Date"), F.lit(_UNKNOWN_DATE)).alias("date"),
        digest(block).alias("source_block_digest"),
        digest(F.col("body")).alias("source_payload_digest"),
        read_pages(
            "body", field(http_header, "Content-Type"), F.concat_ws(",", *encodings)
        ).alias("page"),
    )
    source_cols = (
        "refers_to",
        "target_uri",
        "date",
        "source_block_digest",
        "source_payload_digest",
    )
    derived = parsed.select(*source_cols, F.inline(_build_derived_records())).filter(
        block.isNotNull()
    )
    field_to_column = {
        "WARC-Type": "warc_type",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "target_uri",
        "WARC-Refers-To": "refers_to",
        "WARC-Concurrent-To": "concurrent_to",
        "WARC-Block-Digest": "block_digest",
        "Content-Type": "content_type",
    }
    new_header = make_header(
        {name: F.col(column) for name, column in field_to_column.items()}, block
    )
    return derived.withColumn("block_digest", digest(block)).select(
        *field_to_column.values(), *source_cols[3:], new_header.alias("header"), "block"
    )


def _build_derived_records() -> Column:
    header = F.col("header")
    http_header = F.col("head")
    page = F.col("page")

    def derive_id(warc_type: str) -> Column:
        return record_id(F.concat("refers_to", F.lit(f"#{warc_type}")))

    def build_record(
        warc_type: str, content_type: str, content: Column, concurrent_to: Column
    ) -> Column:
        return F.struct(
            F.lit(warc_type).alias("warc_type"),
            derive_id(warc_type).alias("record_id"),
            concurrent_to.cast("string").alias("concurrent_to"),
            F.lit(content_type).alias("content_type"),
            content.cast("binary").alias("block"),
        )

    metadata = F.struct(
        "refers_to",
        fields(header).alias("warc_fields"),
        F.regexp_extract(http_header, r"\A\S+ +(\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        fields(http_header).alias("http_fields"),
        F.col("source_block_digest").alias("block_digest"),
        F.col("source_payload_digest").alias("payload_digest"),
        *(page[name].alias(name) for name in ("title", "links", "problem")),
    )
    conversion_id = F.when(page["text"].isNotNull(), derive_id("conversion"))
    return F.array(
        build_record(
            "metadata", "application/json", F.to_json(metadata), conversion_id
        ),
        build_record(
            "conversion", "text/plain; charset=utf-8", page["text"], F.lit(None)
        ),
    )


def _make_page_udf(max_bytes: int) -> Callable[..., Column]:
    @F.arrow_udf(PAGE_SCHEMA)
    def read_pages(
        bodies: pa.Array, content_types: pa.Array, encodings: pa.Array
    ) -> pa.Array:
        str_type = pa.string()
        page_type = pa.struct(
            {
                "title": str_type,
                "links": pa.list_(str_type),
                "text": str_type,
                "problem": str_type,
            }
        )
        responses = zip(
            bodies.to_pylist(), content_types.to_pylist(), encodings.to_pylist()
        )
        return pa.array(
            [read_page(*response, max_bytes) for response in responses], page_type
        )

    return read_pages


def write_archives(records: DataFrame, path: str, compress: bool = True) -> None:
    """Write records as WARC files, one per non-empty partition, to a directory that must not exist.

    With ``compress``, each record is a separate gzip member, allowing random access through an
    index. Records with a null header are skipped, and a null block is written as empty. The
    directory is published only when all files are complete, and must be on an Arrow-supported
    file system.
    """
    spark = records.sparkSession
    separator = F.lit(_BLANK_LINE.encode())
    if folders.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    block = F.nvl(F.col("block").cast("binary"), F.lit(b""))
    record_bytes = F.concat(F.col("header").cast("binary"), separator, block, separator)
    serialized = records.filter("header IS NOT NULL").select(
        record_bytes.alias("record")
    )

    def write_partitions(staging_dir: str) -> None:
        write = partial(
            _write_file,
            folder=folders.create_folder(spark, staging_dir),
            compress=compress,
        )
        serialized.mapInArrow(write, "file string").write.format("noop").mode(
            "append"
        ).save()

    parent, name = posixpath.split(path.rstrip("/"))
    folders.write_once(spark, parent or ".", name, write_partitions)


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, compress: bool
) -> Iterator[pa.RecordBatch]:
    """Write to a hidden per-attempt file and rename it, so task retries leave one complete file."""
    records = (record.as_py() for batch in batches for record in batch["record"])
    if (first_record := next(records, None)) is None:
        return
    (file_system, base_dir), task = resolve_arrow_filesystem(folder), TaskContext.get()
    temp_path = f"{base_dir}/_attempt-{task.taskAttemptId()}"
    with file_system.open_output_stream(
        temp_path, None, buffer_size=SLICE_BYTES
    ) as file:
        for record in chain([first_record], records):
            file.write(
                gzip.compress(record, _GZIP_LEVEL, mtime=0) if compress else record
            )
    file_name = f"part-{task.partitionId():05d}.{'warc.gz' if compress else 'warc'}"
    file_system.move(temp_path, f"{base_dir}/{file_name}")
    yield pa.record_batch({"file": [file_name]})


def read_archives(
    spark: SparkSession, path: str, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Read records from plain or gzipped WARC files of any size, with the source path in ``file``.

    A corrupt file yields the records before the corruption, then a row with only ``file`` and
    ``problem`` set. Spark loads files of up to ``whole_file_bytes`` into memory. Larger files are
    streamed record by record and must be on an Arrow-supported file system.
    """
    files = spark.read.format("binaryFile").load(path)
    is_small = f"length <= {whole_file_bytes}"
    small_files = files.filter(is_small).select("path", "content")
    large_files = files.filter(f"NOT {is_small}").selectExpr("path", "binary(NULL)")
    schema = "file string, header string, block binary, problem string"
    return small_files.union(large_files).mapInArrow(_split_files, schema)


def _split_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(_READ_COLUMNS)
    rows = []
    buffered_bytes = 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            with _open_stream(path, content) as file:
                for row in _split_file(file):
                    rows.append({"file": path, **row})
                    buffered_bytes += sum(map(len, row.values()))
                    if buffered_bytes > SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _open_stream(path: str, content: pa.BinaryScalar) -> pa.NativeFile:
    if content.is_valid:
        return pa.BufferReader(content.as_buffer())
    file_system, resolved_path = resolve_arrow_filesystem(path)
    return file_system.open_input_stream(resolved_path, None, buffer_size=SLICE_BYTES)


def _split_file(file: pa.NativeFile) -> Iterator[dict]:
    stream = io.BufferedReader(file)
    if stream.peek(2).startswith(b"\x1f\x8b"):
        stream = gzip.GzipFile(fileobj=stream)
    try:
        for version in filter(
            bytes.strip, iter(partial(stream.readline, _MAX_VERSION_BYTES), b"")
        ):
            if not version.startswith(b"WARC/"):
                raise ValueError("no record starts here")
            lines = [version]
            while (line := stream.readline()).rstrip(b"\r\n"):
                lines.append(line)
            header = b"".join(lines).rstrip(b"\r\n")
            if not (length_match := _CONTENT_LENGTH.search(header)):
                raise ValueError("a record has no length")
            if int(length_match[1]) > _MAX_ROW_BYTES:
                raise ValueError("a record claims to be larger than a row can be")
            if len(block := stream.read(int(length_match[1]))) < int(length_match[1]):
                raise ValueError("the last record is cut short")
            yield {"header": header.decode("utf-8", "replace"), "block": block}
    except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"problem": str(error)}
