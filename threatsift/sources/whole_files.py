"""Read and write small text files, with one row per file.

Batches and reports are read as whole files because each is accepted or skipped as a unit.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName
from threatsift.functions.text import sanitize
from threatsift.sources import folders

# By default, a file stream ignores files more than a week older than the newest it has seen.
MAX_FILE_AGE = "36500d"

# Opening a file takes about as long as parsing this many bytes.
OPEN_COST_BYTES = 64 * 1024

_BINARY_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def read_files(
    spark: SparkSession, path: str, pattern: str, with_empty: bool = False
) -> DataFrame:
    """Recursively read matching files as ``file_name``, ``saved_at`` and ``content`` rows.

    Spark skips zero-byte files; set ``with_empty`` to include them from its file index.
    """
    binary_df = spark.read.load(path, "binaryFile", _BINARY_SCHEMA, **_search(pattern))
    num_partitions = _estimate_partition_count(binary_df)
    files_df = _decode_files(binary_df).coalesce(num_partitions)
    if not with_empty:
        return files_df
    return files_df.union(
        _find_unread_files(binary_df, files_df).selectExpr("file_name", "NULL", "''")
    )


def list_empty_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Return the ``file_name`` of each matching zero-byte file without opening any files."""
    binary_df = spark.read.load(path, "binaryFile", _BINARY_SCHEMA, **_search(pattern))
    return _find_unread_files(
        binary_df,
        _decode_files(binary_df).coalesce(_estimate_partition_count(binary_df)),
    )


def count_input_files(df: DataFrame) -> int:
    """Count a DataFrame's input files using Spark's file index."""
    return len(df._jdf.inputFiles())


def stream_files(
    spark: SparkSession, path: str, pattern: str, max_files_per_trigger: int = 100_000
) -> DataFrame:
    """Stream each matching file once, with the same schema as :func:`read_files`."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE
    )
    binary_df = reader.load(path, "binaryFile", _BINARY_SCHEMA, **_search(pattern))
    return _decode_files(binary_df)


def write_files(
    files_df: DataFrame, folder: str, id_column: str, extension: str | Column
) -> None:
    """Write each row's ``content``, byte for byte, to ``<folder>/<id>.<extension>``.

    Spark's built-in writers cannot set file names or omit the trailing newline, so tasks write
    through Arrow. Writes are idempotent: a retried task overwrites the same files.
    """
    output_path = folders.create_folder(files_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_filesystem(output_path)
        for batch in batches:
            for file_id, suffix, content in zip(*batch.to_pydict().values()):
                path = f"{base_path}/{file_id:d}.{re.sub(r'[^-.\w]', '-', suffix, flags=re.ASCII)}"
                with file_system.open_output_stream(path, compression=None) as file:
                    file.write(content)
            yield batch.select([id_column])

    contents_df = files_df.select(
        id_column, F.lit(extension).alias("ending"), F.expr("binary(content)")
    )
    contents_df.mapInArrow(write_partition, f"{id_column} long").write.format(
        "noop"
    ).mode("append").save()


def resolve_arrow_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve an absolute Spark path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(path, safe=":/@")))


def extract_file_id(id_column: str) -> Column:
    """Extract the ID from a ``file_name`` generated by :func:`write_files`."""
    return (
        F.regexp_extract("file_name", r"(-?\d+)\.\w+\z", 1)
        .cast("long")
        .alias(id_column)
    )


def _search(pattern: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": pattern}


def _estimate_partition_count(binary_df: DataFrame) -> int:
    """Estimate the partition count from input size; Spark would use one per 32 small files."""
    spark = binary_df.sparkSession
    size_bytes = int(binary_df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    num_partitions = (
        size_bytes + OPEN_COST_BYTES * count_input_files(binary_df)
    ) // max_partition_bytes + 1
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _find_unread_files(binary_df: DataFrame, files_df: DataFrame) -> DataFrame:
    return (
        _list_input_files(binary_df)
        .select(_normalize_file_name("value"))
        .join(files_df, "file_name", "anti")
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the paths in Spark's file index as a DataFrame, without serializing them to Python."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(paths, string_encoder).toDF(), spark
    )


def _decode_files(binary_df: DataFrame) -> DataFrame:
    return binary_df.select(
        _normalize_file_name("_metadata.file_path"),
        F.expr("modificationTime AS saved_at"),
        sanitize("content").alias("content"),
    )


def _normalize_file_name(uri: ColumnOrName) -> Column:
    return F.replace(uri, F.lit(":///"), F.lit(":/")).alias("file_name")
