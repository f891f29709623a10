"""Read message streams and run queries with an available-now or processing-time trigger."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from threatsift.sources import folders, scratch
from threatsift.sources.tables import SCHEMAS
from threatsift.sources.whole_files import MAX_FILE_AGE, OPEN_COST_BYTES

HOURLY = "1 hour"

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class OutputOwnershipError(RuntimeError):
    """Raised when an output directory belongs to a stream with a different checkpoint."""


def stream_messages(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    max_files_per_trigger: int = 10_000,
) -> DataFrame:
    """Stream fetched messages from files in a directory or matching a glob."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=max_files_per_trigger, maxFileAge=MAX_FILE_AGE
    )
    return reader.load(path, file_format, SCHEMAS["raw_messages"])


def run_stream(
    stream_df: DataFrame,
    output_dir: str,
    commit_batch: Callable[[DataFrame, int], object],
    interval: str | None = None,
    shares_output: bool = False,
) -> None:
    """Call ``commit_batch`` with each micro-batch's new or updated rows and its batch ID.

    Without an ``interval``, return once all available input is processed. With one, such as
    :data:`HOURLY`, run indefinitely. After a failure, ``commit_batch`` may receive a batch again.

    A new checkpoint restarts batch IDs at 0, so its batches would be mistaken for replays of those
    already in ``output_dir``. In that case, :class:`OutputOwnershipError` is raised before anything
    is written. Set ``shares_output`` to skip this check if ``commit_batch`` distinguishes writers.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not shares_output:
            _claim_output_dir(batch_df.sparkSession, output_dir, stream_id(batch_df))
        with scratch.scope(batch_df.sparkSession):
            commit_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/_progress")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with _stream_defaults(stream_df.sparkSession):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def stream_id(batch_df: DataFrame) -> str:
    """Return the query ID from within ``foreachBatch``. It is stable for a given checkpoint."""
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    if query_id is None:
        raise RuntimeError(
            "This is not a stream's thread; is PYSPARK_PIN_THREAD turned off?"
        )
    return query_id


def replay_batch(batch_df: DataFrame) -> None:
    """Evaluate an already written micro-batch, since Spark only commits state once it has run."""
    batch_df.write.format("noop").mode("append").save()


def _claim_output_dir(spark: SparkSession, output_dir: str, query_id: str) -> None:
    owners = folders.list_children(spark, f"{output_dir}/_owner")
    if not owners:
        folders.create_marker(spark, f"{output_dir}/_owner/{query_id}")
    elif owners != [query_id]:
        raise OutputOwnershipError(
            f"{output_dir} was written by stream {owners[0]}, but its checkpoint is that of stream"
            f" {query_id}. Restore {output_dir}/_progress, or choose a new output folder."
        )


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys that are unset in the session."""
    defaults = {
        # State is never evicted, so keep it off the executor heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
        # By default a task reads only 32 small files, so task overhead far exceeds parsing time.
        "spark.sql.files.openCostInBytes": OPEN_COST_BYTES,
        # Spark would otherwise launch one task per new file just to look up its size.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            spark.sparkContext.defaultParallelism
        ),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
