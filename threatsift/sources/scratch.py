"""Intermediate tables materialized in the cluster's shared checkpoint folder.

They survive executor loss, truncate the lineage of iterative jobs, and give the optimizer accurate
size statistics, so it only broadcasts tables that really are small. Adaptive query execution can
also handle skew in a join with such a table, but not in a join with an unmaterialized aggregation.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threatsift.sources import folders

_folder_by_application: dict[tuple[str, str], folders.TemporaryFolder] = {}
_scoped_folder: ContextVar[str | None] = ContextVar("short_lived_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage, valid until the application or :func:`scope` ends."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block to free storage."""
    folder = folders.TemporaryFolder(spark, _get_application_folder(spark))
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they are computed only once."""
    spark = rows.sparkSession
    path = scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "table")
    with scope(spark):
        rows = build_fn()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr.alias(name) for name, expr in metrics.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, rows_written=F.count("*"))
    return materialized_df, metrics["rows_written"]


class IterationState:
    """Materialized state of an iterative job, retaining only the latest iteration's table."""

    def __init__(self, spark: SparkSession) -> None:
        self._parent = scratch_path(spark, "loop")
        self._last: folders.TemporaryFolder | None = None

    def replace(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Materialize and count ``rows``. Previously returned DataFrames become unreadable."""
        folder = folders.TemporaryFolder(rows.sparkSession, self._parent)
        with _use_scratch_folder(folder):
            result = materialize_with_count(rows)
        if self._last:
            self._last.remove()
        self._last = folder
        return result


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike :func:`materialize`, this preserves partitioning and order."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(_get_application_folder(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def _use_scratch_folder(folder: folders.TemporaryFolder) -> Iterator[None]:
    token = _scoped_folder.set(folder.path)
    try:
        yield
    finally:
        _scoped_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _folder_by_application:
        _folder_by_application[cache_key] = folders.TemporaryFolder(spark, root)
    return _folder_by_application[cache_key].path


def _get_shared_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
