"""Helpers for reading training corpus tables, and for joining and deduplicating them by id."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.operators.groups import GroupTable
from threatsift.sources.scratch import materialize_with_metrics, scratch_path
from threatsift.sources.tables import table_path

MAX_BROADCAST_BYTES = 32 << 20

_BYTES_PER_BROADCAST_ROW = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, including any extra columns."""
    return spark.read.parquet(table_path(data_dir, name))


def materialize_lookup_table(rows: DataFrame, variable_bytes: str = "0") -> DataFrame:
    """Materialize a per-document lookup table for joining to the documents.

    Its size is estimated during the write; ``variable_bytes`` is a SQL expression for the size of a
    row's arrays. Tables up to ``MAX_BROADCAST_BYTES`` are broadcast to avoid shuffling the texts.
    """
    size = F.expr(f"sum({_BYTES_PER_BROADCAST_ROW} + bigint({variable_bytes}))")
    table, metrics = materialize_with_metrics(rows, size=size)
    return (
        F.broadcast(table) if (metrics["size"] or 0) <= MAX_BROADCAST_BYTES else table
    )


def prepare_for_lookups(docs: DataFrame) -> DataFrame:
    """Prepare documents for successive joins with :func:`materialize_lookup_table` results.

    If one lookup row per document is too much to broadcast, write the documents to shared storage
    bucketed by ``doc_id``. The texts are shuffled once, and each join shuffles only the lookup side.
    """
    if docs.count() * _BYTES_PER_BROADCAST_ROW <= MAX_BROADCAST_BYTES:
        return docs
    spark = docs.sparkSession
    table_name = f"documents_{uuid.uuid4().hex}"
    conf_keys = "spark.sql.shuffle.partitions", "spark.sql.sources.bucketing.maxBuckets"
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in conf_keys)
    writer = docs.repartition(num_buckets, "doc_id").write.bucketBy(
        num_buckets, "doc_id"
    )
    writer.saveAsTable(table_name, "parquet", path=scratch_path(spark, "buckets"))
    try:
        return spark.table(table_name)
    finally:
        # Dropping an external table keeps its files, and the DataFrame already has the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``content`` for each key.

    Detecting duplicates shuffles only the keys, so this is cheap when they are already unique.
    """
    rows = rows.filter(F.col(key).isNotNull())
    duplicate_keys = (
        rows.select(key).groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicate_keys.count() == 0:
        return rows
    duplicate_keys = materialize_lookup_table(duplicate_keys)
    row_struct = F.struct(rows["*"])
    deduplicated = (
        rows.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(
            F.max_by(row_struct, F.struct(content, F.to_json(row_struct))).alias(
                "chosen"
            )
        )
    )
    unique_rows = rows.join(duplicate_keys, key, "left_anti")
    return deduplicated.select("chosen.*").unionByName(unique_rows)


def with_group_aggregates(
    members: DataFrame, total: int, keys: Sequence[str], size: str, **aggregates: Column
) -> DataFrame:
    """Add each group's row count, as column ``size``, and its ``aggregates`` to the group's rows.

    ``total`` is the row count of ``members``. Unlike a window function, this salts large groups so
    that they are not shuffled to a single task.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = GroupTable(
        members.groupBy(*keys).agg(F.count("*").alias(size), *agg_exprs),
        keys,
        size,
        total,
    )
    return groups.hand_out(members, groups.table, [size, *aggregates])
