"""Parquet folders partitioned by a key expression, so lookups can prune most files."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from threatsift.operators.narrowing import build_pushdown_filter

_MAX_LISTED_PARTITIONS = 100_000


@dataclass(frozen=True)
class Partitioning:
    """Partitioning by an integer SQL ``expression``, which must have bounded cardinality."""

    expression: str

    @property
    def _column(self) -> str:
        """Partition column name, hashed from the expression so other layouts get a full scan."""
        return f"part_{zlib.crc32(self.expression.encode()):08x}"

    def write(self, rows: DataFrame, keys: Sequence[str], path: str) -> None:
        """Write ``rows`` to a new partitioned folder as evenly sized files sorted by ``keys``."""
        rebalanced_df = self._placed(rows).hint("rebalance", self._column)
        sorted_df = rebalanced_df.sortWithinPartitions(self._column, *keys)
        sorted_df.write.parquet(path, partitionBy=self._column)

    def read(
        self, spark: SparkSession, path: str, schema: str, near: DataFrame | None
    ) -> DataFrame:
        """Read a folder, pruned to the partitions for the keys in ``near`` if it is given."""
        rows = spark.read.schema(f"{schema}, {self._column} long").parquet(path)
        if near is not None:
            predicate = build_pushdown_filter(
                self._placed(near), self._column, _MAX_LISTED_PARTITIONS
            )
            rows = rows.filter(predicate | F.isnull(self._column))
        return rows.select(StructType.fromDDL(schema).names)

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn(self._column, F.expr(self.expression))
