"""Skew-resistant ranking and lag operations for groups that may be too large for one task.

A window sends a whole group to one task, and a single channel can hold a third of all rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName
from threatsift.sources.scratch import materialize

_ROWS_PER_TASK = 1_000_000
_MAX_SINGLE_TASK_RANK_ROWS = 10_000
_NUM_SALTS = 1_024


def rank_top_n(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows by ascending SQL expressions, prepending a 1-based ``rank``."""
    top_rows = df.orderBy(*map(F.expr, order_by)).limit(limit)
    sorted_sql = (
        f"sort_array(collect_list(struct({', '.join(order_by)}, struct(*) AS fields)))"
    )
    return top_rows.selectExpr(f"posexplode({sorted_sql})").selectExpr(
        "pos + 1 AS rank", "col.fields.*"
    )


def rank_rows(df: DataFrame, order_by: Sequence[str], max_rows: int) -> DataFrame:
    """Prepend a ``rank`` to every row; ``max_rows`` is a known upper bound on the row count."""
    if max_rows <= _MAX_SINGLE_TASK_RANK_ROWS:
        ranked = rank_top_n(df, order_by, _MAX_SINGLE_TASK_RANK_ROWS)
        return ranked.selectExpr("bigint(rank) AS rank", *df.columns)
    return number_rows(df, [F.expr(key) for key in order_by], "rank").select(
        "rank", *df.columns
    )


def top_per_group(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
    salt_by: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``.

    Up to a configured threshold, Spark keeps only each task's top rows before the shuffle. Above
    it, or when too many rows would still remain, each group is salted and pre-filtered per salt.
    """

    def keep_top_n(candidates: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            f"{rank_col} <= {limit}"
        )

    conf = df.sparkSession.conf
    has_limit_pushdown = limit <= int(
        conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    if not has_limit_pushdown or num_partitions * limit > _ROWS_PER_TASK:
        df = keep_top_n(df, *group_keys, F.pmod(F.xxhash64(salt_by), _NUM_SALTS))
    return keep_top_n(df, *group_keys)


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    group_keys: Sequence[str] = (),
    start: int = 1,
) -> DataFrame:
    """Add row numbers per group, or globally; ``order_by`` must define a total ordering.

    Rows are sorted into evenly sized range partitions. The per-group window runs only over the
    partition row counts, to compute each partition's offset.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_keys, *order_by)
        .sortWithinPartitions(*group_keys, *order_by)
        .select(
            "*",
            F.struct(F.lit(True).alias("everything"), *group_keys).alias("sort_group"),
            F.spark_partition_id().alias("sort_slice"),
            F.monotonically_increasing_id().alias("sort_index"),
        )
    )
    running_total = "sum(size) OVER (PARTITION BY sort_group ORDER BY sort_slice)"
    offsets = (
        partitioned.groupBy("sort_group", "sort_slice")
        .agg(F.expr("count(*) AS size"), F.expr("max(sort_index) AS last_index"))
        .selectExpr(
            "sort_group", "sort_slice", f"{running_total} - 1 - last_index AS shift"
        )
    )
    with_offsets = partitioned.join(offsets, ["sort_group", "sort_slice"])
    return with_offsets.select(
        *df.columns, F.expr(f"sort_index + shift + {start} AS {output_col}")
    )


def with_lag_columns(
    df: DataFrame,
    group_keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add values from the previous row in each group; ``lag_cols`` maps output to source columns.

    The new columns are null for a group's first row and where a group key is null.
    """
    numbered = number_rows(df, order_by, "sort_place", group_keys)
    lagged = numbered.selectExpr(
        *group_keys,
        "sort_place + 1 AS sort_place",
        *(f"{source} AS {alias}" for alias, source in lag_cols.items()),
    )
    return numbered.join(lagged, [*group_keys, "sort_place"], "left").select(
        *df.columns, *lag_cols
    )
