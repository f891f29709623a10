"""Read and parse message exports: JSON Lines files with one fetched message per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threatsift.functions.json_values import (
    as_integer,
    as_string,
    is_present,
    parse_json_object,
)
from threatsift.functions.text import sanitize
from threatsift.functions.times import parse_iso_time
from threatsift.operators.narrowing import materialize_keys
from threatsift.operators.ordering import number_rows

FIELDS = (
    "channel",
    "channel_id",
    "channel_title",
    "message_id",
    "sender_id",
    "ts",
    "text",
    "fetched_at",
)

_OPTIONAL_FIELDS = ("channel_title", "sender_id", "text")
_INTEGER_FIELDS = ("channel_id", "message_id", "sender_id")
_TIMESTAMP_FIELDS = ("ts", "fetched_at")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` of an export with its ``file_name`` and a ``line_id`` in read order.

    ``line_no`` starts at 1 within each file, so it is stable when other files are added.
    """
    lines_df = spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "value AS line",
    )
    numbered_df = number_rows(lines_df, ["file_name", "block", "place"], "line_id")
    offsets_df = materialize_keys(
        numbered_df.groupBy("file_name").agg(F.min("line_id").alias("first_id"))
    )
    return numbered_df.join(offsets_df, "file_name").selectExpr(
        "line_id", "file_name", "line", "line_id - first_id + 1 AS line_no"
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line, adding its ``status`` and, if accepted, the message's :data:`FIELDS`.

    The status is not_json if the line is not a single JSON object, and bad_field if a required
    field is missing or any field has the wrong type.
    """
    schema = ", ".join(f"{name} variant" for name in FIELDS)
    field_exprs = {
        name: F.expr(
            (as_integer if name in _INTEGER_FIELDS else as_string)(f"raw.{name}")
        )
        for name in FIELDS
    }
    field_exprs |= {
        name: parse_iso_time(field_exprs[name]) for name in _TIMESTAMP_FIELDS
    }
    is_valid = " AND ".join(
        (
            f"(typed.{name} IS NOT NULL OR NOT {is_present(f'raw.{name}')})"
            if name in _OPTIONAL_FIELDS
            else f"typed.{name} IS NOT NULL"
        )
        for name in FIELDS
    )
    # The single-row explode prevents Spark from re-parsing the line for every field access.
    return (
        lines_df.withColumn("line", sanitize("line"))
        .withColumn("raw", F.explode(F.array(parse_json_object("line", schema))))
        .withColumn(
            "typed", F.struct(*(expr.alias(name) for name, expr in field_exprs.items()))
        )
        .withColumn(
            "status",
            F.expr(
                f"IF(raw IS NULL, 'not_json', IF({is_valid}, 'accepted', 'bad_field'))"
            ),
        )
        .selectExpr(
            *lines_df.columns,
            "status",
            "inline_outer(IF(status = 'accepted', array(typed), NULL))",
        )
    )
