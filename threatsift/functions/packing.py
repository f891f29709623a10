"""Serialize and parse the lists and scores stored as string fields in CSV batches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName, as_column

PROPORTION_COLUMNS = ("neg", "neu", "pos")

_NUMBER_PATTERN = r"-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?"
_ENTRY_PATTERN = rf"\s*'\w+'\s*:\s*{_NUMBER_PATTERN}\s*"


def serialize_list(values: ColumnOrName) -> Column:
    """Serialize an array as a comma-separated string."""
    return F.array_join(values, ",")


def unpack_list(packed: ColumnOrName) -> Column:
    """Split on commas and drop empty entries, without trimming; null returns an empty array."""
    return F.array_remove(F.split(F.coalesce(packed, F.lit("")), ","), "")


def packed_length(packed: ColumnOrName) -> Column:
    """Count comma-separated entries, including empty ones; 0 for a null or empty field."""
    return F.when(F.length(packed) > 0, F.size(F.split(packed, ","))).otherwise(0)


def serialize_scores() -> Column:
    """The four score columns as ``{'neg': 0.2, 'neu': 0.8, 'pos': 0.0, 'compound': -0.5}``."""
    scores = [_format_decimal(name, 3) for name in PROPORTION_COLUMNS] + [
        _format_decimal("compound", 4)
    ]
    return F.format_string("{'neg': %s, 'neu': %s, 'pos': %s, 'compound': %s}", *scores)


def unpack_shares(packed: ColumnOrName) -> Column:
    """Parse serialized scores into a ``(neg, neu, pos)`` struct; null unless all three parse."""
    key_lookaheads = "".join(f"(?=.*'{name}')" for name in PROPORTION_COLUMNS)
    is_valid = F.rlike(
        packed,
        F.lit(
            rf"(?s)\A{key_lookaheads}\s*\{{{_ENTRY_PATTERN}(?:,{_ENTRY_PATTERN})*+\}}\s*\z"
        ),
    )
    return F.from_json(
        F.when(is_valid, as_column(packed)), "neg double, neu double, pos double"
    )


def _format_decimal(col_name: str, scale: int) -> Column:
    fixed_point = F.expr(
        f"CAST(try_cast({col_name} AS DECIMAL(18, {scale})) AS STRING)"
    )
    return F.regexp_replace(fixed_point, r"(?<=\d)0+\z", "")
