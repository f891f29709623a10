"""Small helpers for building column expressions."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def constant_array(values: Sequence[object], element_type: str) -> Column:
    """Build a constant array that adds a single literal to the plan, regardless of its size."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
