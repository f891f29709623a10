"""Helpers for column expressions that operate on whole texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``, avoiding per-element recomputation inside lambdas."""
    return F.get(F.transform(F.array(value), lambda bound_value: body(bound_value)), 0)
