"""Registry of predefined queries, keyed by function name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from threatsift.plans import (
    analysis,
    campaigns,
    channels,
    collection,
    hunting,
    loading,
    scoring,
    sharing,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    collection,
    loading,
    scoring,
    channels,
    analysis,
    campaigns,
    sharing,
    hunting,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
