"""Derive threat levels and confidence from a compound sentiment score."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName, as_column

THREAT_LEVELS = ("High", "Medium", "Low")
LEVEL_COUNT_COLUMNS = ("high", "medium", "low")

# Compound score thresholds for the High and Medium threat levels.
HIGH_THRESHOLD = -0.5
MEDIUM_THRESHOLD = -0.2

# STIX confidence assigned to indicators at each threat level.
HIGH_CONFIDENCE = 85
MEDIUM_CONFIDENCE = 65
LOW_CONFIDENCE = 45


def nan_to_null(compound: ColumnOrName) -> Column:
    """Replace a NaN score with null."""
    return F.nanvl(compound, F.lit(None))


def is_high(compound: ColumnOrName) -> Column:
    """Check whether the score is at or below the high threat threshold."""
    return as_column(compound) <= HIGH_THRESHOLD


def analysis_level(compound: ColumnOrName) -> Column:
    """Classify the threat level for reports. A score equal to the medium threshold is Medium."""
    score = as_column(compound)
    return (
        F.when(is_high(score), "High")
        .when(score <= MEDIUM_THRESHOLD, "Medium")
        .otherwise("Low")
    )


def collection_level(compound: ColumnOrName) -> Column:
    """Classify the threat level for collection.

    A score equal to the medium threshold is Low. A null or NaN score returns null.
    """
    score = nan_to_null(compound)
    return (
        F.when(is_high(score), "High")
        .when(score < MEDIUM_THRESHOLD, "Medium")
        .when(score >= MEDIUM_THRESHOLD, "Low")
    )


def count_levels(level_col: str = "threat_level") -> list[Column]:
    """Build the ``high``, ``medium`` and ``low`` count aggregates for a threat level column."""
    return [
        F.expr(f"count_if({level_col} = '{name}') AS {name.lower()}")
        for name in THREAT_LEVELS
    ]


def confidence(compound: ColumnOrName) -> Column:
    """Map a message's score to the STIX confidence of its indicators; low if it is missing."""
    score = as_column(compound)
    return (
        F.when(is_high(score), HIGH_CONFIDENCE)
        .when(score <= MEDIUM_THRESHOLD, MEDIUM_CONFIDENCE)
        .otherwise(LOW_CONFIDENCE)
    )
