"""Strict parsing of external JSON. Fields are parsed as variants so their types can be validated.

The variant helpers take and return SQL expression strings so they can be used inside SQL lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_SURROGATE_PAIR_PATTERN = r"u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE_PATTERN = r"u[dD][89a-fA-F]\p{XDigit}{2}"


def is_json_object(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped
    in an array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped_json = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    second_element = F.get(
        F.from_json(wrapped_json, "array<string>", _STRICT_JSON_OPTIONS), 1
    )
    return F.rlike(text, F.lit(r"\A[ \t\r\n]*\{")) & F.equal_null(
        second_element, sentinel
    )


def parse_json_object(text: ColumnOrName, schema: str) -> Column:
    """Parse the text with the given schema, returning null unless it is a single JSON object.

    Unpaired surrogate escapes are removed from strings because they cannot be encoded as UTF-8.
    """
    sanitized = F.regexp_replace(
        text, rf"(\\(?:\\|{_SURROGATE_PAIR_PATTERN}))|\\{_SURROGATE_PATTERN}", "$1"
    )
    return F.when(
        is_json_object(text), F.from_json(sanitized, schema, _STRICT_JSON_OPTIONS)
    )


def is_present(value: str) -> str:
    """Check that the variant is neither SQL NULL nor JSON null."""
    return f"({value} IS NOT NULL AND NOT is_variant_null({value}))"


def as_string(value: str) -> str:
    """Cast the variant to STRING if it is a JSON string; otherwise null."""
    return f"IF(schema_of_variant({value}) = 'STRING', CAST({value} AS STRING), NULL)"


def as_integer(value: str) -> str:
    """Cast the variant to BIGINT if it is a JSON integer that fits in 64 bits; otherwise null."""
    return f"IF(schema_of_variant({value}) = 'BIGINT', CAST({value} AS BIGINT), NULL)"


def as_count(value: str) -> str:
    """Cast the variant to BIGINT if it is a JSON integer or a string of digits; otherwise null."""
    digits = rf"regexp_substr({as_string(value)}, r'\A[0-9]+\z')"
    return f"coalesce({as_integer(value)}, try_cast({digits} AS BIGINT))"


def as_display_text(value: str) -> str:
    """Format the variant for display: numbers in shortest plain decimal form, null as ``None``."""
    fixed_point = f"format_string('%.20f', try_cast({value} AS DOUBLE))"
    return rf"""coalesce(
        IF(schema_of_variant({value}) = 'DOUBLE',
           regexp_replace({fixed_point}, r'\.?0*\z', ''), NULL),
        string({value}),
        'None')"""
