"""STIX 2.1 identifiers, patterns and names."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName

ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_DNS, "threatsift.example")

# Every property that an exported object can have. Those that do not apply are null.
PROPERTY_TYPES = {
    "type": "string",
    "spec_version": "string",
    "id": "string",
    "created": "timestamp",
    "modified": "timestamp",
    "created_by_ref": "string",
    "name": "string",
    "description": "string",
    "labels": "array<string>",
    "identity_class": "string",
    "pattern": "string",
    "pattern_type": "string",
    "valid_from": "timestamp",
    "confidence": "int",
    "sophistication": "string",
    "resource_level": "string",
    "primary_motivation": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "objective": "string",
    "relationship_type": "string",
    "source_ref": "string",
    "target_ref": "string",
    "published": "timestamp",
    "object_refs": "array<string>",
}
OBJECT_TYPE = (
    f"struct<{', '.join(f'{name}: {dtype}' for name, dtype in PROPERTY_TYPES.items())}>"
)

# Spark options for writing STIX JSON: use UTC timestamps and omit null properties.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def stix_id(object_type: str, *key_cols: ColumnOrName) -> Column:
    """Build a ``<type>--<UUID>`` identifier from the UUIDv5 of the type and ``key_cols``.

    IDs are deterministic, so they are stable across task retries and reruns. Key values are
    joined with ``|``; only the last may be free text.
    """
    name = F.concat_ws("|", F.lit(object_type), *key_cols)
    digest = F.sha1(F.concat(F.lit(ID_NAMESPACE.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    return F.regexp_replace(
        F.concat(variant, digest),
        r"\A(.)(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        f"{object_type}--$2-$3-5$4-$1$5-$6",
    )


def build_indicator_pattern(kind: str = "kind", value: str = "value") -> Column:
    """Build the STIX pattern for an indicator, escaping quotes and backslashes."""
    return F.expr(rf"""concat(
        '[',
        CASE WHEN {kind} = 'url' THEN 'url:value'
             WHEN {kind} = 'ipv4' THEN 'ipv4-addr:value'
             WHEN {kind} = 'ipv6' THEN 'ipv6-addr:value'
             WHEN length({value}) = 32 THEN 'file:hashes.\'MD5\''
             WHEN length({value}) = 40 THEN 'file:hashes.\'SHA-1\''
             ELSE 'file:hashes.\'SHA-256\'' END,
        ' = \'', replace(replace({value}, '\\', '\\\\'), '\'', '\\\''), '\']')""")


def build_indicator_name(kind: str = "kind", value: str = "value") -> Column:
    """Build a short indicator name from the URL authority, IP address or hash prefix."""
    return F.expr(f"""CASE {kind}
        WHEN 'url' THEN 'URL - ' || regexp_extract({value}, '://([^/?#]*)', 1)
        WHEN 'ipv4' THEN 'IPv4 - ' || {value}
        WHEN 'ipv6' THEN 'IPv6 - ' || {value}
        ELSE CASE length({value}) WHEN 32 THEN 'MD5' WHEN 40 THEN 'SHA1' ELSE 'SHA256' END
            || ' Hash - ' || left({value}, 8) || '...' END""")


def to_stix_json(value: ColumnOrName) -> Column:
    """Serialize a struct to a STIX JSON string."""
    return F.to_json(value, JSON_OPTIONS)
