"""Extract indicators of compromise (IOCs) from text: URLs, IP addresses and file hashes.

Collection and analysis use different extraction rules. Collection feeds exports, so it keeps only
URL origins and valid addresses. Analysis feeds reports, so it keeps full URLs and all dotted quads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName, as_column
from threatsift.functions.text import (
    DIGIT,
    WORD_CHARACTERS,
    WORD_END,
    WORD_START,
    find_all,
)

# Patterns for extracting each indicator type from free text. The leading lookaheads are only an
# optimization: they reject most positions before the expensive word boundary check. The origin
# pattern is possessive because backtracking overflows the JVM stack on very long hosts.
URL_ORIGIN_PATTERN = rf"https?://(?:[-{WORD_CHARACTERS}.]++|%[{DIGIT}a-fA-F]{{2}})++"
FULL_URL_PATTERN = r"https?://[!$-_a-z]+"
IPV4_PATTERN = (
    rf"(?={DIGIT}){WORD_START}(?:{DIGIT}{{1,3}}\.){{3}}{DIGIT}{{1,3}}{WORD_END}"
)
IPV6_PATTERN = r"(?:\p{XDigit}{1,4}:){7}\p{XDigit}{1,4}"
HEX_DIGEST_PATTERN = r"(?:\p{XDigit}{32}|\p{XDigit}{40}|\p{XDigit}{64})"
HASH_PATTERN = rf"(?=\p{{XDigit}}{{32}}){WORD_START}{HEX_DIGEST_PATTERN}{WORD_END}"

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_VALID_IP_PATTERN = (
    rf"\A(?:(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}|{IPV6_PATTERN})\z"
)


def url_origins(text: ColumnOrName) -> Column:
    """Extract the scheme and host of every URL."""
    return find_all(text, URL_ORIGIN_PATTERN)


def full_urls(text: ColumnOrName) -> Column:
    """Extract full URLs, including port, path, query and any trailing punctuation."""
    return find_all(text, FULL_URL_PATTERN)


def ipv4_candidates(text: ColumnOrName) -> Column:
    """Extract all dotted quads without validating them as IPv4 addresses."""
    return find_all(text, IPV4_PATTERN)


def extract_ipv6_addresses(text: ColumnOrName) -> Column:
    """Extract uncompressed (eight-group) IPv6 addresses."""
    text = as_column(text)
    has_seven_colons = F.substring_index(text, ":", 7) != text
    return find_all(F.when(has_seven_colons, text), IPV6_PATTERN)


def valid_ips(text: ColumnOrName) -> Column:
    """Extract valid IP addresses, with IPv4 listed before IPv6."""
    return F.concat(
        F.filter(ipv4_candidates(text), is_valid_ip), extract_ipv6_addresses(text)
    )


def hashes_in_order(text: ColumnOrName) -> Column:
    """Extract tokens of 32, 40 or 64 hex digits in order of appearance."""
    return find_all(text, HASH_PATTERN)


def hashes_by_type(text: ColumnOrName) -> Column:
    """Extract hashes sorted by type (MD5, SHA-1, SHA-256), then by order of appearance."""
    return F.array_sort(hashes_in_order(text), lambda a, b: F.length(a) - F.length(b))


def extract_collection_iocs(text: ColumnOrName) -> dict[str, Column]:
    """Return the three IOC arrays stored during collection, keyed by column name."""
    return {
        "urls": url_origins(text),
        "ip_addresses": valid_ips(text),
        "hashes": hashes_by_type(text),
    }


def extract_analysis_iocs(text: ColumnOrName) -> dict[str, Column]:
    """Return the three IOC arrays counted in reports, keyed by column name."""
    return {
        "urls": full_urls(text),
        "ips": ipv4_candidates(text),
        "hashes": hashes_in_order(text),
    }


def is_valid_url(value: ColumnOrName) -> Column:
    """Check whether the value starts with a lowercase ``http://`` or ``https://``."""
    return F.rlike(value, F.lit(r"\Ahttps?://"))


def is_valid_ip(value: ColumnOrName) -> Column:
    """Check for IPv4 (four ASCII octets, no leading zeros) or IPv6 (eight hex groups)."""
    return F.rlike(value, F.lit(_VALID_IP_PATTERN))


def is_valid_hash(value: ColumnOrName) -> Column:
    """Check whether the value is 32, 40 or 64 hex digits."""
    return F.rlike(value, F.lit(rf"\A{HEX_DIGEST_PATTERN}\z"))


def build_typed_indicators() -> Column:
    """Combine ``urls``, ``ip_addresses`` and ``hashes`` into one array of ``(kind, value)``."""
    return F.expr("""concat(
        transform(urls, entry -> named_struct('kind', 'url', 'value', entry)),
        transform(ip_addresses, entry ->
            named_struct('kind', IF(contains(entry, ':'), 'ipv6', 'ipv4'), 'value', entry)),
        transform(hashes, entry -> named_struct('kind', 'hash', 'value', entry)))""")
