"""Extract and normalize channel handles from links and mentions."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName
from threatsift.functions.text import DIGIT, WORD, find_all, strip

# Placeholder hosts for a chat platform's channel links; the first is also used for invite links.
LINK_HOSTS = ("t.example", "links.example")

# A channel name has 5 to 32 characters, starts with a letter and does not end in an underscore.
HANDLE_PATTERN = rf"[a-zA-Z]{WORD}{{3,30}}[a-zA-Z{DIGIT}]"


def mentioned_handles(text: ColumnOrName, hosts: Sequence[str] = LINK_HOSTS) -> Column:
    """Extract the distinct lowercased handles that follow ``@`` or a link host in the text."""
    prefixes = ["@", *(f"{re.escape(host)}/" for host in hosts)]
    handles = F.concat(
        *(find_all(text, f"{prefix}({HANDLE_PATTERN})", 1) for prefix in prefixes)
    )
    return F.array_distinct(F.transform(handles, F.lower))


def registry_handle(link: ColumnOrName) -> Column:
    """Normalize a bare or ``@``-prefixed name to ``@name``, preserving case; null if invalid."""
    return F.concat(
        F.lit("@"), _extract_or_null(strip(link), rf"\A@?({HANDLE_PATTERN})\z")
    )


def link_handle(link: ColumnOrName, hosts: Sequence[str] = LINK_HOSTS) -> Column:
    """Extract the lowercased handle from a name, ``@name`` or channel URL; null if invalid."""
    prefixes = "|".join(
        ["@", *(f"https://{re.escape(host)}/(?s:.*/)?" for host in hosts)]
    )
    return F.lower(
        _extract_or_null(strip(link), rf"\A(?:{prefixes})?({HANDLE_PATTERN})\z")
    )


def clean_link(link: ColumnOrName, host: str = LINK_HOSTS[0]) -> Column:
    """Normalize a link extracted from Markdown to a channel name or a plain invite URL."""
    trimmed_link = strip(F.substring_index(link, ")", 1))
    bare_name = _extract_or_null(trimmed_link, r"\A([a-zA-Z0-9_]{5,})\z")
    target = _extract_or_null(
        trimmed_link, rf"{re.escape(host)}/(?:joinchat/)?([a-zA-Z0-9_-]+)"
    )
    prefix = F.when(
        trimmed_link.contains("joinchat"), f"https://{host}/joinchat/"
    ).otherwise("")
    return F.coalesce(bare_name, F.concat(prefix, target))


def _extract_or_null(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
