"""Unicode-aware text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from threatsift.functions.expressions import ColumnOrName, as_column

# Unicode-aware equivalents of Java's ASCII-only \w, \d, \s and \b.
WORD_CHARACTERS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARACTERS}]"
DIGIT = r"\p{Nd}"
SPACE_CHARACTERS = r"\p{IsWhite_Space}\x1c-\x1f"
# Java lookbehinds count UTF-16 code units, and a letter outside the BMP takes two.
WORD_START = f"(?<!{WORD}{{1,2}})"
WORD_END = f"(?!{WORD})"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_LINK_PATTERN = f"(?:http|www)[^{SPACE_CHARACTERS}]+"
_SYMBOL_PATTERN = f"[^{WORD_CHARACTERS}{SPACE_CHARACTERS}]"


def find_all(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Return non-overlapping matches of ``pattern``, left to right; null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), group)


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def sanitize(text: ColumnOrName) -> Column:
    """Cast the value to a string and drop invalid UTF-8 bytes.

    Valid text is returned unchanged, including any replacement characters.
    """
    value = as_column(text).cast("string")
    repaired = F.replace(F.make_valid_utf8(value), F.lit("\ufffd"), F.lit(""))
    return F.when(F.is_valid_utf8(value), value).otherwise(repaired)


def clean_text(text: ColumnOrName) -> Column:
    """Remove links, punctuation and symbols, then lowercase and trim; null returns ''."""
    without_links = F.regexp_replace(F.coalesce(text, F.lit("")), _LINK_PATTERN, "")
    return strip(F.lower(F.regexp_replace(without_links, _SYMBOL_PATTERN, "")))
