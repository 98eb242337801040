"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it: ASCII spaces and controls, no-break and other Unicode
# spaces, character by character.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind, including no-break spaces."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with blank text as null."""
    return F.nullif(strip_space(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True for null or whitespace-only text."""
    return clean_text(c).isNull()


def remove_chars(c: Column | str, chars: str) -> Column:
    """Delete every occurrence of the given characters."""
    return F.translate(col_of(c), chars, "")


def matches_ignoring_case(c: Column | str, pattern: str) -> Column:
    """Regex search anywhere in the text, case-insensitive for all letters (accents are not folded)."""
    return col_of(c).rlike("(?iu)" + pattern)
