"""Note-field text handling as native Column expressions (no Python UDFs).

Cleaning prepares a field for language detection: it lower-cases, turns newlines and
``&nbsp;`` into spaces, deletes bracketed audio references, parenthesised annotations and
markup tags, then deletes digits and every symbol that is not directly between two word
characters. The Java regex classes are spelled out because Java's ``\\w`` is ASCII-only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator of the collection's ``flds`` column (U+001F, the unit separator).
FIELD_SEPARATOR = "\x1f"

# White space, as a character-class body: tab to carriage return, U+001C to U+001F,
# U+0085 and every Unicode separator.
WHITESPACE = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
# Word characters: Unicode letters, numbers and the underscore.
WORD = r"[\p{L}\p{N}_]"
# Symbols: anything that is not a word character, white space or a hyphen.
SYMBOL = r"[^\p{L}\p{N}_" + WHITESPACE + r"\-]"

_BRACKETS = r"\[[^\]]*\]"
_PARENTHESES = r"\([^)]*\)"
_TAGS = r"<[^>]*>"
# A symbol survives only with a word character on both sides; decimal digits always go.
_STRAY = r"(?<!" + WORD + r")" + SYMBOL + r"|" + SYMBOL + r"(?!" + WORD + r")|\p{Nd}"
_EDGE_SPACE = r"^[" + WHITESPACE + r"]+|[" + WHITESPACE + r"]+$"
_TOKEN = r"[^" + WHITESPACE + r"]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: Column | str) -> Column:
    """Split a field string on U+001F, keeping empty leading and trailing fields."""
    return F.split(_col(c), FIELD_SEPARATOR, -1)


def normalize_text(c: Column | str) -> Column:
    """Lower-case, then turn each newline and each ``&nbsp;`` into one space."""
    lowered = F.lower(_col(c))
    return F.replace(F.replace(lowered, F.lit("\n"), F.lit(" ")), F.lit("&nbsp;"), F.lit(" "))


def strip_annotations(c: Column | str) -> Column:
    """Delete ``[...]`` then ``(...)``: shortest match, no nesting, across carriage returns."""
    return F.regexp_replace(F.regexp_replace(_col(c), _BRACKETS, ""), _PARENTHESES, "")


def strip_html(c: Column | str) -> Column:
    """Delete ``<...>`` tags and keep their inner text; no space is inserted."""
    return F.regexp_replace(_col(c), _TAGS, "")


def strip_symbols(c: Column | str) -> Column:
    """Delete decimal digits and every symbol not directly between two word characters."""
    return F.regexp_replace(_col(c), _STRAY, "")


def clean_text(c: Column | str) -> Column:
    """The full cleaning chain; the result is not trimmed."""
    return strip_symbols(strip_html(strip_annotations(normalize_text(c))))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and Unicode separators included)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def word_count(c: Column | str) -> Column:
    """Number of white-space separated tokens; 0 for blank text."""
    return F.regexp_count(_col(c), F.lit(_TOKEN)).cast("int")


def tokens(c: Column | str) -> Column:
    """The white-space separated tokens, in order."""
    return F.regexp_extract_all(_col(c), F.lit(_TOKEN), F.lit(0))


def is_usable(cleaned: Column | str) -> Column:
    """A cleaned field is worth detecting if, stripped, it has more than one character."""
    return F.length(strip_whitespace(cleaned)) > 1


def collapse_whitespace(c: Column | str, replacement: str = " ") -> Column:
    """Replace each run of white space by ``replacement``."""
    return F.regexp_replace(_col(c), "[" + WHITESPACE + "]+", replacement)
