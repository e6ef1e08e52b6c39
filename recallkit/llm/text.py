"""Column expressions and row packing shared by the corpus operators.

A word is a run of characters outside ASCII white space (space and U+0009 to U+000D).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def present(text: Column) -> Column:
    """The text, or an empty one where it is null."""
    return F.coalesce(text, F.lit(""))


def without_white_space(text: Column) -> Column:
    out = present(text)
    for character in WHITE_SPACE:
        out = F.replace(out, F.lit(character), F.lit(""))
    return out


def packed(docs: DataFrame, **extra: Column) -> DataFrame:
    """Each row as one struct beside the named extras, so that no column names can clash."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), *[c.alias(n) for n, c in extra.items()])
