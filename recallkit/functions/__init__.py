"""Column-level building blocks: unit conversions and text cleaning."""

from recallkit.functions.text import (
    clean_text,
    is_usable,
    normalize_text,
    split_fields,
    strip_annotations,
    strip_html,
    strip_symbols,
    strip_whitespace,
    word_count,
)
from recallkit.functions.units import (
    answer_seconds,
    interval_seconds,
    reps_left,
    review_timestamp,
    utc_date,
    utc_date_of_millis,
    utc_date_of_seconds,
)

__all__ = [
    "answer_seconds",
    "clean_text",
    "interval_seconds",
    "is_usable",
    "normalize_text",
    "reps_left",
    "review_timestamp",
    "split_fields",
    "strip_annotations",
    "strip_html",
    "strip_symbols",
    "strip_whitespace",
    "utc_date",
    "utc_date_of_millis",
    "utc_date_of_seconds",
    "word_count",
]
