"""Declared schemas of the raw exports and of the warehouse tables.

Every read in the package goes through one of these, so a scan never infers types and
column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw exports, one row per delivered copy.
REVIEW_LOG = _schema(
    ("id", LongType()),
    ("cid", LongType()),
    ("usn", IntegerType()),
    ("ease", ShortType()),
    ("ivl", LongType()),
    ("lastIvl", LongType()),
    ("factor", LongType()),
    ("time", LongType()),
    ("type", ShortType()),
    ("exported_at", TimestampType()),
)

CARD_VERSIONS = _schema(
    ("id", LongType()),
    ("nid", LongType()),
    ("did", LongType()),
    ("ord", IntegerType()),
    ("mod", LongType()),
    ("usn", IntegerType()),
    ("type", ShortType()),
    ("queue", ShortType()),
    ("due", LongType()),
    ("ivl", LongType()),
    ("factor", LongType()),
    ("reps", IntegerType()),
    ("lapses", IntegerType()),
    ("left", IntegerType()),
    ("exported_at", TimestampType()),
)

NOTE_VERSIONS = _schema(
    ("id", LongType()),
    ("guid", StringType()),
    ("mid", LongType()),
    ("mod", LongType()),
    ("usn", IntegerType()),
    ("tags", StringType()),
    ("flds", StringType()),
    ("exported_at", TimestampType()),
)

LABELLED_PHRASES = _schema(
    ("phrase_id", LongType()),
    ("text", StringType()),
    ("lang", StringType()),
)

LOAD_MARKS = _schema(
    ("table_name", StringType()),
    ("last_processed", LongType()),
)

SOURCE_SCHEMAS = {
    "review_log": REVIEW_LOG,
    "card_versions": CARD_VERSIONS,
    "note_versions": NOTE_VERSIONS,
    "labelled_phrases": LABELLED_PHRASES,
    "load_marks": LOAD_MARKS,
}

# The columns the daily load extracts from each source table.
REVIEW_SOURCE_COLUMNS = ["id", "cid", "ease", "ivl", "lastIvl", "time", "type"]
CARD_SOURCE_COLUMNS = ["id", "nid", "mod", "type", "due", "ivl", "factor", "reps", "lapses", "left"]
NOTE_SOURCE_COLUMNS = ["id", "mod", "flds"]

# Warehouse tables, each keyed by its first column.
RAW_REVLOG = _schema(
    ("id", LongType()),
    ("card_id", LongType()),
    ("ease", ShortType()),
    ("ivl", LongType()),
    ("lastivl", LongType()),
    ("time", DecimalType(19, 3)),
    ("type", ShortType()),
    ("review_date", TimestampType()),
)

RAW_CARDS = _schema(
    ("id", LongType()),
    ("note_id", LongType()),
    ("modif_date", LongType()),
    ("type", ShortType()),
    ("due", LongType()),
    ("interval", LongType()),
    ("factor", LongType()),
    ("reps", IntegerType()),
    ("lapses", IntegerType()),
    ("reps_left", IntegerType()),
)

RAW_NOTES = _schema(
    ("id", LongType()),
    ("modif_date", LongType()),
    ("word", StringType()),
    ("language", StringType()),
)

MARKS = LOAD_MARKS

# What the detectors found in a field string, by the string's digest.
FIELD_TAGS = _schema(
    ("tag", StringType()),
    ("word", StringType()),
    ("language", StringType()),
)

# Source rows that a load set aside, with the reason.
REJECTED_ROWS = _schema(
    ("table_name", StringType()),
    ("reason", StringType()),
    ("id", LongType()),
    ("mod", LongType()),
    ("parent_id", LongType()),
    ("exported_at", TimestampType()),
)

WAREHOUSE_SCHEMAS = {
    "raw_revlog": RAW_REVLOG,
    "raw_cards": RAW_CARDS,
    "raw_notes": RAW_NOTES,
    "etl_high_watermarks": MARKS,
    "field_tags": FIELD_TAGS,
    "rejected_rows": REJECTED_ROWS,
}

# Names under which the marks of the three source tables are stored.
MARK_NAMES = {"review_log": "revlog", "card_versions": "cards", "note_versions": "notes"}
TRACKED_TABLES = ("revlog", "cards", "notes")

STAGING_COLUMNS = [
    "review_id", "ease", "ivl", "time", "type", "review_date", "note_id", "word", "language",
]

REPORT_COLUMNS = [
    "review_id", "ease", "ivl", "time", "type", "review_date", "word", "language", "note_id",
    "total_note_reviews", "review_rank_for_note", "review_rank_for_note_percentile",
    "minutes_since_last_review", "ease_difference_from_last", "ease_difference_from_first",
    "first_ease",
]
