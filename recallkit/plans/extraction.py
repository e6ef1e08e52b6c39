"""Extraction-side jobs: cursor filters, mark bookkeeping and source-row validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators import marks as mk
from recallkit.plans import inputs
from recallkit.plans.quarantine import set_aside
from recallkit.schemas import CARD_SOURCE_COLUMNS, NOTE_SOURCE_COLUMNS, REVIEW_SOURCE_COLUMNS
from recallkit.session import new_run_dir
from recallkit.sources.exports import scan_collection
from recallkit.sources.warehouse import Warehouse

# Example cursors: 2024-01-01 00:00 UTC in epoch ms, and 2024-06-01 00:00 UTC in epoch seconds.
REVIEW_MARK_EXAMPLE = 1704067200000
CHANGE_MARK_EXAMPLE = 1717200000
# A row exported more than this long after its own time counts as late.
LATE_AFTER_SECONDS = 172_800


def filter_new_reviews(spark: SparkSession, root: str, mark: int = REVIEW_MARK_EXAMPLE) -> DataFrame:
    """Source review columns of reviews with ``id > mark``; delivered copies stay."""
    return scan_collection(spark, root, "review_log", REVIEW_SOURCE_COLUMNS, since=mark)


def filter_changed_cards(spark: SparkSession, root: str, mark: int = CHANGE_MARK_EXAMPLE) -> DataFrame:
    """Source card columns of card rows with ``mod > mark``; copies stay."""
    return scan_collection(spark, root, "card_versions", CARD_SOURCE_COLUMNS, since=mark)


def filter_changed_notes(spark: SparkSession, root: str, mark: int = CHANGE_MARK_EXAMPLE) -> DataFrame:
    """Source note columns of note rows with ``mod > mark``; copies stay."""
    return scan_collection(spark, root, "note_versions", NOTE_SOURCE_COLUMNS, since=mark)


def read_marks(spark: SparkSession, root: str) -> DataFrame:
    return mk.read_marks(inputs.load_marks(spark, root))


def loaded_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Largest cursor of each fully loaded source table, as (``table_name``, ``value``)."""
    return (
        mk.max_cursor(inputs.reviews(spark, root).select("id"), "id", "revlog")
        .unionByName(mk.max_cursor(inputs.card_versions(spark, root).select("mod"), "mod", "cards"))
        .unionByName(mk.max_cursor(inputs.note_versions(spark, root).select("mod"), "mod", "notes"))
    )


def advance_marks(spark: SparkSession, root: str) -> DataFrame:
    """Marks advanced to the largest loaded cursors, written to a fresh warehouse."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    advanced = mk.advance_marks(inputs.load_marks(spark, root), loaded_maxima(spark, root))
    wh.write_marks(advanced)
    return wh.read_marks()


def init_warehouse(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Create typed empty raw tables if absent and seed the marks; existing rows stay.

    The collection's stored marks stand for the existing mark table. Running it again on
    the same warehouse changes nothing.
    """
    wh = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    wh.init_tables()
    existing = wh.read_marks() if wh.exists("etl_high_watermarks") else inputs.load_marks(spark, root)
    seeded = mk.seed_marks(existing)
    wh.write_marks(seeded)
    return wh.read_marks()


RULES = ("null_key", "null_cursor", "conflicting_copy", "exact_copy", "late_row")


def _validate(df: DataFrame, table: str, cursor: str, own_time_micros: Column) -> DataFrame:
    """All five rule counts of one table from one scan.

    Rows are grouped by key, export time and a digest of their values, so that no field text is
    shuffled; the groups of a key then tell whether its copies agree.
    """
    values = [c for c in df.columns if c not in ("id", cursor, "exported_at")]
    # Hashes pass over NULLs, so which values are NULL is hashed as well.
    row = [F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in values]), *values]
    late = F.unix_micros("exported_at") > own_time_micros + F.lit(LATE_AFTER_SECONDS * 1_000_000)
    rows = df.select(
        "id", F.col(cursor).alias("_cursor"), "exported_at", F.struct(F.xxhash64(*row), F.xxhash64(F.lit(1), *row)).alias("_row"), late.alias("_late")
    )
    copies = rows.groupBy("id", "_cursor", "exported_at", "_row", "_late").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    keys = copies.groupBy("id", "_cursor").agg(
        F.sum(n).alias("_n"), F.sum(n - 1).alias("exact_copy"), F.sum(F.when(F.col("_late"), n).otherwise(0)).alias("late_row"),
        (F.min("_row") != F.max("_row")).alias("_differ"),
    )
    no_key, no_cursor = F.col("id").isNull(), F.col("_cursor").isNull()
    counts = keys.agg(
        F.sum(F.when(no_key, n)).alias("null_key"), F.sum(F.when(no_cursor, n)).alias("null_cursor"),
        F.sum(F.when(~no_key & ~no_cursor & F.col("_differ"), n)).alias("conflicting_copy"),
        F.sum("exact_copy").alias("exact_copy"), F.sum("late_row").alias("late_row"),
    )
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(r, F.lit(0)).cast("long").alias("bad_rows")) for r in RULES])
    return counts.select(F.lit(table).alias("table_name"), F.inline(rules))


def validate_source_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per table and rule, the number of raw rows that break what a keyed load needs.

    Rows without a key or cursor are also stored apart, in the warehouse table of rejected rows.
    """
    exports = inputs.exports(spark, root)
    set_aside(Warehouse(spark, new_run_dir(spark, "warehouse")), exports)
    changed = F.col("mod") * F.lit(1_000_000)
    return (
        _validate(exports.reviews, "review_log", "id", F.col("id") * F.lit(1000))
        .unionByName(_validate(exports.cards, "card_versions", "mod", changed))
        .unionByName(_validate(exports.notes, "note_versions", "mod", changed))
    )


# Reference statements of the results above, in DuckDB SQL over the export tables.
NEW_REVIEWS_SQL = """
SELECT id, cid, ease, ivl, "lastIvl", "time", type FROM review_log WHERE id > 1704067200000
"""

CHANGED_CARDS_SQL = """
SELECT id, nid, "mod", type, due, ivl, factor, reps, lapses, "left"
FROM card_versions WHERE "mod" > 1717200000
"""

CHANGED_NOTES_SQL = """
SELECT id, "mod", flds FROM note_versions WHERE "mod" > 1717200000
"""

CURRENT_MARKS_SQL = """
SELECT t.table_name, COALESCE(m.last_processed, 0) AS mark
FROM (VALUES ('revlog'), ('cards'), ('notes')) t(table_name)
LEFT JOIN load_marks m ON m.table_name = t.table_name
"""

SEEDED_MARKS_SQL = """
SELECT table_name, last_processed FROM load_marks
UNION ALL
SELECT t.table_name, 0 FROM (VALUES ('revlog'), ('cards'), ('notes')) t(table_name)
WHERE t.table_name NOT IN (SELECT table_name FROM load_marks)
"""

ADVANCED_MARKS_SQL = """
WITH seeded AS (""" + SEEDED_MARKS_SQL + """),
maxima AS (
  SELECT 'revlog' AS table_name, (SELECT max(id) FROM review_log) AS v
  UNION ALL SELECT 'cards', (SELECT max("mod") FROM card_versions)
  UNION ALL SELECT 'notes', (SELECT max("mod") FROM note_versions)
)
SELECT s.table_name,
       CASE WHEN s.table_name IN ('revlog', 'cards', 'notes')
            THEN greatest(coalesce(s.last_processed, 0), coalesce(x.v, 0))
            ELSE s.last_processed END AS last_processed
FROM seeded s LEFT JOIN maxima x ON x.table_name = s.table_name
"""

SOURCE_ROW_VIOLATIONS_SQL = """
WITH r AS (SELECT * FROM review_log), c AS (SELECT * FROM card_versions), n AS (SELECT * FROM note_versions),
rc AS (SELECT id, count(DISTINCT (cid, usn, ease, ivl, "lastIvl", factor, "time", type)) AS k, count(*) AS rows
       FROM r WHERE id IS NOT NULL GROUP BY id),
cc AS (SELECT id, "mod", count(DISTINCT (nid, did, ord, usn, type, queue, due, ivl, factor, reps, lapses, "left")) AS k,
              count(*) AS rows FROM c WHERE id IS NOT NULL AND "mod" IS NOT NULL GROUP BY id, "mod"),
nc AS (SELECT id, "mod", count(DISTINCT (guid, mid, usn, tags, flds)) AS k, count(*) AS rows
       FROM n WHERE id IS NOT NULL AND "mod" IS NOT NULL GROUP BY id, "mod"),
re AS (SELECT count(*) - count(DISTINCT x) AS extra FROM r x),
ce AS (SELECT count(*) - count(DISTINCT x) AS extra FROM c x),
ne AS (SELECT count(*) - count(DISTINCT x) AS extra FROM n x)
SELECT 'review_log' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE id IS NULL) AS bad_rows FROM r
UNION ALL SELECT 'review_log', 'null_cursor', count(*) FILTER (WHERE id IS NULL) FROM r
UNION ALL SELECT 'review_log', 'conflicting_copy', coalesce(sum(rows) FILTER (WHERE k > 1), 0) FROM rc
UNION ALL SELECT 'review_log', 'exact_copy', coalesce(sum(extra), 0) FROM re
UNION ALL SELECT 'review_log', 'late_row',
  count(*) FILTER (WHERE epoch_us(exported_at) > id * 1000 + 172800000000) FROM r
UNION ALL SELECT 'card_versions', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM c
UNION ALL SELECT 'card_versions', 'null_cursor', count(*) FILTER (WHERE "mod" IS NULL) FROM c
UNION ALL SELECT 'card_versions', 'conflicting_copy', coalesce(sum(rows) FILTER (WHERE k > 1), 0) FROM cc
UNION ALL SELECT 'card_versions', 'exact_copy', coalesce(sum(extra), 0) FROM ce
UNION ALL SELECT 'card_versions', 'late_row',
  count(*) FILTER (WHERE epoch_us(exported_at) > "mod" * 1000000 + 172800000000) FROM c
UNION ALL SELECT 'note_versions', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM n
UNION ALL SELECT 'note_versions', 'null_cursor', count(*) FILTER (WHERE "mod" IS NULL) FROM n
UNION ALL SELECT 'note_versions', 'conflicting_copy', coalesce(sum(rows) FILTER (WHERE k > 1), 0) FROM nc
UNION ALL SELECT 'note_versions', 'exact_copy', coalesce(sum(extra), 0) FROM ne
UNION ALL SELECT 'note_versions', 'late_row',
  count(*) FILTER (WHERE epoch_us(exported_at) > "mod" * 1000000 + 172800000000) FROM n
"""
