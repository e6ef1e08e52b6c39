"""Jobs that build and read the staging table and the learning-progress report.

The staging table is written in full and read back before the report is computed, as
the report reads it more than once (large notes, ranks); the report itself is
written in full in note order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators import report as rep
from recallkit.operators.versions import distinct_reviews
from recallkit.plans import inputs
from recallkit.session import new_run_dir


class DuplicateReviewError(RuntimeError):
    """Staging must hold exactly one row per review id."""


def assert_unique_reviews(staged: DataFrame, key: str = "review_id") -> None:
    dupes = staged.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dupes:
        raise DuplicateReviewError(f"{key} {dupes[0][key]} appears more than once in staging")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` in full to ``path`` and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_staging(staged: DataFrame, path: str) -> DataFrame:
    table = write_table(staged, path)
    assert_unique_reviews(table)
    return table


def build_report(staging: DataFrame, path: str) -> DataFrame:
    return write_table(rep.review_report(staging), path)


def stage_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Staging over all exports, written in full and read back."""
    out = new_run_dir(spark, "staging")
    return build_staging(inputs.staged_reviews(spark, root), out)


def review_report_job(spark: SparkSession, root: str) -> DataFrame:
    """The learning-progress report over all exports, written in full and read back."""
    run = new_run_dir(spark, "report")
    staging = build_staging(inputs.staged_reviews(spark, root), f"{run}/staging")
    return build_report(staging, f"{run}/report")


def count_note_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    return rep.count_note_reviews(inputs.staged_note_ids(spark, root))


def orphan_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    reviews = distinct_reviews(inputs.reviews(spark, root).select("id", "cid", "exported_at"))
    cards = inputs.card_notes(spark, root)
    note_ids = inputs.note_versions(spark, root).select("id").distinct()
    return rep.orphan_reviews(reviews, cards, note_ids)


def staged_ids_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return write_table(inputs.staged_note_ids(spark, root), new_run_dir(spark, name))


def note_progress_summary_job(spark: SparkSession, root: str) -> DataFrame:
    staging = staged_ids_table(spark, root, "staging-ids")
    return rep.note_progress_summary(rep.review_report(staging, in_order=False))


def approx_review_percentile_job(spark: SparkSession, root: str) -> DataFrame:
    staging = staged_ids_table(spark, root, "staging-ids")
    return rep.approx_review_percentile(staging)


# Reference statements in DuckDB SQL over the export tables. Staging needs no language
# for these: the note of each review is resolved through the newest card and note rows.
STAGED_NOTE_IDS = """
WITH reviews AS (
  SELECT id, cid, ease, "time" FROM review_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
cards AS (SELECT id, nid FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) AS rn
  FROM card_versions) WHERE rn = 1),
notes AS (SELECT DISTINCT id FROM note_versions),
staged AS (
  SELECT r.id AS review_id, r.cid AS card_id, r.ease, r."time", c.id AS card_pk, c.nid, n.id AS note_id
  FROM reviews r LEFT JOIN cards c ON c.id = r.cid LEFT JOIN notes n ON n.id = c.nid)"""

NOTE_REVIEW_COUNTS_SQL = STAGED_NOTE_IDS + """
SELECT note_id, count(*) AS total_reviews FROM staged GROUP BY note_id
"""

ORPHAN_REVIEWS_SQL = STAGED_NOTE_IDS + """
SELECT review_id, card_id, CASE WHEN card_pk IS NULL THEN NULL ELSE nid END AS note_id,
       CASE WHEN card_pk IS NULL THEN 'no_card' ELSE 'no_note' END AS reason
FROM staged WHERE note_id IS NULL
"""

# The report's sequence columns (everything but word and language).
REPORT_SEQUENCE_SQL = STAGED_NOTE_IDS + """
SELECT review_id, note_id, ease,
  count(*) OVER (PARTITION BY note_id) AS total_note_reviews,
  rank() OVER w AS review_rank_for_note,
  percent_rank() OVER w AS review_rank_for_note_percentile,
  CAST((review_id - lag(review_id, 1, review_id) OVER w) // 60000 + 1 AS INTEGER) AS minutes_since_last_review,
  CAST(ease - lag(ease, 1, 10) OVER w AS INTEGER) AS ease_difference_from_last,
  CAST(ease - first_value(ease) OVER w AS SMALLINT) AS ease_difference_from_first,
  first_value(ease) OVER w AS first_ease
FROM staged WHERE note_id IS NOT NULL
WINDOW w AS (PARTITION BY note_id ORDER BY review_id)
"""

NOTE_PROGRESS_SQL = "WITH rep AS (" + REPORT_SEQUENCE_SQL + """)
SELECT note_id, count(*) AS total_reviews,
  make_timestamp(min(review_id) * 1000) AS first_review_date,
  make_timestamp(max(review_id) * 1000) AS last_review_date,
  arg_min_null(ease, review_id) AS first_ease,
  arg_max_null(ease, review_id) AS last_ease,
  max(minutes_since_last_review) AS max_minutes_between,
  count(*) FILTER (WHERE ease = 1) AS again_presses
FROM rep GROUP BY note_id
"""
