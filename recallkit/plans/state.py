"""Jobs that reduce raw exports to current state and conform units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators.normalize import transform_cards, transform_reviews
from recallkit.operators.versions import distinct_reviews, newest_versions
from recallkit.plans import inputs


def distinct_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per review id, with first and last arrival and the number of copies."""
    return distinct_reviews(inputs.reviews(spark, root))


def current_card_state(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every card, whatever order its versions arrived in."""
    return newest_versions(inputs.card_versions(spark, root))


def current_note_state(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every note, whatever order its versions arrived in."""
    return newest_versions(inputs.note_versions(spark, root))


def transform_reviews_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered review row in warehouse units and names (copies stay)."""
    return transform_reviews(inputs.reviews(spark, root))


def transform_cards_job(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered card row in warehouse units and names (copies stay)."""
    return transform_cards(inputs.card_versions(spark, root))


def note_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    """How many current notes carry each tag, whatever the tag's case; a note counts once per tag."""
    versions = inputs.note_versions(spark, root).select("id", "tags", "mod", "exported_at")
    notes = newest_versions(versions, count_versions=False)
    tags = F.array_distinct(F.filter(F.split(F.lower("tags"), " "), lambda tag: tag != ""))
    return notes.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count("*").alias("notes"))


# Reference statements of the results above, in DuckDB SQL over the export tables.
DISTINCT_REVIEWS_SQL = """
SELECT id, cid, usn, ease, ivl, "lastIvl", factor, "time", type,
       min(exported_at) OVER copies AS first_exported_at, exported_at AS last_exported_at,
       count(*) OVER copies AS copies
FROM review_log
WINDOW copies AS (PARTITION BY id)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
"""

NEWEST_CARDS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) AS rn
  FROM card_versions
), versions AS (SELECT id, count(DISTINCT "mod") AS versions FROM card_versions GROUP BY id)
SELECT r.id, nid, did, ord, "mod", usn, type, queue, due, ivl, factor, reps, lapses, "left",
       exported_at, v.versions
FROM ranked r JOIN versions v ON v.id = r.id WHERE rn = 1
"""

NEWEST_NOTES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) AS rn
  FROM note_versions
), versions AS (SELECT id, count(DISTINCT "mod") AS versions FROM note_versions GROUP BY id)
SELECT r.id, guid, mid, "mod", usn, tags, flds, exported_at, v.versions
FROM ranked r JOIN versions v ON v.id = r.id WHERE rn = 1
"""

REVIEWS_IN_SECONDS_SQL = """
SELECT id, cid AS card_id, ease,
       CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END AS ivl,
       CASE WHEN "lastIvl" < 0 THEN -"lastIvl" ELSE "lastIvl" * 86400 END AS lastivl,
       CAST(CAST("time" AS DECIMAL(19, 3)) / 1000 AS DECIMAL(19, 3)) AS "time",
       type, make_timestamp(id * 1000) AS review_date
FROM review_log
"""

CARDS_IN_SECONDS_SQL = """
SELECT id, nid AS note_id, "mod" AS modif_date, type, due,
       CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END AS "interval",
       factor, reps, lapses, (("left" % 1000) + 1000) % 1000 AS reps_left
FROM card_versions
"""

DISTINCT_REVIEWS_IN_SECONDS_SQL = REVIEWS_IN_SECONDS_SQL + """
QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1
"""

NEWEST_CARDS_IN_SECONDS_SQL = """
SELECT id, nid AS note_id, "mod" AS modif_date, type, due,
       CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END AS "interval",
       factor, reps, lapses, (("left" % 1000) + 1000) % 1000 AS reps_left
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) AS rn
      FROM card_versions) WHERE rn = 1
"""

NOTE_TAG_COUNTS_SQL = """
WITH newest AS (
  SELECT id, tags FROM note_versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) = 1),
pieces AS (SELECT DISTINCT id, unnest(string_split(lower(tags), ' ')) AS tag FROM newest)
SELECT tag, count(*) AS notes FROM pieces WHERE tag <> '' GROUP BY tag
"""
