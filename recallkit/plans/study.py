"""Jobs on how study went: card states, forgetting, daily summaries and recall predictions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.functions.units import interval_seconds, utc_date_of_millis
from recallkit.operators import recall
from recallkit.operators import replay as rp
from recallkit.operators.difficulty import note_difficulty as difficulty_of_notes
from recallkit.operators.language import DEFAULT_ALLOWED, UNKNOWN
from recallkit.operators.report import DAY_MILLIS, note_sequence
from recallkit.operators.versions import distinct_reviews, newest_versions
from recallkit.plans import inputs
from recallkit.plans.daily_load import REVIEW_RUNS, start_mark
from recallkit.plans.reporting import STAGED_NOTE_IDS, staged_ids_table, write_table
from recallkit.session import new_run_dir

# Reviews before this instant teach the recall model; later ones are predicted.
RECALL_CUT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
# A note counts as known when its next review is at least three weeks away.
KNOWN_SECONDS = 21 * 86_400


def card_state_before(reviews: DataFrame, versions: DataFrame) -> DataFrame:
    """Each distinct review with ``state``, its card's newest version saved before the review's second.

    Reviews and versions are put in order day by day, and one row per card and day carries
    the state over from earlier days, so that no task sorts a whole card.
    """
    saved = versions.where(F.col("id").isNotNull() & F.col("mod").isNotNull()).groupBy(
        F.col("id").alias("card_id"), F.col("mod").alias("second")
    ).agg(F.max(F.struct("mod", "exported_at", "did", "type", "ivl", "factor", "reps", "lapses")).alias("state"))
    answered = reviews.select(
        F.col("cid").alias("card_id"), F.floor(F.col("id") / 1000).alias("second"), F.col("id").alias("review_id"), "ease"
    )
    events = answered.unionByName(saved, allowMissingColumns=True)
    events = events.withColumn("day", F.floor(F.col("second") / 86_400))

    earlier = Window.partitionBy("card_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = events.groupBy("card_id", "day").agg(F.max("state").alias("state"))
    days = days.select("card_id", "day", F.max("state").over(earlier).alias("carried"))
    # A version saved in the same second comes after the reviews of that second.
    so_far = Window.partitionBy("card_id", "day").orderBy("second", F.col("review_id").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    known = events.withColumn("state", F.max("state").over(so_far)).where(F.col("review_id").isNotNull())
    same_day = known["card_id"].eqNullSafe(days["card_id"]) & (known["day"] == days["day"])
    return known.join(days, same_day).select(
        "review_id", known["card_id"], "ease", F.coalesce("state", "carried").alias("state")
    )


def review_card_state(spark: SparkSession, root: str) -> DataFrame:
    """Every review with the scheduling state its card had just before it."""
    reviews = distinct_reviews(inputs.reviews(spark, root).select("id", "cid", "ease", "exported_at"))
    found = card_state_before(reviews, inputs.card_versions(spark, root))
    return found.select(
        "review_id", "card_id", "ease", F.col("state.mod").alias("card_mod"), "state.did",
        F.col("state.type").alias("card_type"), interval_seconds(F.col("state.ivl")).alias("interval"),
        "state.factor", "state.reps", "state.lapses",
    )


def _sequence(spark: SparkSession, root: str) -> DataFrame:
    staging = staged_ids_table(spark, root, "staging-ids")
    return note_sequence(staging.where(F.col("note_id").isNotNull()).select("review_id", "note_id", "ease"))


def forgetting_curve(spark: SparkSession, root: str) -> DataFrame:
    """Share of answers recalled by the whole days since the note's previous review."""
    days = F.floor((F.col("review_id") - F.col("_prev_id")) / F.lit(DAY_MILLIS))
    repeated = _sequence(spark, root).where(F.col("_prev_id").isNotNull() & F.col("ease").between(1, 4))
    curve = repeated.groupBy(days.alias("days_since_last")).agg(
        F.count("*").alias("reviews"), F.count_if(F.col("ease") > 1).alias("recalled")
    )
    return curve.withColumn("recall_rate", F.col("recalled") / F.col("reviews"))


def daily_study_summary(spark: SparkSession, root: str) -> DataFrame:
    """Reviews, answer time, lapses, notes and new notes of every day of study.

    Reviews are first summed per note and day, which also bounds the group of reviews
    that reach no note by the calendar.
    """
    note_days = inputs.staged_note_ids(spark, root).groupBy(
        "note_id", utc_date_of_millis("review_id").alias("study_date")
    ).agg(F.count("*").alias("n"), F.sum("time").alias("seconds"), F.count_if(F.col("ease") == 1).alias("again"))
    first_day = F.min("study_date").over(Window.partitionBy("note_id"))
    note_days = note_days.withColumn("new", F.col("study_date") == first_day)
    return note_days.groupBy("study_date").agg(
        F.sum("n").alias("reviews"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("decimal(29,3)").alias("answer_seconds"),
        F.sum("again").alias("again_presses"),
        F.count("note_id").alias("notes"),
        F.count_if(F.col("new") & F.col("note_id").isNotNull()).alias("new_notes"),
    )


def daily_review_load_by_deck(spark: SparkSession, root: str) -> DataFrame:
    """How many reviews each daily load brought into the warehouse, per deck of their cards."""
    arrivals = rp.review_arrivals(inputs.reviews(spark, root).select("id", "cid", "exported_at"))
    judged, _ = rp.replay_review_runs(arrivals, start_mark(inputs.load_marks(spark, root), "revlog"))
    per_card = judged.where("loaded").groupBy("_day", "cid").agg(F.count("*").alias("n"))
    versions = inputs.card_versions(spark, root).select("id", "did", "mod", "exported_at")
    decks = newest_versions(versions, count_versions=False).select(F.col("id").alias("cid"), "did")
    return per_card.join(decks, "cid", "left").groupBy(F.col("_day").alias("load_date"), "did").agg(
        F.sum("n").alias("reviews")
    )


def predict_recall(spark: SparkSession, root: str, cut: dt.datetime = RECALL_CUT) -> DataFrame:
    """The chance of recall of every answer from ``cut`` on, learned from those before it.

    The learned table is written, so that later reviews can be scored without learning again.
    """
    rows = recall.recall_rows(_sequence(spark, root))
    first = int(cut.timestamp() * 1000)
    model = write_table(recall.learn_recall(rows.where(F.col("review_id") < first)), new_run_dir(spark, "recall-model"))
    return recall.predict_recall(rows.where(F.col("review_id") >= first), model)


def note_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """The notes that are hard in themselves: the chance to recall each of them after 30 days."""
    return difficulty_of_notes(_sequence(spark, root), days=30).withColumnRenamed("recall", "recall_after_30_days")


def known_notes(staged: DataFrame, languages: tuple[str, ...] = (*DEFAULT_ALLOWED, UNKNOWN)) -> DataFrame:
    """Notes known at the end of each study day, per language and in all.

    ``staged`` has a row per review. A note is known while its latest review has an interval
    of at least ``KNOWN_SECONDS``, so it can be lost again. Every day has a row for each language.
    """
    known = F.coalesce(F.col("ivl") >= KNOWN_SECONDS, F.lit(False)).cast("int")
    days = staged.where(F.col("note_id").isNotNull()).groupBy("note_id", "language", utc_date_of_millis("review_id").alias("study_date")).agg(
        F.max(F.struct("review_id", known.alias("known")))["known"].alias("known")
    )
    before = F.lag("known", 1, 0).over(Window.partitionBy("note_id").orderBy("study_date"))
    # One row per day, with what each language gained that day: a calendar, whatever the input.
    change = days.select("study_date", "language", (F.col("known") - before).alias("gain"))
    by_day = change.groupBy("study_date").agg(*[F.sum(F.when(F.col("language") == c, F.col("gain")).otherwise(0)).alias(c) for c in languages])
    so_far = Window.orderBy("study_date")
    rows = F.array(*[F.struct(F.lit(c).alias("language"), F.sum(c).over(so_far).alias("known_notes")) for c in languages])
    every = F.sum(sum((F.col(c) for c in languages), F.lit(0))).over(so_far)
    return by_day.select("study_date", every.alias("all_known_notes"), rows.alias("rows")).select(
        "study_date", F.inline("rows"), "all_known_notes"
    ).select("study_date", "language", "known_notes", "all_known_notes")


def known_notes_by_language(spark: SparkSession, root: str) -> DataFrame:
    """How the vocabulary grew: notes known at the end of each study day, per language."""
    notes = newest_versions(inputs.note_versions(spark, root), count_versions=False)
    tagged = inputs.warehouse_notes(notes, inputs.detectors(spark, root))
    return known_notes(inputs.note_intervals(spark, root, tagged))


# Reference statements of the results above, in DuckDB SQL over the export tables.
REVIEW_CARD_STATE_SQL = """
WITH reviews AS (
  SELECT id, cid, ease, id // 1000 AS second FROM review_log
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
versions AS (
  SELECT * FROM card_versions
  QUALIFY row_number() OVER (PARTITION BY id, "mod" ORDER BY exported_at DESC) = 1)
SELECT r.id AS review_id, r.cid AS card_id, r.ease, v."mod" AS card_mod, v.did, v.type AS card_type,
       CASE WHEN v.ivl < 0 THEN -v.ivl ELSE v.ivl * 86400 END AS "interval", v.factor, v.reps, v.lapses
FROM reviews r LEFT JOIN versions v ON v.id = r.cid AND v."mod" < r.second
QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY v."mod" DESC NULLS LAST) = 1
"""

FORGETTING_CURVE_SQL = STAGED_NOTE_IDS + """,
gaps AS (
  SELECT ease, (review_id - lag(review_id) OVER (PARTITION BY note_id ORDER BY review_id)) // 86400000 AS days
  FROM staged WHERE note_id IS NOT NULL)
SELECT days AS days_since_last, count(*) AS reviews, count(*) FILTER (WHERE ease > 1) AS recalled,
       count(*) FILTER (WHERE ease > 1) / count(*) AS recall_rate
FROM gaps WHERE days IS NOT NULL AND ease BETWEEN 1 AND 4 GROUP BY days
"""

DAILY_STUDY_SQL = STAGED_NOTE_IDS + """,
dated AS (SELECT *, CAST(make_timestamp(review_id * 1000) AS DATE) AS study_date FROM staged),
firsts AS (SELECT note_id, min(study_date) AS first_date FROM dated GROUP BY note_id)
SELECT study_date, count(*) AS reviews, CAST(coalesce(sum("time"), 0) AS DECIMAL(29, 3)) / 1000 AS answer_seconds,
       count(*) FILTER (WHERE ease = 1) AS again_presses, count(DISTINCT note_id) AS notes,
       count(DISTINCT CASE WHEN first_date = study_date THEN note_id END) AS new_notes
FROM dated LEFT JOIN firsts USING (note_id) GROUP BY study_date
"""

LOADED_BY_DECK_SQL = REVIEW_RUNS + """,
loaded AS (SELECT cid, fday FROM rev r WHERE EXISTS (
  SELECT 1 FROM marked m WHERE r.fday <= m.day AND r.id > m.mark_before)),
decks AS (
  SELECT id, did FROM card_versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) = 1)
SELECT fday AS load_date, did, count(*) AS reviews
FROM loaded LEFT JOIN decks ON decks.id = loaded.cid GROUP BY fday, did
"""

# Notes known at the end of each study day, whatever their language.
KNOWN_NOTES_SQL = """
WITH card AS (SELECT id, nid FROM card_versions QUALIFY row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) = 1),
review AS (SELECT id, cid, ivl FROM review_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1),
seen AS (SELECT r.id, c.nid, CAST(make_timestamp(r.id * 1000) AS DATE) AS day, coalesce(CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END >= 1814400, false) AS known
         FROM review r JOIN card c ON c.id = r.cid WHERE c.nid IN (SELECT id FROM note_versions)),
days AS (SELECT DISTINCT day FROM seen)
SELECT day, (SELECT count(*) FILTER (WHERE last) FROM (SELECT arg_max(known, id) AS last FROM seen WHERE seen.day <= days.day GROUP BY nid)) FROM days
"""
