"""Upsert jobs, the daily refresh and incremental maintenance of the report."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.operators import report as rep
from recallkit.operators.language import Detectors
from recallkit.operators.normalize import transform_cards, transform_reviews
from recallkit.operators.sizing import checked_broadcast
from recallkit.operators.upsert import upsert_cards, upsert_notes, upsert_reviews
from recallkit.operators.versions import distinct_reviews, newest_versions
from recallkit.plans import daily_load, inputs
from recallkit.plans.quarantine import set_aside
from recallkit.plans.reporting import assert_unique_reviews, write_table
from recallkit.schemas import REPORT_COLUMNS
from recallkit.session import new_run_dir
from recallkit.sources.warehouse import PARTITIONED, Warehouse

UTC = dt.timezone.utc
# Cut between the existing table and the batch in the upsert examples.
REVIEW_CUT = dt.datetime(2024, 1, 1, tzinfo=UTC)
VERSION_CUT = dt.datetime(2024, 7, 1, tzinfo=UTC)


def _upsert_into_new_table(spark: SparkSession, name: str, target: DataFrame, batch: DataFrame,
                           merge) -> DataFrame:
    """Commit the target as one version and the merged state as the next one."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.write(name, target)
    wh.write(name, merge(wh.read(name, target.schema), batch))
    return wh.read(name, target.schema)


def upsert_reviews_job(spark: SparkSession, root: str, cut: dt.datetime = REVIEW_CUT) -> DataFrame:
    reviews = distinct_reviews(inputs.reviews(spark, root))
    target = transform_reviews(reviews.where(F.col("first_exported_at") < F.lit(cut)))
    batch = transform_reviews(reviews.where(F.col("last_exported_at") >= F.lit(cut)))
    return _upsert_into_new_table(spark, "raw_revlog", target, batch, upsert_reviews)


def _split_versions(versions: DataFrame, cut: dt.datetime) -> tuple[DataFrame, DataFrame]:
    before = newest_versions(versions.where(F.col("exported_at") < F.lit(cut)), count_versions=False)
    after = newest_versions(versions.where(F.col("exported_at") >= F.lit(cut)), count_versions=False)
    return before, after


def upsert_cards_job(spark: SparkSession, root: str, cut: dt.datetime = VERSION_CUT) -> DataFrame:
    before, after = _split_versions(inputs.card_versions(spark, root), cut)
    return _upsert_into_new_table(spark, "raw_cards", transform_cards(before), transform_cards(after),
                                  upsert_cards)


def upsert_notes_job(spark: SparkSession, root: str, cut: dt.datetime = VERSION_CUT) -> DataFrame:
    dets = inputs.detectors(spark, root)
    before, after = _split_versions(inputs.note_versions(spark, root), cut)
    return _upsert_into_new_table(spark, "raw_notes", inputs.warehouse_notes(before, dets),
                                  inputs.warehouse_notes(after, dets), upsert_notes)


def rebuild_derived(wh: Warehouse) -> DataFrame:
    """Rebuild staging and the report in full from the warehouse tables.

    Staging has one row per review if its keys are unique; they are checked before either
    table is replaced.
    """
    reviews = wh.read("raw_revlog")
    cards = rep.card_note_dimension(wh.read("raw_cards"), wh.read("raw_notes"))
    assert_unique_reviews(reviews, "id")
    assert_unique_reviews(cards, "card_id")
    staged = rep.stage_reviews(reviews, cards)
    wh.write("staging", staged)
    staging = wh.read("staging", staged.schema)
    report = rep.review_report(staging)
    wh.write("report", report)
    return wh.read("report", report.schema)


def refresh_exports(wh: Warehouse, exports: inputs.Exports, dets: Detectors) -> DataFrame:
    """Replay the daily job of every export date, with rows that lack a key or cursor set aside.

    A failing load raises before anything is rebuilt, so the derived tables never mix
    stale and fresh data.
    """
    reviews, cards, notes = set_aside(wh, exports)
    daily_load.load_reviews(wh, reviews)
    daily_load.load_cards(wh, cards)
    daily_load.load_notes(wh, notes, dets)
    return rebuild_derived(wh)


def daily_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """The report after the daily job has run for every export date, in a warehouse made if absent."""
    wh = daily_load._warehouse(spark, root, warehouse_root)
    return refresh_exports(wh, inputs.exports(spark, root), inputs.detectors(spark, root))


def run_refresh(wh: Warehouse, exports: inputs.Exports, dets: Detectors, run_day: dt.date | None = None) -> DataFrame:
    """One run of the daily job: load what is past the stored marks, then rebuild the report.

    The marks reach the export scans as filters. Rows that lack a key or cursor are set aside.
    With ``run_day``, later exports are left for later runs. A failing load raises before
    anything is rebuilt.
    """
    end = daily_load._end_of(run_day)
    reviews, cards, notes = set_aside(wh, inputs.Exports(*[daily_load._exported(rows, end) for rows in exports]))
    daily_load.run_review_load(wh, reviews)
    daily_load.run_version_load(wh, cards, "cards", "raw_cards", transform_cards)
    daily_load.run_version_load(wh, notes, "notes", "raw_notes", lambda rows: inputs.warehouse_notes(rows, dets, wh))
    return rebuild_derived(wh)


def catch_up_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None,
                     outage: dt.datetime = VERSION_CUT) -> DataFrame:
    """The report after daily loads up to an outage and one single run once all exports are there."""
    wh = daily_load._warehouse(spark, root, warehouse_root)
    exports, dets = inputs.exports(spark, root), inputs.detectors(spark, root)
    daily_load.load_reviews(wh, exports.reviews, before=outage)
    daily_load.load_cards(wh, exports.cards, before=outage)
    daily_load.load_notes(wh, exports.notes, dets, before=outage)
    return run_refresh(wh, exports, dets)


def _touched_by(exports: inputs.Exports, cut: dt.datetime) -> DataFrame:
    """Notes (``note_id``) whose report rows may differ after rows exported from ``cut`` on.

    A note is touched when it gains a review, or when it or one of its cards (before or
    after the change) has a row exported since the cut.
    """
    since = F.col("exported_at") >= F.lit(cut)
    changed = exports.cards.where(since).select("id").distinct()
    reviewed = exports.reviews.where(since).select(F.col("cid").alias("id")).distinct()
    versions = exports.cards.select("id", "nid", "mod", "exported_at")
    old = newest_versions(versions.where(~since), count_versions=False).join(changed, "id", "left_semi")
    new = newest_versions(versions, count_versions=False).join(changed.union(reviewed).distinct(), "id", "left_semi")
    notes = old.select(F.col("nid").alias("note_id")).union(new.select("nid")).union(exports.notes.where(since).select("id"))
    return notes.where(F.col("note_id").isNotNull()).distinct()


def _report_of(exports: inputs.Exports, dets: Detectors, notes: DataFrame | None = None) -> DataFrame:
    """The report over all exports, or only of some notes (``note_id``).

    Reviews are first cut down to the cards of these notes, so nothing else is staged.
    """
    cards = newest_versions(exports.cards.select("id", "nid", "mod", "exported_at"), count_versions=False)
    cards, texts, reviews = cards.select("id", F.col("nid").alias("note_id")), exports.notes, exports.reviews
    if notes is not None:
        cards = cards.join(notes, "note_id", "left_semi").select("id", "note_id")
        texts = texts.join(notes, texts["id"] == notes["note_id"], "left_semi")
        reviews = reviews.join(cards, reviews["cid"] == cards["id"], "left_semi")
    words = inputs.warehouse_notes(newest_versions(texts, count_versions=False), dets)
    staged = rep.stage_reviews(transform_reviews(distinct_reviews(reviews)), rep.card_note_dimension(cards, words))
    return rep.review_report(write_table(staged, new_run_dir(staged.sparkSession, "staging")), in_order=False)


def refresh_touched_notes(wh: Warehouse, exports: inputs.Exports, dets: Detectors, cut: dt.datetime) -> DataFrame:
    """Bring the stored report by note up to date with the rows exported from ``cut`` on.

    The report lies in buckets of notes. Only buckets with a touched note are written anew, and
    only touched notes are computed anew.
    """
    touched = checked_broadcast(_touched_by(exports, cut))
    bucket = PARTITIONED["report_by_note"]
    buckets = [r[0] for r in touched.select(bucket(touched)).distinct().collect()]
    if buckets:
        rebuilt = _report_of(exports, dets, touched)
        kept = wh.read("report_by_note", rebuilt.schema, partitions=buckets).join(touched, "note_id", "left_anti")
        wh.replace("report_by_note", rebuilt.unionByName(kept), buckets)
    return wh.read("report_by_note").select(*REPORT_COLUMNS)


def refresh_report_for_touched_notes(spark: SparkSession, root: str, cut: dt.datetime = VERSION_CUT) -> DataFrame:
    """Build the report from rows exported before ``cut``, then bring only touched notes up to date."""
    exports, dets = inputs.exports(spark, root), inputs.detectors(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.write("report_by_note", _report_of(inputs.Exports(*[daily_load._exported(rows, cut) for rows in exports]), dets))
    return refresh_touched_notes(wh, exports, dets, cut)


# Reference statement of the card upsert in DuckDB SQL (session time zone UTC).
CARD_UPSERT_SQL = """
WITH ranked AS (
  SELECT *, exported_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' AS before_cut,
         row_number() OVER (PARTITION BY id, exported_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
                            ORDER BY "mod" DESC, exported_at DESC) AS rn
  FROM card_versions),
batch AS (SELECT * FROM ranked WHERE rn = 1 AND NOT before_cut),
target AS (SELECT * FROM ranked WHERE rn = 1 AND before_cut AND id NOT IN (SELECT id FROM batch)),
merged AS (SELECT * FROM batch UNION ALL SELECT * FROM target)
SELECT id, nid AS note_id, "mod" AS modif_date, type, due,
       CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END AS "interval",
       factor, reps, lapses, (("left" % 1000) + 1000) % 1000 AS reps_left
FROM merged
"""

# Note ids and cursors after the note upsert.
UPSERTED_NOTES_SQL = """
WITH ranked AS (
  SELECT id, "mod", exported_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' AS late,
         row_number() OVER (PARTITION BY id ORDER BY exported_at >= TIMESTAMPTZ '2024-07-01 00:00:00+00' DESC, "mod" DESC) AS rn
  FROM note_versions)
SELECT id, "mod" FROM ranked WHERE rn = 1
"""
