"""The daily incremental load and its replays over all export dates.

``run_review_load`` is one real daily run against a warehouse: read the stored mark,
extract newer reviews, upsert them, write the table, then store the advanced mark. The
replay jobs compute the outcome of one such run per export date in closed form (see
``recallkit.operators.replay``) and write the resulting warehouse and marks, data first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.functions.units import utc_date
from recallkit.operators import marks as mk
from recallkit.operators import replay as rp
from recallkit.operators.language import Detectors
from recallkit.operators.normalize import transform_cards, transform_reviews
from recallkit.operators.sizing import materialize
from recallkit.operators.upsert import upsert
from recallkit.operators.versions import distinct_reviews, newest_versions
from recallkit.plans import inputs
from recallkit.schemas import TRACKED_TABLES
from recallkit.session import new_run_dir
from recallkit.sources.warehouse import Warehouse

def start_mark(marks: DataFrame, table_name: str) -> int:
    """The stored mark of one table; a missing row or NULL reads as 0 (one value to the driver)."""
    row = mk.read_marks(marks, (table_name,)).collect()[0]
    return int(row["mark"])


def _store(wh: Warehouse, table: str, data: DataFrame, marks: DataFrame, name: str,
           value: int) -> DataFrame:
    """Write the table's new state, then (only then) the advanced mark."""
    wh.write(table, data)
    values = marks.sparkSession.createDataFrame([(name, value)], "table_name string, value long")
    wh.write_marks(mk.advance_marks(marks, values))
    return wh.read(table)


def _warehouse(spark: SparkSession, root: str, warehouse_root: str | None) -> Warehouse:
    wh = Warehouse(spark, warehouse_root or new_run_dir(spark, "warehouse"))
    wh.init_tables()
    if not wh.exists("etl_high_watermarks"):
        wh.write_marks(mk.seed_marks(inputs.load_marks(spark, root)))
    return wh


def _final_mark(timeline: DataFrame, start: int) -> int:
    row = timeline.agg(F.max("mark_after").alias("m")).collect()[0]
    return max(start, int(row["m"])) if row["m"] is not None else start


def _exported(rows: DataFrame, before: dt.datetime | None) -> DataFrame:
    return rows if before is None else rows.where(F.col("exported_at") < F.lit(before))


def load_reviews(wh: Warehouse, reviews: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Replay the review loads of every export date into ``wh``; returns the review table.

    With ``before``, here and in the loads below, only exports before that instant are replayed.
    """
    marks = wh.read_marks()
    start = start_mark(marks, "revlog")
    # Ids up to the mark are never loaded.
    reviews = _exported(reviews, before).where(F.col("id") > F.lit(start))
    judged, timeline = rp.replay_review_runs(rp.review_arrivals(reviews), start, reviews)
    batch = transform_reviews(judged.where("loaded"))
    data = upsert(wh.read("raw_revlog"), batch, "id")
    return _store(wh, "raw_revlog", data, marks, "revlog", _final_mark(timeline, start))


def _load_versions(versions: DataFrame, wh: Warehouse, name: str, table: str, conform) -> DataFrame:
    marks = wh.read_marks()
    start = start_mark(marks, name)
    loaded, timeline = rp.replay_version_runs(versions, start)
    # Written once, as notes read their field strings both to tag them and to be stored.
    batch = conform(materialize(rp.final_versions(loaded), "loaded-versions"))
    data = upsert(wh.read(table), batch, "id")
    return _store(wh, table, data, marks, name, _final_mark(timeline, start))


def load_cards(wh: Warehouse, versions: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    return _load_versions(_exported(versions, before), wh, "cards", "raw_cards", transform_cards)


def load_notes(wh: Warehouse, versions: DataFrame, dets: Detectors, before: dt.datetime | None = None) -> DataFrame:
    return _load_versions(_exported(versions, before), wh, "notes", "raw_notes",
                          lambda rows: inputs.warehouse_notes(rows, dets, wh))


def incremental_load_reviews(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    return load_reviews(_warehouse(spark, root, warehouse_root), inputs.reviews(spark, root))


def incremental_load_cards(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    return load_cards(_warehouse(spark, root, warehouse_root), inputs.card_versions(spark, root))


def incremental_load_notes(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    return load_notes(_warehouse(spark, root, warehouse_root), inputs.note_versions(spark, root), inputs.detectors(spark, root))


def incremental_load_marks(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """The mark table after replaying the loads of reviews, cards and notes."""
    wh = _warehouse(spark, root, warehouse_root)
    load_reviews(wh, inputs.reviews(spark, root))
    load_cards(wh, inputs.card_versions(spark, root))
    load_notes(wh, inputs.note_versions(spark, root), inputs.detectors(spark, root))
    return wh.read_marks()


def late_review_audit(spark: SparkSession, root: str) -> DataFrame:
    """Reviews the daily loads never load, because the mark passed them before they arrived."""
    start = start_mark(inputs.load_marks(spark, root), "revlog")
    judged, _ = rp.replay_review_runs(rp.review_arrivals(inputs.reviews(spark, root)), start)
    return rp.late_reviews(judged)


def _missed_updates(versions: DataFrame, loaded_final: DataFrame, out_key: str) -> DataFrame:
    mods = versions.select("id", "mod").distinct()
    state = loaded_final.select("id", F.col("mod").alias("loaded_mod"))
    joined = mods.join(state, "id", "left")
    per_key = joined.groupBy("id").agg(
        F.max("mod").alias("newest_mod"),
        F.max("loaded_mod").alias("loaded_mod"),
        F.count(
            F.when(F.col("loaded_mod").isNull() | (F.col("mod") > F.col("loaded_mod")), F.lit(1))
        ).alias("versions_missed"),
    )
    return per_key.where(
        F.col("loaded_mod").isNull() | (F.col("newest_mod") > F.col("loaded_mod"))
    ).select(F.col("id").alias(out_key), "loaded_mod", "newest_mod", "versions_missed")


def missed_card_updates(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose loaded state is older than their newest exported version, or never loaded."""
    versions = inputs.card_versions(spark, root)
    loaded, _ = rp.replay_version_runs(versions, start_mark(inputs.load_marks(spark, root), "cards"))
    return _missed_updates(versions, rp.final_versions(loaded), "card_id")


def missed_note_updates(spark: SparkSession, root: str) -> DataFrame:
    """Notes whose loaded state is older than their newest exported version, or never loaded."""
    versions = inputs.note_versions(spark, root)
    loaded, _ = rp.replay_version_runs(versions, start_mark(inputs.load_marks(spark, root), "notes"))
    return _missed_updates(versions, rp.final_versions(loaded), "note_id")


def replay_after_lost_marks(spark: SparkSession, root: str) -> DataFrame:
    """After the daily card loads, reset every mark to 0 and run the load once more."""
    wh = _warehouse(spark, root, None)
    load_cards(wh, inputs.card_versions(spark, root))
    reset = wh.read_marks().select(
        "table_name",
        F.when(F.col("table_name").isin(list(TRACKED_TABLES)), F.lit(0).cast("long"))
        .otherwise(F.col("last_processed")).alias("last_processed"),
    )
    wh.write_marks(reset)
    return run_version_load(wh, inputs.card_versions(spark, root), "cards", "raw_cards", transform_cards)


def _end_of(day: dt.date | None) -> dt.datetime | None:
    """The instant at which a UTC date ends."""
    return day and dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def run_version_load(wh: Warehouse, versions: DataFrame, name: str, table: str, conform,
                     run_day: dt.date | None = None) -> DataFrame:
    """One real daily run for cards or notes over rows exported on or before ``run_day``, if given.

    Only versions past the mark are reduced: if a key's newest version is past it, it is among them.
    """
    marks = wh.read_marks()
    mark = start_mark(marks, name)
    versions = _exported(versions, _end_of(run_day)).where(F.col("mod") > F.lit(mark))
    batch = conform(newest_versions(versions, count_versions=False))
    # Rows loaded earlier are not past the mark, so what was written now decides the new one.
    written = wh.written(table, wh.upsert(table, batch, ["id"], upsert))
    top = written.agg(F.max("modif_date").alias("m")).collect()[0]["m"]
    new_mark = max(mark, int(top)) if top is not None else mark
    values = marks.sparkSession.createDataFrame([(name, new_mark)], "table_name string, value long")
    wh.write_marks(mk.advance_marks(marks, values))
    return wh.read(table)


def run_review_load(wh: Warehouse, review_log: DataFrame, run_day: dt.date | None = None,
                    store_mark: bool = True) -> DataFrame:
    """One real daily review run over rows exported on or before ``run_day``, if given.

    The data is written before the mark. With ``store_mark=False`` the run stops between
    the two, as a crash there would; rerunning the day from the old mark is then safe,
    because the keyed upsert rewrites the same rows.
    """
    marks = wh.read_marks()
    mark = start_mark(marks, "revlog")
    visible = _exported(review_log, _end_of(run_day)).where(F.col("id") > F.lit(mark))
    batch = transform_reviews(distinct_reviews(visible).drop("first_exported_at", "last_exported_at", "copies"))
    # Written in few files, as it is read to find the touched months, to merge and for the mark.
    batch = materialize(batch, "review-batch")
    wh.upsert("raw_revlog", batch, ["id"], upsert)
    top = batch.agg(F.max("id").alias("m")).collect()[0]["m"]
    if store_mark:
        new_mark = max(mark, int(top)) if top is not None else mark
        values = marks.sparkSession.createDataFrame([("revlog", new_mark)], "table_name string, value long")
        wh.write_marks(mk.advance_marks(marks, values))
    return wh.read("raw_revlog")


def recover_interrupted_load(spark: SparkSession, root: str,
                             first_day: dt.date = dt.date(2024, 3, 1),
                             last_day: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Daily review loads where every run in ``[first_day, last_day]`` stops before its mark.

    Dates before the window are replayed in closed form; each date in the window runs for
    real, is interrupted after its data write, and is rerun from the old mark; dates after
    the window continue in closed form from the stored state.
    """
    wh = _warehouse(spark, root, None)
    review_log = inputs.reviews(spark, root)
    load_reviews(wh, review_log, before=_end_of(first_day - dt.timedelta(days=1)))

    days = [
        r["_day"] for r in review_log.select(utc_date("exported_at").alias("_day"))
        .where((F.col("_day") >= F.lit(first_day)) & (F.col("_day") <= F.lit(last_day)))
        .distinct().orderBy("_day").collect()
    ]
    # Marks only rise, so no run of these dates needs more of the log than this.
    mark = start_mark(wh.read_marks(), "revlog")
    due = materialize(_exported(review_log, _end_of(last_day)).where(F.col("id") > F.lit(mark)), "due-reviews")
    for day in days:
        run_review_load(wh, due, day, store_mark=False)
        run_review_load(wh, due, day, store_mark=True)

    # The mark has passed every review exported so far: all others first arrive after these dates.
    return load_reviews(wh, review_log)


def daily_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Per run date and table: rows extracted, inserted and updated, and the mark stored."""
    marks = inputs.load_marks(spark, root)
    reviews = inputs.reviews(spark, root)
    cards = inputs.card_versions(spark, root)
    notes = inputs.note_versions(spark, root)
    days = (
        reviews.select(utc_date("exported_at").alias("_day"))
        .union(cards.select(utc_date("exported_at").alias("_day")))
        .union(notes.select(utc_date("exported_at").alias("_day")))
        .distinct()
    )

    judged, _ = rp.replay_review_runs(rp.review_arrivals(reviews), start_mark(marks, "revlog"))
    review_stats = judged.where("loaded").groupBy("_day").agg(
        F.count(F.lit(1)).alias("extracted"), F.count(F.lit(1)).alias("inserted")
    ).withColumn("table_name", F.lit("revlog"))
    review_values = reviews.groupBy(utc_date("exported_at").alias("_day")).agg(
        F.max("id").alias("value")
    ).withColumn("table_name", F.lit("revlog"))

    parts_stats = [review_stats]
    parts_values = [review_values]
    starts = {"revlog": start_mark(marks, "revlog")}
    for name, versions in (("cards", cards), ("notes", notes)):
        starts[name] = start_mark(marks, name)
        loaded, _ = rp.replay_version_runs(versions, starts[name])
        parts_stats.append(
            loaded.groupBy("_day").agg(
                F.count(F.lit(1)).alias("extracted"),
                F.count(F.when(F.col("first_load"), F.lit(1))).alias("inserted"),
            ).withColumn("table_name", F.lit(name))
        )
        parts_values.append(
            versions.groupBy(utc_date("exported_at").alias("_day")).agg(F.max("mod").alias("value"))
            .withColumn("table_name", F.lit(name))
        )

    stats = parts_stats[0]
    for p in parts_stats[1:]:
        stats = stats.unionByName(p)
    values = parts_values[0]
    for p in parts_values[1:]:
        values = values.unionByName(p)

    grid = days.select("_day", F.explode(F.array(*[F.lit(t) for t in TRACKED_TABLES])).alias("table_name"))
    start_col = F.create_map(*[x for t in TRACKED_TABLES for x in (F.lit(t), F.lit(starts[t]))])
    w = Window.partitionBy("table_name").orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    table_start = start_col[F.col("table_name")]
    full = grid.join(F.broadcast(values), ["_day", "table_name"], "left").join(
        F.broadcast(stats), ["_day", "table_name"], "left"
    )
    extracted = F.coalesce(F.col("extracted"), F.lit(0)).cast("long")
    inserted = F.coalesce(F.col("inserted"), F.lit(0)).cast("long")
    return full.select(
        F.col("_day").alias("run_date"),
        "table_name",
        extracted.alias("extracted"),
        inserted.alias("inserted"),
        (extracted - inserted).alias("updated"),
        F.greatest(table_start, F.coalesce(F.max("value").over(w), table_start)).cast("long")
        .alias("mark_after"),
    )




# Reference statements in DuckDB SQL (session time zone UTC). They simulate the daily runs
# one date at a time with recursive CTEs, independently of the closed form used above.
REVIEW_RUNS = """
WITH RECURSIVE
rev AS (SELECT id, cid, ease, ivl, "lastIvl" AS last_ivl, "time" AS t, type,
               min(exported_at) OVER (PARTITION BY id) AS fe, CAST(exported_at AS DATE) AS fday
        FROM review_log
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY CAST(exported_at AS DATE), exported_at DESC) = 1),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS k
         FROM (SELECT DISTINCT CAST(exported_at AS DATE) AS day FROM review_log)),
start AS (SELECT coalesce((SELECT max(last_processed) FROM load_marks WHERE table_name = 'revlog'), 0) AS m),
runs(k, mark_before, mark_after) AS (
  SELECT 0, NULL::BIGINT, (SELECT m FROM start)
  UNION ALL
  SELECT runs.k + 1, runs.mark_after,
         greatest(runs.mark_after, coalesce((
           SELECT max(r.id) FROM rev r JOIN days d ON d.k = runs.k + 1
           WHERE r.fday <= d.day AND r.id > runs.mark_after), runs.mark_after))
  FROM runs WHERE runs.k < (SELECT max(k) FROM days)
),
marked AS (SELECT runs.*, d.day FROM runs JOIN days d ON d.k = runs.k)"""

INCREMENTAL_REVIEWS_SQL = REVIEW_RUNS + """
SELECT id, cid AS card_id, ease,
       CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END AS ivl,
       CASE WHEN last_ivl < 0 THEN -last_ivl ELSE last_ivl * 86400 END AS lastivl,
       CAST(CAST(t AS DECIMAL(19, 3)) / 1000 AS DECIMAL(19, 3)) AS "time",
       type, make_timestamp(id * 1000) AS review_date
FROM rev r
WHERE EXISTS (SELECT 1 FROM marked m WHERE r.fday <= m.day AND r.id > m.mark_before)
"""

LATE_REVIEWS_SQL = REVIEW_RUNS + """
SELECT r.id AS review_id, r.fe AS first_exported_at, m.mark_before AS mark_at_arrival,
       CAST(r.fday - CAST(make_timestamp(r.id * 1000) AS DATE) AS INTEGER) AS days_late
FROM rev r JOIN marked m ON m.day = r.fday
WHERE NOT EXISTS (SELECT 1 FROM marked x WHERE r.fday <= x.day AND r.id > x.mark_before)
"""

_CARD_RUNS = """
WITH RECURSIVE
cv AS (SELECT *, CAST(exported_at AS DATE) AS day FROM card_versions),
days AS (SELECT day, row_number() OVER (ORDER BY day) AS k FROM (SELECT DISTINCT day FROM cv)),
start AS (SELECT coalesce((SELECT max(last_processed) FROM load_marks WHERE table_name = 'cards'), 0) AS m),
newest AS (
  SELECT * FROM (
    SELECT d.k, c.*, row_number() OVER (PARTITION BY d.k, c.id ORDER BY c."mod" DESC, c.exported_at DESC) AS rn
    FROM days d JOIN cv c ON c.day <= d.day) WHERE rn = 1),
runs(k, mark_before, mark_after) AS (
  SELECT 0, NULL::BIGINT, (SELECT m FROM start)
  UNION ALL
  SELECT runs.k + 1, runs.mark_after,
         greatest(runs.mark_after, coalesce((
           SELECT max(n."mod") FROM newest n WHERE n.k = runs.k + 1 AND n."mod" > runs.mark_after),
           runs.mark_after))
  FROM runs WHERE runs.k < (SELECT max(k) FROM days)
),
loads AS (SELECT n.* FROM newest n JOIN runs ON runs.k = n.k WHERE n."mod" > runs.mark_before),
final AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY k DESC) AS last FROM loads)
          WHERE last = 1)"""

_CARD_COLUMNS = """
SELECT id, nid AS note_id, "mod" AS modif_date, type, due,
       CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END AS "interval",
       factor, reps, lapses, (("left" % 1000) + 1000) % 1000 AS reps_left"""

INCREMENTAL_CARDS_SQL = _CARD_RUNS + _CARD_COLUMNS + """
FROM final
"""

MISSED_CARD_UPDATES_SQL = _CARD_RUNS + """,
mods AS (SELECT DISTINCT id, "mod" FROM card_versions)
SELECT m.id AS card_id, max(f."mod") AS loaded_mod, max(m."mod") AS newest_mod,
       count(*) FILTER (WHERE f."mod" IS NULL OR m."mod" > f."mod") AS versions_missed
FROM mods m LEFT JOIN final f ON f.id = m.id
GROUP BY m.id
HAVING max(f."mod") IS NULL OR max(m."mod") > max(f."mod")
"""

CARDS_AFTER_LOST_MARKS_SQL = _CARD_RUNS + """,
rerun AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY "mod" DESC, exported_at DESC) AS rn2
  FROM card_versions) WHERE rn2 = 1 AND "mod" > 0),
merged AS (
  SELECT id, nid, "mod", type, due, ivl, factor, reps, lapses, "left" FROM rerun
  UNION ALL
  SELECT id, nid, "mod", type, due, ivl, factor, reps, lapses, "left" FROM final
  WHERE id NOT IN (SELECT id FROM rerun))
""" + _CARD_COLUMNS + """
FROM merged
"""

_NOTE_RUNS = _CARD_RUNS.replace("card_versions", "note_versions").replace("'cards'", "'notes'")

# Loaded notes after the daily runs: id and the cursor of the loaded version.
INCREMENTAL_NOTE_CURSORS_SQL = _NOTE_RUNS + """
SELECT id, "mod" AS modif_date FROM final
"""

