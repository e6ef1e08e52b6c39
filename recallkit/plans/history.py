"""The states every note was in, which the warehouse loses when it overwrites notes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.operators.sizing import checked_broadcast
from recallkit.plans import inputs
from recallkit.plans.refresh import VERSION_CUT
from recallkit.session import new_run_dir
from recallkit.sources.warehouse import PARTITIONED, Warehouse

HISTORY_TABLE = "note_history"


def note_periods(versions: DataFrame) -> DataFrame:
    """One row per note and period in which its type, tags and fields stayed the same.

    A note's versions are its modification times; of rows with the same one, that exported last
    counts. ``valid_to`` is NULL for the current period, and ``versions`` counts a period's versions.
    """
    content = F.struct("mid", "tags", "flds")
    latest = versions.groupBy(F.col("id").alias("note_id"), "mod").agg(F.max(F.struct("exported_at", content.alias("content")))["content"].alias("content"))
    note = Window.partitionBy("note_id").orderBy("mod")
    place, count = F.row_number().over(note), F.count(F.lit(1)).over(Window.partitionBy("note_id"))
    begins = (place == 1) | ~F.lag("content").over(note).eqNullSafe(F.col("content"))
    starts = latest.select("*", place.alias("place"), count.alias("all"), begins.alias("begins")).where("begins")
    return starts.select(
        "note_id", F.col("mod").alias("valid_from"), F.lead("mod").over(note).alias("valid_to"), "content.*",
        (F.coalesce(F.lead("place").over(note), F.col("all") + 1) - F.col("place")).cast("long").alias("versions"),
    )


def update_note_history(wh: Warehouse, versions: DataFrame, since: dt.datetime) -> DataFrame:
    """Bring the stored history up to date with versions exported from ``since`` on.

    Late versions can change or split earlier periods, so the notes that have new rows are
    computed anew, and only the buckets that hold them are written.
    """
    changed = versions.where(F.col("exported_at") >= F.lit(since)).select("id").distinct()
    changed = checked_broadcast(changed.select(F.col("id").alias("note_id")))
    bucket = PARTITIONED[HISTORY_TABLE]
    buckets = [r[0] for r in changed.select(bucket(changed)).distinct().collect()]
    periods = note_periods(versions.join(changed, versions["id"] == changed["note_id"], "left_semi"))
    if buckets:
        kept = wh.read(HISTORY_TABLE, periods.schema, partitions=buckets).join(changed, "note_id", "left_anti")
        wh.replace(HISTORY_TABLE, periods.unionByName(kept), buckets)
    return wh.read(HISTORY_TABLE, periods.schema)


def note_history(spark: SparkSession, root: str, cut: dt.datetime = VERSION_CUT) -> DataFrame:
    """Store the history of the notes exported before ``cut``, then update it with all later exports."""
    versions = inputs.note_versions(spark, root)
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.write(HISTORY_TABLE, note_periods(versions.where(F.col("exported_at") < F.lit(cut))))
    return update_note_history(wh, versions, cut)


# Reference statement of the history in DuckDB SQL.
NOTE_PERIODS_SQL = """
WITH v AS (
  SELECT id, "mod", mid, tags, flds FROM note_versions
  QUALIFY row_number() OVER (PARTITION BY id, "mod" ORDER BY exported_at DESC) = 1),
marked AS (
  SELECT *, CASE WHEN lag(id) OVER w IS NOT NULL AND lag(mid) OVER w IS NOT DISTINCT FROM mid
                  AND lag(tags) OVER w IS NOT DISTINCT FROM tags AND lag(flds) OVER w IS NOT DISTINCT FROM flds
             THEN 0 ELSE 1 END AS begins
  FROM v WINDOW w AS (PARTITION BY id ORDER BY "mod")),
numbered AS (SELECT *, sum(begins) OVER (PARTITION BY id ORDER BY "mod") AS period FROM marked),
periods AS (
  SELECT id, min("mod") AS valid_from, arg_min(struct_pack(mid := mid, tags := tags, flds := flds), "mod") AS content, count(*) AS versions
  FROM numbered GROUP BY id, period)
SELECT id AS note_id, valid_from, lead(valid_from) OVER (PARTITION BY id ORDER BY valid_from) AS valid_to,
       content.mid, content.tags, content.flds, versions
FROM periods
"""
