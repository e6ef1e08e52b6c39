"""The daily high-watermark load, replayed over every export date in one pass.

A daily run extracts the rows whose cursor is above the stored mark, upserts them and
raises the mark to the largest cursor in the warehouse. Replaying hundreds of dates one
Spark job at a time would rescan the history once per date. The runs have a closed form
instead, computed here with aggregations and one small window:

* the mark after the run of date ``d`` is the start mark raised to the largest cursor
  among rows exported on or before ``d`` (the newest visible row is always loaded, since
  its cursor beats any smaller mark), so the marks of all dates are a running maximum
  over per-date maxima;
* a review is extracted exactly once, on the date it first arrives, if its id is above
  the mark in force when that run starts; otherwise it is never loaded;
* a card or note changes its newest visible version only on dates when a newer row of it
  arrives; that version is loaded iff its cursor beats the mark in force on that date, and
  the warehouse keeps the last version loaded.

The per-date tables have one row per calendar date, a size fixed by the calendar, so the
window over all dates runs in one task and the timeline is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallkit.functions.units import utc_date, utc_date_of_millis


def mark_timeline(per_day: DataFrame, start_mark: int) -> DataFrame:
    """Marks around each run: ``_day``, ``mark_before``, ``mark_after``.

    ``per_day`` holds one row per run date with the largest cursor exported that day in
    ``value`` (NULL when nothing of this table arrived that day).
    """
    w = Window.orderBy("_day")
    running = F.max("value").over(w.rowsBetween(Window.unboundedPreceding, 0))
    after = F.greatest(F.lit(start_mark), F.coalesce(running, F.lit(start_mark))).cast("long")
    with_after = per_day.select("_day", after.alias("mark_after"))
    return with_after.select(
        "_day",
        F.coalesce(F.lag("mark_after").over(w), F.lit(start_mark)).cast("long").alias("mark_before"),
        "mark_after",
    )


def review_arrivals(review_log: DataFrame) -> DataFrame:
    """Reviews as their first run sees them, with ``_day``, the UTC date of that run.

    A review can only be loaded on the date it first arrives, so of its copies the last one
    exported by the end of that date counts.
    """
    values = [c for c in review_log.columns if c not in ("id", "exported_at")]
    seen = F.struct(
        utc_date("exported_at").alias("_day"), (-F.unix_micros("exported_at")).alias("_latest"), *values
    )
    reviews = review_log.groupBy("id").agg(
        F.min(seen).alias("_seen"), F.min("exported_at").alias("first_exported_at")
    )
    return reviews.select(
        "id", *[F.col("_seen")[c].alias(c) for c in values], "first_exported_at", "_seen._day"
    )


def replay_review_runs(arrivals: DataFrame, start_mark: int,
                       review_log: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(arrivals with ``mark_before``/``mark_after`` and ``loaded``, the timeline).

    With ``review_log``, the rows that the arrivals come from, the marks follow from these: a
    later copy of a review never raises a running maximum, so no review has to be reduced for them.
    """
    if review_log is None:
        per_day = arrivals.groupBy("_day").agg(F.max("id").alias("value"))
    else:
        per_day = review_log.groupBy(utc_date("exported_at").alias("_day")).agg(F.max("id").alias("value"))
    timeline = mark_timeline(per_day, start_mark)
    judged = arrivals.join(F.broadcast(timeline), "_day").withColumn(
        "loaded", F.col("id") > F.col("mark_before")
    )
    return judged, timeline


def late_reviews(judged: DataFrame) -> DataFrame:
    """Reviews the replay never loads, with the mark they met and how late they were."""
    return judged.where(~F.col("loaded")).select(
        F.col("id").alias("review_id"),
        "first_exported_at",
        F.col("mark_before").alias("mark_at_arrival"),
        F.datediff(F.col("_day"), utc_date_of_millis("id")).cast("int").alias("days_late"),
    )


def version_events(versions: DataFrame, key: str = "id", cursor: str = "mod") -> DataFrame:
    """Per key and arrival date, the newest version visible after that date's deliveries.

    Two partial aggregations and a window per key over its arrival dates; a hot key has
    at most one row per calendar date here, whatever its number of deliveries.
    """
    others = [c for c in versions.columns if c not in (key, cursor, "exported_at")]
    dated = versions.withColumn("_day", utc_date("exported_at"))
    day_best = dated.groupBy(key, "_day").agg(
        F.max(F.struct(cursor, "exported_at", *others)).alias("_b")
    )
    w = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, 0)
    return day_best.select(key, "_day", F.max("_b").over(w).alias("_v"))


def replay_version_runs(versions: DataFrame, start_mark: int, key: str = "id",
                        cursor: str = "mod") -> tuple[DataFrame, DataFrame]:
    """(loaded events with ``_day``, ``_v``, ``mark_before``, ``first_load``; the timeline)."""
    per_day = versions.withColumn("_day", utc_date("exported_at")).groupBy("_day").agg(
        F.max(cursor).alias("value")
    )
    timeline = mark_timeline(per_day, start_mark)
    events = version_events(versions, key, cursor)
    loaded = events.join(F.broadcast(timeline), "_day").where(
        F.col("_v")[cursor] > F.col("mark_before")
    )
    first = Window.partitionBy(key).orderBy("_day")
    loaded = loaded.withColumn("first_load", F.row_number().over(first) == 1)
    return loaded, timeline


def final_versions(loaded: DataFrame, key: str = "id") -> DataFrame:
    """The last version each key loaded, as the raw columns of its row."""
    last = loaded.groupBy(key).agg(F.max(F.struct("_day", "_v")).alias("_l"))
    return last.select(key, "_l._v.*")
