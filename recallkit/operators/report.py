"""Staging join and the per-review learning-progress report.

The report orders each note's reviews by id and derives rank, percentile, gaps and ease
changes. Sibling cards of a note share one sequence, so a single heavily reviewed card
makes one very large note. Large notes are therefore cut into their UTC days, which are read
off the review id itself. Each day is ranked on its own, and a summary with one row per large
note and day supplies what lies outside it: the reviews before that day, the last of them,
and the note's first ease. No task ever holds a whole large note. All other notes are ranked
whole, so every review is shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.functions.units import review_timestamp
from recallkit.operators.sizing import checked_broadcast
from recallkit.schemas import REPORT_COLUMNS, STAGING_COLUMNS

DAY_MILLIS = 86_400_000
# Notes of more reviews are ranked day by day. Spark keeps the windows of all others in memory.
LARGE_NOTE = 4_000
# Ease that the first review of a note is compared with.
FIRST_REVIEW_PREVIOUS_EASE = 10


def card_note_dimension(cards: DataFrame, notes: DataFrame) -> DataFrame:
    """One row per card: its note's id (NULL when the note is missing), word and language.

    ``cards`` has ``id`` and ``note_id``; ``notes`` has ``id``, ``word`` and ``language``.
    Joining the two dimensions first lets the review fact table take part in one join.
    """
    c = cards.select(F.col("id").alias("card_id"), F.col("note_id").alias("_nid"))
    n = notes.select(F.col("id").alias("_note_pk"), "word", "language")
    return c.join(n, c["_nid"] == n["_note_pk"], "left").select(
        "card_id", F.col("_note_pk").alias("note_id"), "word", "language"
    )


def stage_reviews(reviews: DataFrame, card_dim: DataFrame) -> DataFrame:
    """One staging row per review, orphans included, with its note's word and language.

    ``reviews`` is in warehouse form (``id``, ``card_id``, ...). ``note_id`` is the joined
    note's id, so it is NULL when either the card or the note is missing.
    """
    r = reviews.select(
        F.col("id").alias("review_id"), "card_id", "ease", "ivl", "time", "type"
    )
    d = card_dim.select(F.col("card_id").alias("_card_pk"), "note_id", "word", "language")
    # The date is the id read as a time, so it need not be shuffled beside it.
    staged = r.join(d, r["card_id"] == d["_card_pk"], "left").withColumn("review_date", review_timestamp("review_id"))
    return staged.select(*STAGING_COLUMNS)


def count_note_reviews(staged: DataFrame) -> DataFrame:
    """Staged reviews per note, with one group for the reviews that reach no note."""
    return staged.groupBy("note_id").agg(F.count(F.lit(1)).alias("total_reviews"))


def _minutes_between(current: Column, previous: Column) -> Column:
    gap = current - F.coalesce(previous, current)
    return (F.floor(gap / F.lit(60000)).cast("int") + F.lit(1)).cast("int")


def _percentile() -> Column:
    total, rank = F.col("total_note_reviews"), F.col("review_rank_for_note")
    return F.when(total == 1, F.lit(0.0)).otherwise((rank - 1).cast("double") / (total - 1).cast("double"))


def _finish(df: DataFrame) -> DataFrame:
    """Report columns from ``_rank``, ``_prev_id``, ``_prev_ease``, totals and first ease."""
    return df.select(
        "review_id", "ease", "ivl", "time", "type", review_timestamp("review_id").alias("review_date"),
        "word", "language", "note_id",
        F.col("total_note_reviews").cast("long").alias("total_note_reviews"),
        F.col("review_rank_for_note").cast("long").alias("review_rank_for_note"),
        _percentile().alias("review_rank_for_note_percentile"),
        _minutes_between(F.col("review_id"), F.col("_prev_id")).alias("minutes_since_last_review"),
        (F.col("ease").cast("int") - F.col("_prev_ease").cast("int")).alias("ease_difference_from_last"),
        (F.col("ease").cast("int") - F.col("first_ease").cast("int")).cast("short")
        .alias("ease_difference_from_first"),
        F.col("first_ease").cast("short").alias("first_ease"),
    )


def _large_note_days(rows: DataFrame) -> DataFrame:
    """What lies outside each day (``_day``) of the large notes, from their reviews."""
    days = rows.groupBy("note_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_review").alias("_first"), F.max("_review").alias("_last")
    )
    note = Window.partitionBy("note_id").orderBy("_day")
    whole = note.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return days.select(
        "note_id",
        "_day",
        F.sum("_n").over(whole).alias("_total"),
        (F.sum("_n").over(note) - F.col("_n")).alias("_before"),
        F.lag("_last").over(note).alias("_previous"),
        F.first("_first").over(note).alias("_note_first"),
    )


def note_sequence(rows: DataFrame, in_order: bool = False) -> DataFrame:
    """``rows`` with each review's place in its note's sequence.

    Adds the note's total and first ease, the rank, and the previous review's id and ease
    (a review's id when there is none: NULL, and the starting ease). With ``in_order``, the
    rows come in the order of notes and reviews.
    """
    columns = rows.columns
    rows = rows.where(F.col("note_id").isNotNull() & F.col("review_id").isNotNull())
    # At most one row for every LARGE_NOTE reviews.
    large = rows.groupBy("note_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > LARGE_NOTE)
    large = F.broadcast(large.select("note_id", F.lit(True).alias("_large")))
    day = F.floor(F.col("review_id") / F.lit(DAY_MILLIS))
    review = F.struct("review_id", F.col("ease").cast("int").alias("ease"))
    reviews = rows.select("note_id", day.alias("_day"), review.alias("_review")).join(large, "note_id", "left_semi")
    days = checked_broadcast(_large_note_days(reviews))

    # Other notes are a single part, named by no day.
    rows = rows.join(large, "note_id", "left").withColumn("_day", F.when(F.col("_large"), day).otherwise(F.lit(0)))
    rows = rows.join(days, ["note_id", "_day"], "left")
    if in_order:
        rows = rows.repartitionByRange("note_id", "_day")
    part = Window.partitionBy("note_id", "_day").orderBy("review_id")
    whole = part.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    previous = F.coalesce(F.lag(review).over(part), F.col("_previous"))
    return rows.select(
        *columns,
        F.coalesce("_total", F.count(F.lit(1)).over(whole)).alias("total_note_reviews"),
        F.coalesce("_note_first", F.first(review).over(whole))["ease"].alias("first_ease"),
        (F.coalesce("_before", F.lit(0)) + F.row_number().over(part)).alias("review_rank_for_note"),
        previous["review_id"].alias("_prev_id"),
        F.when(previous.isNull(), F.lit(FIRST_REVIEW_PREVIOUS_EASE))
        .otherwise(previous["ease"]).alias("_prev_ease"),
    )


def review_report(staged: DataFrame, in_order: bool = True) -> DataFrame:
    """The learning-progress report over staged reviews that reach a note, in note order if wanted."""
    return _finish(note_sequence(staged.select(*STAGING_COLUMNS), in_order)).select(*REPORT_COLUMNS)


def note_progress_summary(report: DataFrame) -> DataFrame:
    """One row per note: counts, first and last review, largest gap and 'again' presses."""
    agg = report.groupBy("note_id").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        F.min(F.struct("review_id", "review_date", "ease")).alias("_first"),
        F.max(F.struct("review_id", "review_date", "ease")).alias("_last"),
        F.max("minutes_since_last_review").alias("max_minutes_between"),
        F.sum(F.when(F.col("ease") == 1, 1).otherwise(0)).cast("long").alias("again_presses"),
    )
    return agg.select(
        "note_id",
        "total_reviews",
        F.col("_first")["review_date"].alias("first_review_date"),
        F.col("_last")["review_date"].alias("last_review_date"),
        F.col("_first")["ease"].alias("first_ease"),
        F.col("_last")["ease"].alias("last_ease"),
        "max_minutes_between",
        "again_presses",
    )


def orphan_reviews(reviews: DataFrame, cards: DataFrame, note_ids: DataFrame) -> DataFrame:
    """Reviews whose card is missing (``no_card``) or whose card's note is missing (``no_note``).

    ``reviews`` has ``id`` and ``cid``; ``cards`` is the newest version per card with
    ``id`` and ``nid``; ``note_ids`` has the distinct ``id`` of every note.
    """
    r = reviews.select(F.col("id").alias("review_id"), F.col("cid").alias("card_id"))
    c = cards.select(F.col("id").alias("_cid"), F.col("nid").alias("_nid"))
    n = note_ids.select(F.col("id").alias("_note"), F.lit(True).alias("_has_note"))
    joined = r.join(c, r["card_id"] == c["_cid"], "left").join(
        n, F.col("_nid") == n["_note"], "left"
    )
    reason = (
        F.when(F.col("_cid").isNull(), F.lit("no_card"))
        .when(F.col("_has_note").isNull(), F.lit("no_note"))
    )
    return joined.select(
        "review_id",
        "card_id",
        F.when(F.col("_cid").isNotNull(), F.col("_nid")).alias("note_id"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def approx_review_percentile(staged: DataFrame) -> DataFrame:
    """Per-review percentile within its note, without sorting any large note as a whole.

    Of such a note, only the reviews of one day are sorted together. The value is that of the report, so
    it is well within any bound asked of an approximation, for notes of every size.
    """
    rows = staged.where(F.col("note_id").isNotNull()).select("review_id", "note_id", "ease")
    return note_sequence(rows).select(
        "review_id", "note_id", F.col("total_note_reviews").cast("long").alias("total_note_reviews"),
        _percentile().alias("approx_percentile"),
    )
