"""How likely a review is remembered, learned as recall rates by what is known before it.

A review is described by the time since its note was last reviewed and by the button pressed
then. Both fall into few classes, so the model is a table of fixed size. A class with few past
reviews leans on the rate of its gap, and a gap with few on the rate of all reviews.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Gaps in minutes: class 0 is a note's first review, each class after it is four times as wide.
GAP_CLASSES = 13
EASE_CLASSES = 6
UNKNOWN_EASE = EASE_CLASSES - 1
# A rate counts as much as this many reviews in the classes below it.
PRIOR_REVIEWS = 100.0


def recall_rows(sequence: DataFrame) -> DataFrame:
    """Reviews with an answer (ease 1 to 4) of a note sequence: ``recalled`` and their classes."""
    minutes = (F.col("review_id") - F.col("_prev_id")) / 60_000
    gap = F.least(F.floor(F.log2(minutes + 1) / 2) + 1, F.lit(GAP_CLASSES - 1))
    ease = F.when(F.col("_prev_ease").between(0, 4), F.col("_prev_ease")).otherwise(UNKNOWN_EASE)
    return sequence.where(F.col("ease").between(1, 4)).select(
        "review_id", "note_id", (F.col("ease") > 1).alias("recalled"),
        F.coalesce(gap, F.lit(0)).cast("long").alias("gap_class"), ease.cast("long").alias("ease_class"),
    )


def learn_recall(past: DataFrame) -> DataFrame:
    """The chance of recall of every pair of classes: ``gap_class``, ``ease_class``, ``probability``.

    Without any past review every chance is a half.
    """
    counts = past.groupBy("gap_class", "ease_class").agg(
        F.count("*").alias("n"), F.count_if("recalled").alias("k")
    )
    pairs = past.sparkSession.range(GAP_CLASSES * EASE_CLASSES).select(
        F.floor(F.col("id") / EASE_CLASSES).alias("gap_class"), (F.col("id") % EASE_CLASSES).alias("ease_class")
    )
    cells = pairs.join(counts, ["gap_class", "ease_class"], "left").fillna(0, ["n", "k"])

    def rate(window, prior: Column, weight: float) -> Column:
        n, k = (F.sum(c).over(window) for c in ("n", "k"))
        return (k + weight * prior) / (n + weight)

    overall = rate(Window.partitionBy(), F.lit(0.5), 2.0)
    of_gap = rate(Window.partitionBy("gap_class"), overall, PRIOR_REVIEWS)
    own = rate(Window.partitionBy("gap_class", "ease_class"), of_gap, PRIOR_REVIEWS)
    return cells.select("gap_class", "ease_class", own.alias("probability"))


def predict_recall(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Each row of ``recall_rows`` with its chance of recall; the model has one row per pair of classes."""
    return rows.join(F.broadcast(model), ["gap_class", "ease_class"]).select(
        "review_id", "note_id", "recalled", "probability"
    )
