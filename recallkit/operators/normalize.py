"""Conforming raw rows to the warehouse schemas (units and column names)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions.units import answer_seconds, interval_seconds, reps_left, review_timestamp


def transform_reviews(revlog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Reviews in warehouse form: intervals and answer time in seconds, id as a timestamp.

    Columns named in ``keep`` are carried along unchanged after the warehouse columns.
    """
    return revlog.select(
        F.col("id").cast("long").alias("id"),
        F.col("cid").cast("long").alias("card_id"),
        F.col("ease").cast("short").alias("ease"),
        interval_seconds("ivl").alias("ivl"),
        interval_seconds("lastIvl").alias("lastivl"),
        answer_seconds("time").alias("time"),
        F.col("type").cast("short").alias("type"),
        review_timestamp("id").alias("review_date"),
        *keep,
    )


def transform_cards(cards: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cards in warehouse form: interval in seconds, steps left modulo 1000.

    Columns named in ``keep`` are carried along unchanged after the warehouse columns.
    """
    return cards.select(
        F.col("id").cast("long").alias("id"),
        F.col("nid").cast("long").alias("note_id"),
        F.col("mod").cast("long").alias("modif_date"),
        F.col("type").cast("short").alias("type"),
        F.col("due").cast("long").alias("due"),
        interval_seconds("ivl").alias("interval"),
        F.col("factor").cast("long").alias("factor"),
        F.col("reps").cast("int").alias("reps"),
        F.col("lapses").cast("int").alias("lapses"),
        reps_left("left").alias("reps_left"),
        *keep,
    )
