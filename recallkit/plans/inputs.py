"""Shared derivations from a collection folder of raw exports.

Every job reads the export tables with declared schemas and builds on these lazily:
distinct reviews, newest card and note versions, trained detectors and tagged notes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.functions.units import interval_seconds
from recallkit.operators.language import (
    Detectors,
    clean_phrases,
    new_tags,
    tag_field_strings,
    tag_key,
    train_detectors,
    with_tags,
)
from recallkit.operators.normalize import transform_reviews
from recallkit.operators.report import card_note_dimension, stage_reviews
from recallkit.operators.upsert import upsert
from recallkit.operators.versions import distinct_reviews, newest_versions
from recallkit.session import modified_at
from recallkit.sources.exports import scan_table
from recallkit.sources.warehouse import Warehouse

# Share of labelled phrases held out of training: phrase ids divisible by this.
HOLDOUT_MODULUS = 5


def reviews(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "review_log")


def card_versions(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "card_versions")


def note_versions(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "note_versions")


def load_marks(spark: SparkSession, root: str) -> DataFrame:
    return scan_table(spark, root, "load_marks")


class Exports(NamedTuple):
    """The rows that the daily job loads, as delivered."""

    reviews: DataFrame
    cards: DataFrame
    notes: DataFrame


def exports(spark: SparkSession, root: str) -> Exports:
    return Exports(reviews(spark, root), card_versions(spark, root), note_versions(spark, root))


def current_cards(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every card."""
    return newest_versions(card_versions(spark, root))


def card_notes(spark: SparkSession, root: str) -> DataFrame:
    """The note (``nid``) of every card by its newest version, from the columns that decide it."""
    versions = card_versions(spark, root).select("id", "nid", "mod", "exported_at")
    return newest_versions(versions, count_versions=False).select("id", "nid")


def current_notes(spark: SparkSession, root: str) -> DataFrame:
    """Newest version of every note."""
    return newest_versions(note_versions(spark, root))


def training_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned labelled phrases used for training (all but the held-out ids)."""
    phrases = clean_phrases(scan_table(spark, root, "labelled_phrases"))
    return phrases.where(F.col("phrase_id") % HOLDOUT_MODULUS != 0)


def held_out_phrases(spark: SparkSession, root: str) -> DataFrame:
    phrases = clean_phrases(scan_table(spark, root, "labelled_phrases"))
    return phrases.where(F.col("phrase_id") % HOLDOUT_MODULUS == 0)


_TRAINED: dict[tuple[str, str, int], Detectors] = {}


def detectors(spark: SparkSession, root: str) -> Detectors:
    """Primary and fallback detectors trained on the collection's labelled phrases.

    Training runs once per application and state of the phrases; later jobs reuse the written
    gram table, as a deployed job would load its trained model instead of retraining it.
    """
    phrases = f"{root.rstrip('/')}/labelled_phrases.parquet"
    key = (spark.sparkContext.applicationId, phrases, modified_at(spark, phrases))
    if key not in _TRAINED:
        _TRAINED[key] = train_detectors(training_phrases(spark, root))
    return _TRAINED[key]


def warehouse_notes(notes: DataFrame, dets: Detectors, wh: Warehouse | None = None) -> DataFrame:
    """Notes in warehouse form (``id``, ``modif_date``, ``word``, ``language``).

    With a warehouse, the tags of field strings are kept there, and only strings that it has
    not seen before are tagged.
    """
    notes = notes.select("id", "mod", "flds")
    if wh is None:
        tagged = tag_field_strings(notes, dets)
    else:
        keyed = notes.withColumn("tag", tag_key(F.col("flds"), dets))
        unseen = keyed.join(wh.read("field_tags").select("tag"), "tag", "left_anti")
        wh.upsert("field_tags", new_tags(unseen, dets), ["tag"], lambda known, new: upsert(known, new, "tag"))
        tagged = with_tags(keyed.drop("flds"), wh.read("field_tags"))
    return tagged.select(
        F.col("id").cast("long").alias("id"),
        F.col("mod").cast("long").alias("modif_date"),
        "word",
        "language",
    )


def warehouse_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct review, transformed."""
    return transform_reviews(distinct_reviews(reviews(spark, root)))


def staged_reviews(spark: SparkSession, root: str, dets: Detectors | None = None) -> DataFrame:
    """Staging rows over all exports: distinct reviews joined to the newest cards and notes."""
    dets = dets or detectors(spark, root)
    cards = card_notes(spark, root).withColumnRenamed("nid", "note_id")
    notes = warehouse_notes(current_notes(spark, root), dets)
    return stage_reviews(warehouse_reviews(spark, root), card_note_dimension(cards, notes))


def _note_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every note without its word and language."""
    return note_versions(spark, root).select("id").distinct().select(
        "id", F.lit(None).cast("string").alias("word"), F.lit(None).cast("string").alias("language")
    )


def note_intervals(spark: SparkSession, root: str, notes: DataFrame | None = None) -> DataFrame:
    """Each distinct review that reaches a note: ``review_id``, ``ivl``, ``note_id``, ``word``, ``language``.

    Reviews are reduced and joined with no other column, so that tasks hold short rows. ``notes``
    are in warehouse form; without them, word and language are NULL.
    """
    log = reviews(spark, root).select("id", "cid", "ivl", "exported_at")
    answered = distinct_reviews(log).select(
        F.col("id").alias("review_id"), F.col("cid").alias("card_id"), interval_seconds("ivl").alias("ivl")
    )
    cards = card_notes(spark, root).withColumnRenamed("nid", "note_id")
    noted = card_note_dimension(cards, _note_ids(spark, root) if notes is None else notes)
    return answered.join(noted.where(F.col("note_id").isNotNull()), "card_id").drop("card_id")


def staged_note_ids(spark: SparkSession, root: str) -> DataFrame:
    """Staging restricted to what needs no language: review id, ease, note id, dates."""
    cards = card_notes(spark, root).withColumnRenamed("nid", "note_id")
    return stage_reviews(warehouse_reviews(spark, root), card_note_dimension(cards, _note_ids(spark, root)))
