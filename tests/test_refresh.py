"""Incremental maintenance and the daily refresh agree with full rebuilds and simulations."""

from __future__ import annotations

from pyspark.sql import functions as F

from recallkit.plans import daily_load, refresh, reporting
from tests.conftest import assert_same_rows, collection, duckdb_rows

SEQUENCE = ["review_id", "note_id", "ease", "total_note_reviews", "review_rank_for_note",
            "review_rank_for_note_percentile", "minutes_since_last_review",
            "ease_difference_from_last", "ease_difference_from_first", "first_ease"]


def test_touched_note_refresh_equals_full_rebuild(spark):
    root = collection("sf0.01")
    incremental = refresh.refresh_report_for_touched_notes(spark, root)
    full = reporting.review_report_job(spark, root)
    assert_same_rows(incremental.collect(), full.collect(), "touched refresh")


def test_note_loads_match_daily_simulation(spark):
    root = collection("sf0.01")
    loaded = daily_load.incremental_load_notes(spark, root)
    assert_same_rows(loaded.select("id", "modif_date").collect(),
                     duckdb_rows(root, daily_load.INCREMENTAL_NOTE_CURSORS_SQL), "notes")
    rows = loaded.collect()
    assert all(r.language in ("pt", "pl", "it", "NULL") and r.word is not None for r in rows)


def test_daily_refresh_report_over_loaded_tables(spark, tmp_path):
    root = collection("sf0.01")
    report = refresh.daily_refresh(spark, root, str(tmp_path / "wh"))
    reviews = duckdb_rows(root, daily_load.INCREMENTAL_REVIEWS_SQL)
    cards = duckdb_rows(root, daily_load.INCREMENTAL_CARDS_SQL)
    notes = {r[0] for r in duckdb_rows(root, daily_load.INCREMENTAL_NOTE_CURSORS_SQL)}
    card_note = {r[0]: r[1] for r in cards}
    expected_ids = {r[0] for r in reviews if card_note.get(r[1]) in notes}
    got = report.select("review_id", "note_id").collect()
    assert {r.review_id for r in got} == expected_ids
    assert len(got) == len(expected_ids)
    # A second run over the same exports changes nothing.
    again = refresh.daily_refresh(spark, root, str(tmp_path / "wh"))
    assert_same_rows(again.collect(), report.collect(), "rerun")
    assert report.where(F.col("review_rank_for_note") > F.col("total_note_reviews")).count() == 0
