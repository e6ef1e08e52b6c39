"""Jobs over a whole collection against plain restatements of what they return."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recallkit.operators.language import train_detectors
from recallkit.plans import daily_load, history, refresh, reporting
from recallkit.schemas import NOTE_VERSIONS
from recallkit.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, collection, duckdb_rows


def test_note_upsert_keeps_the_batch(spark):
    root = collection("sf0.001")
    found = refresh.upsert_notes_job(spark, root).select("id", "modif_date").collect()
    assert_same_rows(found, duckdb_rows(root, refresh.UPSERTED_NOTES_SQL), "notes")


def test_missed_note_updates_match_daily_simulation(spark):
    root = collection("sf0.001")
    sql = daily_load.MISSED_CARD_UPDATES_SQL
    for card, note in (("card_versions", "note_versions"), ("'cards'", "'notes'")):
        sql = sql.replace(card, note)
    assert_same_rows(daily_load.missed_note_updates(spark, root).collect(), duckdb_rows(root, sql), "missed notes")


def test_reruns_of_interrupted_loads_leave_the_same_reviews(spark):
    root = collection("sf0.001")
    found = daily_load.recover_interrupted_load(spark, root, dt.date(2024, 3, 1), dt.date(2024, 3, 4))
    assert_same_rows(found.collect(), duckdb_rows(root, daily_load.INCREMENTAL_REVIEWS_SQL), "reviews")


def test_trained_probabilities_match_plain_counts(spark):
    phrases = [("casa casa", "pt"), ("kot", "pl"), ("a kot", "pl")]  # made up
    table = train_detectors(spark.createDataFrame(phrases, "cleaned string, lang string")).table().collect()
    for model, sizes in (("primary", (1, 2, 3, 4)), ("fallback", (2, 3))):
        counts = {"pt": Counter(), "pl": Counter()}
        for text, lang in phrases:
            for word in text.split():
                padded = f" {word} "
                counts[lang].update(g for n in sizes for i in range(len(padded) - n + 1) if (g := padded[i : i + n]).strip())
        grams = set(counts["pt"]) | set(counts["pl"])
        found = {(r.gram, r.lang): r.log_prob_e6 for r in table if r.model == model}
        assert set(found) == {(g, c) for g in grams for c in counts}
        for (gram, lang), value in found.items():
            expected = math.log((counts[lang][gram] + 1) / (counts[lang].total() + len(grams) + 1))
            assert value == pytest.approx(1e6 * expected, abs=2)


def test_staging_with_a_repeated_review_is_refused(spark):
    staged = spark.createDataFrame([(1,), (2,), (1,)], "review_id long")
    with pytest.raises(reporting.DuplicateReviewError):
        reporting.assert_unique_reviews(staged)
    reporting.assert_unique_reviews(staged.where(F.col("review_id") == 2))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_note_history_matches_sql(spark, scale):
    root = collection(scale)
    found = history.note_history(spark, root)
    assert_same_rows(found.collect(), duckdb_rows(root, history.NOTE_PERIODS_SQL), "history")


def test_late_versions_change_and_split_periods(spark, tmp_path):
    day = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]

    def rows(*versions):  # made up: (modification time, fields, exported)
        return spark.createDataFrame([(1, "guid", 1, mod, 0, "", flds, at) for mod, flds, at in versions], NOTE_VERSIONS)

    old = [(10, "a", day[0]), (20, "a", day[0]), (30, "a", day[0]), (40, None, day[0]), (50, None, day[0])]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("note_history", history.note_periods(rows(*old)))
    # A version between two equal ones, and a later copy of one that differs.
    found = history.update_note_history(wh, rows(*old, (25, "b", day[1]), (50, "c", day[2])), day[1])
    assert sorted((r.valid_from, r.valid_to, r.flds, r.versions) for r in found.collect()) == [
        (10, 25, "a", 2), (25, 30, "b", 1), (30, 40, "a", 1), (40, 50, None, 1), (50, None, "c", 1)
    ]
