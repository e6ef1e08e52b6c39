"""Recall predictions, the quarantine load and the run after an outage."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from recallkit.operators import recall
from recallkit.operators.report import note_sequence
from recallkit.plans import daily_load, inputs, refresh, study
from recallkit.plans.quarantine import load_with_quarantine
from recallkit.schemas import CARD_VERSIONS, NOTE_VERSIONS, REVIEW_LOG
from recallkit.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows, collection, duckdb_rows

DAY = 86_400_000
AT = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)


def _predictions(spark, reviews, cut):
    rows = recall.recall_rows(note_sequence(spark.createDataFrame(reviews, "review_id long, note_id long, ease short")))
    model = recall.learn_recall(rows.where(F.col("review_id") < cut))
    return {r.review_id: r for r in recall.predict_recall(rows.where(F.col("review_id") >= cut), model).collect()}


def test_recall_depends_on_the_gap_and_not_on_the_answer_itself(spark):
    # Made-up reviews: notes reviewed daily are remembered, those reviewed every 40 days mostly not.
    reviews = [(i * DAY * gap + note, note, 1 if gap == 40 and i % 4 else 3)
               for note, gap in ((1, 1), (2, 1), (3, 40), (4, 40)) for i in range(1, 2000 // gap)]
    cut = 1000 * DAY
    found = _predictions(spark, reviews, cut)
    assert len(found) == sum(r[0] >= cut for r in reviews)
    assert all(0 < r.probability < 1 for r in found.values())
    share = sum(r[2] > 1 for r in reviews if r[0] < cut) / sum(r[0] < cut for r in reviews)

    def loss(chance):
        return -sum(math.log(chance(r) if r.recalled else 1 - chance(r)) for r in found.values())

    assert loss(lambda r: r.probability) < loss(lambda r: share)

    last = max(reviews)
    changed = _predictions(spark, [r for r in reviews if r != last] + [(last[0], last[1], 5 - last[2])], cut)
    assert changed[last[0]].probability == found[last[0]].probability


def test_recall_without_past_reviews(spark):
    assert _predictions(spark, [(5, 1, 3), (6, 1, None), (7, 1, 0)], 0)[5].probability == 0.5


def test_rows_without_key_or_cursor_are_set_aside(spark, tmp_path):
    # Made-up exports: every table has a good row, a repeated row without id, and cards and notes one without mod.
    reviews = [(9, 1, 0, 3, 1, 1, 2500, 1000, 1, AT)] + 2 * [(None, 7, 0, 3, 1, 1, 2500, 1000, 1, AT)]
    cards = [(i, 5, 1, 0, m, 0, 2, 0, 5, 3, 2500, 1, 0, 1001, AT) for i, m in ((1, 8), (None, 8), (2, None))]
    notes = [(i, "guid", 1, m, 0, "", "casa\x1fhouse", AT) for i, m in ((5, 8), (None, None), (6, None))]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    rejected = load_with_quarantine(
        wh, inputs.Exports(spark.createDataFrame(reviews, REVIEW_LOG), spark.createDataFrame(cards, CARD_VERSIONS),
                           spark.createDataFrame(notes, NOTE_VERSIONS)), inputs.detectors(spark, collection("sf0.01")),
    )
    assert sorted(map(str, (tuple(r)[:5] for r in rejected.collect()))) == sorted(map(str, [
        ("review_log", "null_key", None, None, 7), ("review_log", "null_key", None, None, 7),
        ("card_versions", "null_key", None, 8, 5), ("card_versions", "null_cursor", 2, None, 5),
        ("note_versions", "null_key", None, None, None), ("note_versions", "null_cursor", 6, None, None),
    ]))
    assert {t: [r.id for r in wh.read(t).collect()] for t in ("raw_revlog", "raw_cards", "raw_notes")} == {
        "raw_revlog": [9], "raw_cards": [1], "raw_notes": [5],
    }


def test_run_after_an_outage_loads_what_is_past_the_mark(spark, tmp_path):
    root, outage = collection("sf0.01"), refresh.VERSION_CUT
    before = Warehouse(spark, str(tmp_path / "before"))
    before.init_tables()
    before.write_marks(inputs.load_marks(spark, root))
    daily_load.load_reviews(before, inputs.reviews(spark, root), before=outage)
    mark = daily_load.start_mark(before.read_marks(), "revlog")

    report = refresh.catch_up_refresh(spark, root, str(tmp_path / "wh"))
    loaded = {r.id for r in Warehouse(spark, str(tmp_path / "wh")).read("raw_revlog").collect()}
    first = inputs.reviews(spark, root).groupBy("id").agg(F.min("exported_at").alias("first"))
    missed = {r.id for r in first.where(F.col("first") >= F.lit(outage)).collect()}
    assert missed & loaded == {i for i in missed if i > mark} != set()
    again = refresh.run_refresh(Warehouse(spark, str(tmp_path / "wh")), inputs.exports(spark, root), inputs.detectors(spark, root))
    assert_same_rows(again.collect(), report.collect(), "second run")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_known_notes_match_sql_and_add_up(spark, scale):
    root = collection(scale)
    rows = study.known_notes_by_language(spark, root).collect()
    by_day = {}
    for r in rows:
        by_day.setdefault(r.study_date, {})[r.language] = (r.known_notes, r.all_known_notes)
    assert all(set(of_day) == {"pt", "pl", "it", "NULL"} for of_day in by_day.values()) and len(rows) == 4 * len(by_day)
    assert all({sum(n for n, _ in of_day.values())} == {total for _, total in of_day.values()} for of_day in by_day.values())
    assert {day: of_day["pt"][1] for day, of_day in by_day.items()} == dict(duckdb_rows(root, study.KNOWN_NOTES_SQL))


def test_intervals_of_notes_are_those_of_staging_and_come_in_short_rows(spark, tmp_path):
    # Made-up reviews: one is exported twice, one has no card, and one a card without a note.
    log = [(1, 1, 0, 3, 5, 1, 2500, 9, 1, AT), (1, 1, 0, 3, 30, 1, 2500, 9, 1, AT + dt.timedelta(days=1)),
           (2, 2, 0, 3, -60, 1, 2500, 9, 1, AT), (3, 3, 0, 3, 1, 1, 2500, 9, 1, AT), (4, 4, 0, 3, None, 1, 2500, 9, 1, AT)]
    cards = [(i, n, 1, 0, 1, 0, 2, 0, 5, 3, 2500, 1, 0, 1001, AT) for i, n in ((1, 5), (2, 6), (4, 5))]
    for name, rows, schema in (("review_log", log, REVIEW_LOG), ("card_versions", cards, CARD_VERSIONS),
                               ("note_versions", [(5, "guid", 1, 1, 0, "", "casa", AT)], NOTE_VERSIONS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = inputs.note_intervals(spark, str(tmp_path))
    staged = inputs.staged_note_ids(spark, str(tmp_path)).where("note_id IS NOT NULL").select(*found.columns)
    assert_same_rows(found.collect(), staged.collect(), "intervals")
    assert found.count() == 2
    assert "factor" not in found._jdf.queryExecution().executedPlan().toString()
