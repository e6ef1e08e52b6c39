"""The daily job over built exports: rows without keys, changes beside tables, stored tags, touched notes."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from recallkit.operators.language import train_detectors
from recallkit.operators.normalize import transform_cards
from recallkit.operators.upsert import upsert_cards
from recallkit.plans import inputs, refresh
from recallkit.schemas import CARD_VERSIONS, NOTE_VERSIONS, REVIEW_LOG
from recallkit.sources import warehouse
from recallkit.sources.warehouse import Warehouse
from tests.conftest import assert_same_rows

UTC = dt.timezone.utc
DAY = 86_400_000
START = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp() * 1000)


def at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 23, tzinfo=UTC) + dt.timedelta(days=day)


def review(day, n, card):
    return (None if n is None else START + day * DAY + n, card, 0, 3, 1, 1, 2500, 1000, 1, at(day))


def card(day, i, note, mod):
    return (i, note, 1, 0, mod, 0, 2, 0, 5, 3, 2500, day, 0, 1001, at(day))


def note(day, i, mod, flds):
    return (i, "guid", 1, mod, 0, "", flds, at(day))


def exports(spark, reviews, cards, notes):
    return inputs.Exports(spark.createDataFrame(reviews, REVIEW_LOG), spark.createDataFrame(cards, CARD_VERSIONS),
                          spark.createDataFrame(notes, NOTE_VERSIONS))


@pytest.fixture(scope="module")
def detectors(spark):
    # Made-up phrases, only to have trained models.
    phrases = [("casa do gato", "pt"), ("kot i pies", "pl"), ("il gatto nero", "it"), ("the black cat", "en")]
    return train_detectors(spark.createDataFrame(phrases, "cleaned string, lang string"))


def new_warehouse(spark, path):
    wh = Warehouse(spark, str(path))
    wh.init_tables()
    wh.write_marks(spark.createDataFrame([(t, 0) for t in ("revlog", "cards", "notes")], "table_name string, last_processed long"))
    return wh


def test_runs_set_rows_without_keys_aside_once_and_rebuild_the_report(spark, tmp_path, detectors):
    good = ([review(0, 1, 1), review(1, 1, 1), review(1, 2, 2)], [card(0, 1, 5, 10), card(1, 2, 5, 20)], [note(0, 5, 10, "casa\x1fhouse\x1fx")])
    # Made-up damage: on each day rows of every table lack their id or modification time.
    bad = ([review(0, None, 1), review(1, None, 1)], [card(0, None, 5, 10), card(1, None, 5, 30), card(1, 3, 5, None)], [note(1, None, 40, "x"), note(0, 7, None, "x")])
    everything = exports(spark, *[a + b for a, b in zip(good, bad, strict=True)])
    wh = new_warehouse(spark, tmp_path / "wh")
    for day in (0, 0, 1, 1):  # every day is run again
        report = refresh.run_refresh(wh, everything, detectors, run_day=dt.date(2024, 1, 1 + day))
    assert sorted(r.review_id for r in report.collect()) == [START + 1, START + DAY + 1, START + DAY + 2]
    rejected = sorted((r.table_name, r.reason, r.exported_at.day) for r in wh.read("rejected_rows").collect())
    assert rejected == [("card_versions", "null_cursor", 2), ("card_versions", "null_key", 1), ("card_versions", "null_key", 2),
                        ("note_versions", "null_cursor", 1), ("note_versions", "null_key", 2), ("review_log", "null_key", 1), ("review_log", "null_key", 2)]
    clean = refresh.refresh_exports(new_warehouse(spark, tmp_path / "clean"), exports(spark, *good), detectors)
    replayed = refresh.refresh_exports(new_warehouse(spark, tmp_path / "replay"), everything, detectors)
    assert_same_rows(report.collect(), clean.collect(), "runs")
    assert_same_rows(replayed.collect(), clean.collect(), "replay")


def test_upserts_of_cards_are_stored_as_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "MOST_CHANGES", 3)
    wh = Warehouse(spark, str(tmp_path / "wh"))

    def cards(mod, *ids):
        return transform_cards(spark.createDataFrame([card(mod, i, 5, mod) for i in ids], CARD_VERSIONS))

    wh.write("raw_cards", cards(1, *range(50)))
    expected, sizes = {i: 1 for i in range(50)}, []
    for mod in range(2, 8):
        version = wh.upsert("raw_cards", cards(mod, mod, mod + 1, 100), ["id"], upsert_cards)
        expected |= {mod: mod, mod + 1: mod, 100: mod}
        sizes.append(wh.written("raw_cards", version).count())
        for store in (wh, Warehouse(spark, str(tmp_path / "wh"))):
            assert {r.id: r.modif_date for r in store.read("raw_cards").collect()} == expected
            assert store.read("raw_cards").count() == 51
    assert sizes == [3, 3, 3, 51, 3, 3]


def test_known_field_strings_are_not_tagged_again(spark, tmp_path, detectors):
    wh = new_warehouse(spark, tmp_path / "wh")

    def load(*flds):
        rows = spark.createDataFrame([note(0, i, 1, f) for i, f in enumerate(flds)], NOTE_VERSIONS)
        plain = inputs.warehouse_notes(rows, detectors)
        assert_same_rows(inputs.warehouse_notes(rows, detectors, wh).collect(), plain.collect(), "tags")
        return wh.written("field_tags", wh.committed_versions("field_tags")[-1]).count()

    assert load("casa do gato\x1fx\x1fy", "kot i pies\x1fx\x1fy", "kot i pies\x1fx\x1fy", None, "one field") == 3
    assert load("kot i pies\x1fx\x1fy", "il gatto nero\x1fx\x1fy", None) == 1


def test_only_buckets_with_touched_notes_are_written(spark, tmp_path, detectors):
    notes = range(1, 61)
    old = ([review(0, 10 * i, i) for i in notes], [card(0, i, i, 10) for i in notes], [note(0, i, 10, f"casa {i}\x1fx\x1fy") for i in notes])
    # Card 7 moves from note 7, which is left without reviews, to note 8; note 3 gains a review.
    new = ([review(1, 5, 3)], [card(1, 7, 8, 20)], [])
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("report_by_note", refresh._report_of(exports(spark, *old), detectors))

    def files():
        return {part: sorted(os.listdir(path)) for part, path in wh._partition_paths("report_by_note", wh.committed_versions("report_by_note")).items()}

    everything = exports(spark, *[a + b for a, b in zip(old, new, strict=True)])
    before = files()
    report = refresh.refresh_touched_notes(wh, everything, detectors, at(1))
    assert_same_rows(report.collect(), refresh._report_of(everything, detectors).collect(), "report")
    after = files()
    changed = {part for part in after if after[part] != before.get(part)}
    bucket = warehouse.PARTITIONED["report_by_note"]
    touched = spark.createDataFrame([(3,), (7,), (8,)], "note_id long")
    assert changed == {f"_part={r[0]}" for r in touched.select(bucket(touched)).collect()}
    assert len(before) > 10
