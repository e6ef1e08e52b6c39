"""Stream loads over export files the test writes: late, repeated and out-of-order rows."""

from __future__ import annotations

import datetime as dt

from recallkit.schemas import CARD_VERSIONS, REVIEW_LOG
from recallkit.streaming import loads

UTC = dt.timezone.utc


def _at(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, 1, 3, tzinfo=UTC) + dt.timedelta(days=day)


def test_review_stream_restart_and_compaction(spark, tmp_path):
    exports, table, ckpt = str(tmp_path / "exports"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    # Made-up review exports: a copy, a late review and a copy that fills a NULL ease.
    first = [(10, 1, 0, 3, 1, 1, 2500, 1000, 1, _at(0)), (11, 1, 0, None, 2, 1, 2500, 900, 1, _at(0)),
             (10, 1, 0, 3, 1, 1, 2500, 1000, 1, _at(1))]
    second = [(5, 2, 0, 1, -60, 1, 2500, 500, 0, _at(5)), (11, 1, 0, 4, 2, 1, 2500, 900, 1, _at(6))]
    spark.createDataFrame(first, REVIEW_LOG).coalesce(1).write.parquet(exports)
    out = loads.stream_load_reviews(spark, exports, table, ckpt)
    assert sorted(r.id for r in out.collect()) == [10, 11]
    spark.createDataFrame(second, REVIEW_LOG).coalesce(1).write.mode("append").parquet(exports)
    out = loads.stream_load_reviews(spark, exports, table, ckpt)
    got = {r.id: (r.card_id, r.ease) for r in out.collect()}
    assert got == {5: (2, 1), 10: (1, 3), 11: (1, 4)}
    again = loads.stream_load_reviews(spark, exports, table, ckpt)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, out.collect()))
    t = loads.review_table(spark, table)
    t.compact()
    assert sorted(map(tuple, t.read().drop("exported_at").collect())) == sorted(map(tuple, out.collect()))


def test_card_stream_keeps_newest_version(spark, tmp_path):
    exports, table, ckpt = str(tmp_path / "exports"), str(tmp_path / "table"), str(tmp_path / "ckpt")

    def card(mod, reps, day):
        return (1, 100, 1, 0, mod, 0, 2, 0, 5, 3, 2500, reps, 0, 1001, _at(day))

    # Made-up card versions, delivered newest first, then an older one, then a re-export.
    for rows in ([card(300, 3, 0)], [card(200, 2, 1)], [card(300, 4, 2)]):
        spark.createDataFrame(rows, CARD_VERSIONS).coalesce(1).write.mode("append").parquet(exports)
        out = loads.stream_load_cards(spark, exports, table, ckpt)
    rows = out.collect()
    assert [(r.modif_date, r.reps) for r in rows] == [(300, 4)]


def test_review_counts_per_note_over_restarts(spark, tmp_path):
    exports, table, ckpt = str(tmp_path / "exports"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    # Made-up reviews of cards 1 to 3: some are delivered twice, card 3 has no note.
    dim = spark.createDataFrame([(1, 8), (2, 8), (3, None)], "card_id long, note_id long")

    def deliver(*reviews):
        rows = [(i, c, 0, 3, 1, 1, 2500, 1000, 1, _at(0)) for i, c in reviews]
        spark.createDataFrame(rows, REVIEW_LOG).write.mode("append").parquet(exports)
        found = loads.stream_note_review_counts(spark, exports, dim, table, ckpt)
        return {r.note_id: r.total_reviews for r in found.collect()}

    assert deliver((10, 1), (11, 1), (10, 1), (12, 3)) == {8: 2, None: 1}
    assert deliver((10, 1), (13, 2), (14, 4)) == {8: 3, None: 2}
