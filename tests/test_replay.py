"""The closed-form replay equals real daily runs, one per export date, on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from recallkit.operators import marks as mk
from recallkit.operators import replay as rp
from recallkit.operators.normalize import transform_cards, transform_reviews
from recallkit.plans import daily_load
from recallkit.schemas import CARD_VERSIONS, REVIEW_LOG
from recallkit.sources.warehouse import Warehouse

UTC = dt.timezone.utc
DAY0 = dt.datetime(2024, 1, 1, 3, 0, tzinfo=UTC)
MS0 = int(dt.datetime(2024, 1, 1, tzinfo=UTC).timestamp() * 1000)


def _at(day: int, minute: int = 0) -> dt.datetime:
    return DAY0 + dt.timedelta(days=day, minutes=minute)


def _reviews(spark):
    # Made-up reviews: (review id offset in hours, card, export day). Includes copies, a
    # re-export days later and reviews that arrive after the mark has passed them.
    plan = [(1, 10, 0), (2, 11, 0), (2, 11, 0), (30, 10, 1), (5, 12, 2), (50, 10, 2),
            (49, 11, 3), (60, 12, 3), (60, 12, 6), (3, 13, 7), (80, 10, 7), (90, 10, 8), (85, 11, 8)]
    rows = [(MS0 + h * 3_600_000, c, 0, 3, 1, -600, 2500, 1000 * h, 1, _at(d, h % 50)) for h, c, d in plan]
    return spark.createDataFrame(rows, REVIEW_LOG)


def _cards(spark):
    # Made-up card versions: (card, mod, reps, export day); older versions arrive late,
    # one version is re-exported and one mod repeats with a later export.
    plan = [(1, 100, 1, 0), (2, 200, 1, 0), (1, 300, 2, 1), (3, 150, 1, 2), (2, 250, 3, 3),
            (2, 250, 4, 5), (4, 120, 1, 5), (1, 500, 3, 6), (5, 510, 1, 6), (3, 400, 2, 7), (1, 350, 9, 8)]
    rows = [(c, 1000 + c, 1, 0, m, 0, 2, 0, 5, 3, 2500, reps, 0, 1001, _at(d)) for c, m, reps, d in plan]
    return spark.createDataFrame(rows, CARD_VERSIONS)


def _fresh(spark, path, start):
    wh = Warehouse(spark, path)
    wh.init_tables()
    marks = spark.createDataFrame([("revlog", start), ("cards", start)], "table_name string, last_processed long")
    wh.write_marks(mk.seed_marks(marks))
    return wh


def _days(df):
    return sorted({r[0] for r in df.select(F.to_date(F.col("exported_at")).alias("d")).collect()})


def test_review_replay_equals_daily_runs(spark, tmp_path):
    reviews = _reviews(spark)
    wh = _fresh(spark, str(tmp_path / "loop"), 0)
    for day in _days(reviews):
        out = daily_load.run_review_load(wh, reviews, day)
    looped = sorted(map(tuple, out.collect()))
    loop_mark = daily_load.start_mark(wh.read_marks(), "revlog")

    judged, timeline = rp.replay_review_runs(rp.review_arrivals(reviews), 0)
    closed = sorted(map(tuple, transform_reviews(judged.where("loaded")).collect()))
    assert closed == looped
    assert timeline.agg(F.max("mark_after")).collect()[0][0] == loop_mark
    late = {r.review_id for r in rp.late_reviews(judged).collect()}
    assert late and late.isdisjoint({r[0] for r in looped})
    assert len(late) + len(looped) == reviews.select("id").distinct().count()


def test_interrupted_runs_change_nothing(spark, tmp_path):
    reviews = _reviews(spark)
    wh = _fresh(spark, str(tmp_path / "crash"), 0)
    for day in _days(reviews):
        daily_load.run_review_load(wh, reviews, day, store_mark=False)
        out = daily_load.run_review_load(wh, reviews, day)
    rows = out.collect()
    assert len(rows) == len({r.id for r in rows})
    judged, _ = rp.replay_review_runs(rp.review_arrivals(reviews), 0)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, transform_reviews(judged.where("loaded")).collect()))


def test_card_replay_equals_daily_runs(spark, tmp_path):
    cards = _cards(spark)
    wh = _fresh(spark, str(tmp_path / "loop"), 0)
    for day in _days(cards):
        out = daily_load.run_version_load(wh, cards, "cards", "raw_cards", transform_cards, run_day=day)
    looped = sorted(map(tuple, out.collect()))
    loaded, _ = rp.replay_version_runs(cards, 0)
    closed = sorted(map(tuple, transform_cards(rp.final_versions(loaded)).collect()))
    assert closed == looped
    assert {r[0] for r in looped} == {1, 2, 5}  # cards 3 and 4 only arrive below the mark


def test_marks_follow_from_the_log_without_reducing_its_reviews(spark):
    reviews = _reviews(spark)
    judged, timeline = rp.replay_review_runs(rp.review_arrivals(reviews), 0)
    from_log, log_timeline = rp.replay_review_runs(rp.review_arrivals(reviews), 0, reviews)
    assert sorted(map(tuple, from_log.collect())) == sorted(map(tuple, judged.collect()))
    marks = {r["_day"]: tuple(r) for r in log_timeline.collect()}
    assert all(marks[r["_day"]] == tuple(r) for r in timeline.collect())
    assert "first_exported_at" not in log_timeline._jdf.queryExecution().analyzed().toString()


def test_a_small_daily_batch_is_stored_in_one_file(spark, tmp_path):
    # Made-up reviews of one day, which a shuffle deals over all its partitions.
    rows = [(MS0 + i, i % 7, 0, 3, 1, 1, 2500, 1000, 1, _at(0)) for i in range(200)]
    wh = _fresh(spark, str(tmp_path / "wh"), 0)
    assert daily_load.run_review_load(wh, spark.createDataFrame(rows, REVIEW_LOG)).count() == 200
    assert len(list((tmp_path / "wh" / "raw_revlog").glob("v=*/_part=202401/*.parquet"))) == 1


def test_recovered_runs_read_only_reviews_that_are_due(spark, tmp_path, monkeypatch):
    reviews = _reviews(spark)
    reviews.write.parquet(f"{tmp_path}/review_log.parquet")
    spark.createDataFrame([("revlog", 0)], "table_name string, last_processed long").write.parquet(f"{tmp_path}/load_marks.parquet")
    read, run = [], daily_load.run_review_load
    monkeypatch.setattr(daily_load, "run_review_load", lambda wh, log, *a, **k: (read.append(log.count()), run(wh, log, *a, **k))[1])
    found = daily_load.recover_interrupted_load(spark, str(tmp_path), dt.date(2024, 1, 3), dt.date(2024, 1, 4))
    expected = daily_load.incremental_load_reviews(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))
    assert read == [3, 3, 3, 3]  # of 13 rows, those past the mark of January 2nd and exported by the 4th
