"""Properties of upserts, marks and plans."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from recallkit.operators import marks as mk
from recallkit.operators import report as rep
from recallkit.operators.upsert import upsert
from recallkit.plans import inputs, reporting, state

ROWS = st.lists(st.tuples(st.integers(0, 20), st.one_of(st.none(), st.integers(-5, 5))), max_size=15)


def _table(spark, rows):
    dedup = dict(rows)
    return spark.createDataFrame(sorted(dedup.items()), "id long, v long")


@settings(max_examples=15, deadline=None)
@given(target=ROWS, batch=ROWS)
def test_upsert_is_idempotent_and_keyed(spark, target, batch):
    t, b = _table(spark, target), _table(spark, batch)
    once = upsert(t, b, "id")
    twice = upsert(once, b, "id")
    assert sorted(once.collect()) == sorted(twice.collect())
    expected = dict(target)
    expected.update(dict(batch))
    assert sorted((r.id, r.v) for r in once.collect()) == sorted(expected.items())


@settings(max_examples=15, deadline=None)
@given(old=st.lists(st.tuples(st.sampled_from(["revlog", "cards", "notes", "other"]),
                              st.one_of(st.none(), st.integers(0, 100))), max_size=4, unique_by=lambda x: x[0]),
       new=st.dictionaries(st.sampled_from(["revlog", "cards", "notes"]), st.one_of(st.none(), st.integers(0, 100))))
def test_marks_never_decrease(spark, old, new):
    marks = spark.createDataFrame(old, "table_name string, last_processed long")
    values = spark.createDataFrame(list(new.items()), "table_name string, value long")
    out = {r.table_name: r.last_processed for r in mk.advance_marks(marks, values).collect()}
    before = dict(old)
    for name in ("revlog", "cards", "notes"):
        assert out[name] >= (before.get(name) or 0)
        assert out[name] >= (new.get(name) or 0)
    if "other" in before:
        assert out["other"] == before["other"]


def test_staging_has_one_row_per_review_and_report_drops_only_orphans(spark):
    from tests.conftest import collection

    root = collection("sf0.01")
    staged = inputs.staged_note_ids(spark, root)
    reviews = state.distinct_reviews_job(spark, root)
    assert staged.count() == reviews.count() == staged.select("review_id").distinct().count()
    report = rep.review_report(staged)
    assert report.count() == staged.where(F.col("note_id").isNotNull()).count()
    reporting.assert_unique_reviews(staged)


def made_up_staging(spark, n):
    """A made-up staging table: one note with most reviews, over many days."""
    return spark.range(n).select(
        (F.lit(1_700_000_000_000) + F.col("id") * 700_000 + F.pmod(F.xxhash64("id"), F.lit(600_000))).alias("review_id"),
        F.lit(1).cast("long").alias("card_id"),
        F.when(F.col("id") % 10 < 8, 5).when(F.col("id") % 1000 == 999, F.col("id")).otherwise(6).cast("long").alias("note_id"),
        F.when(F.col("id") % 7 > 0, F.col("id") % 4 + 1).cast("short").alias("ease"),
        F.lit(1).cast("long").alias("ivl"), F.lit(1).alias("time"), F.lit(1).cast("short").alias("type"),
        F.current_timestamp().alias("review_date"), F.lit("w").alias("word"), F.lit("pt").alias("language"),
    )


def test_report_shuffles_every_review_once(spark, tmp_path):
    staged = reporting.write_table(made_up_staging(spark, 1000), str(tmp_path / "staged"))
    plan = rep.review_report(staged)._jdf.queryExecution().executedPlan().toString()
    # One shuffle has a count per note, to find the large ones; the other has the reviews.
    assert sum("Exchange hashpartitioning" in line or "Exchange rangepartitioning" in line for line in plan.splitlines()) == 2


@pytest.mark.parametrize("large", [1000, 100_000])
def test_report_of_very_large_notes_equals_a_plain_window(spark, tmp_path, monkeypatch, large):
    """The note with most reviews is ranked day by day, or whole, and written with all columns."""
    monkeypatch.setattr(rep, "LARGE_NOTE", large)
    n = 60_000
    staged = made_up_staging(spark, n)
    staged = reporting.write_table(staged, str(tmp_path / "staged"))
    days = staged.where("note_id = 5").select(F.floor(F.col("review_id") / rep.DAY_MILLIS)).distinct().count()
    assert days > 100
    report = reporting.build_report(staged, str(tmp_path / "report"))
    w = Window.partitionBy("note_id").orderBy("review_id")
    plain = staged.select(
        "review_id", F.row_number().over(w).alias("rank"), F.percent_rank().over(w).alias("share"),
        F.count("*").over(Window.partitionBy("note_id")).alias("total"), F.lag("review_id").over(w).alias("before"),
        (F.col("ease") - F.lag("ease", 1, 10).over(w)).alias("change"), F.first("ease").over(w).alias("first"),
    )
    both = report.join(plain, "review_id")
    same = (
        (F.col("review_rank_for_note") == F.col("rank")) & (F.col("review_rank_for_note_percentile") == F.col("share"))
        & (F.col("total_note_reviews") == F.col("total")) & F.col("ease_difference_from_last").eqNullSafe(F.col("change"))
        & F.col("first_ease").eqNullSafe(F.col("first"))
        & (F.col("minutes_since_last_review") == F.floor((F.col("review_id") - F.coalesce("before", "review_id")) / 60000) + 1)
    )
    assert both.count() == n and both.where(~same).count() == 0

    approx = rep.approx_review_percentile(staged).join(plain, "review_id")
    assert approx.where("approx_percentile = share and total_note_reviews = total").count() == n

    # Stored in note order: the notes of one file never lie between those of another.
    files = report.groupBy(F.input_file_name().alias("file")).agg(
        F.min(F.struct("note_id", "review_id")).alias("low"), F.max(F.struct("note_id", "review_id")).alias("high"))
    ranges = sorted((tuple(r.low), tuple(r.high)) for r in files.collect())
    assert all(high < low for (_, high), (low, _) in zip(ranges, ranges[1:]))


def test_card_scans_read_only_what_decides_a_cards_note(spark):
    from tests.conftest import collection

    root = collection("sf0.01")
    for job in (reporting.count_note_reviews_job, reporting.orphan_reviews_job):
        plan = job(spark, root)._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "FileScan" in line and "nid" in line]
        assert scans and all("ReadSchema: struct<id:bigint,nid:bigint,mod:bigint,exported_at:timestamp>" in s for s in scans)
