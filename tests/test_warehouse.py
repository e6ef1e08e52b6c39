"""Versioned warehouse: commits, partition-scoped upserts and full rewrites."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from recallkit.operators.normalize import transform_reviews
from recallkit.operators.upsert import upsert_reviews
from recallkit.schemas import REVIEW_LOG
from recallkit.sources.warehouse import Warehouse

JAN = 1704067200000  # 2024-01-01 00:00 UTC in epoch ms
FEB = 1706745600000  # 2024-02-01 00:00 UTC in epoch ms


def _reviews(spark, rows):
    # Made-up reviews: (id, card, ease).
    full = [(i, c, 0, e, 1, 1, 2500, 1000, 1, None) for i, c, e in rows]
    return transform_reviews(spark.createDataFrame(full, REVIEW_LOG))


def test_upsert_rewrites_only_touched_months(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("raw_revlog", _reviews(spark, [(JAN + 1, 1, 1), (JAN + 2, 1, 2), (FEB + 1, 2, 3)]))
    version = wh.upsert("raw_revlog", _reviews(spark, [(FEB + 1, 2, 4), (FEB + 5, 3, 1)]), ["id"],
                        upsert_reviews)
    written = sorted(p for p in os.listdir(wh.version_dir("raw_revlog", version)) if p.startswith("_part="))
    assert written == ["_part=202402"]
    got = sorted((r.id, r.card_id, r.ease) for r in wh.read("raw_revlog").collect())
    assert got == [(JAN + 1, 1, 1), (JAN + 2, 1, 2), (FEB + 1, 2, 4), (FEB + 5, 3, 1)]

    wh.write("raw_revlog", _reviews(spark, [(FEB + 9, 4, 2)]))
    assert [r.id for r in wh.read("raw_revlog").collect()] == [FEB + 9]


def test_uncommitted_version_is_ignored(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("raw_cards", spark.createDataFrame([], wh.read("raw_cards").schema))
    os.makedirs(wh.version_dir("raw_cards", 2))  # a write that never committed
    assert wh.committed_versions("raw_cards") == [1]
    assert wh.read("raw_cards").count() == 0


def test_failed_full_write_never_hides_other_months(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.write("raw_revlog", _reviews(spark, [(JAN + 1, 1, 1), (FEB + 1, 2, 3)]))
    # Fails before a shuffle, so that the new version's folder is never made.
    failing = _reviews(spark, [(JAN + 1, 1, 1)]).withColumn("ease", F.raise_error(F.lit("made up")).cast("short")).distinct()
    with pytest.raises(Exception, match="made up"):
        wh.write("raw_revlog", failing)
    for store in (wh, Warehouse(spark, str(tmp_path / "wh"))):
        store.upsert("raw_revlog", _reviews(spark, [(FEB + 5, 3, 1)]), ["id"], upsert_reviews)
        again = Warehouse(spark, str(tmp_path / "wh"))
        assert sorted(r.id for r in again.read("raw_revlog").collect()) == [JAN + 1, FEB + 1, FEB + 5]
