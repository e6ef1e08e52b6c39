"""The run log agrees with the loads."""

from __future__ import annotations

from pyspark.sql import functions as F

from recallkit.plans import daily_load, extraction
from tests.conftest import collection


def test_run_log_matches_loads_and_marks(spark):
    root = collection("sf0.01")
    log = daily_load.daily_run_log(spark, root)
    totals = {r.table_name: r for r in log.groupBy("table_name").agg(
        F.sum("inserted").alias("inserted"), F.max("mark_after").alias("mark")).collect()}
    assert totals["revlog"].inserted == daily_load.incremental_load_reviews(spark, root).count()
    assert totals["cards"].inserted == daily_load.incremental_load_cards(spark, root).count()
    assert totals["notes"].inserted == daily_load.incremental_load_notes(spark, root).count()
    marks = {r.table_name: r.last_processed for r in extraction.advance_marks(spark, root).collect()}
    for name in ("revlog", "cards", "notes"):
        assert totals[name].mark == marks[name]
    per_table = log.groupBy("table_name").count().collect()
    assert len({r["count"] for r in per_table}) == 1
    assert log.where(F.col("updated") < 0).count() == 0
