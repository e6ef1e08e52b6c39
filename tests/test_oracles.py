"""Every job with a SQL statement of its result agrees with DuckDB on the test collections."""

from __future__ import annotations

import pytest

from recallkit.plans import  reporting, state
from tests.conftest import assert_same_rows, collection, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_sequence_columns(spark, scale):
    root = collection(scale)
    cols = ["review_id", "note_id", "ease", "total_note_reviews", "review_rank_for_note",
            "review_rank_for_note_percentile", "minutes_since_last_review",
            "ease_difference_from_last", "ease_difference_from_first", "first_ease"]
    report = reporting.review_report_job(spark, root).select(*cols)
    assert_same_rows(report.collect(), duckdb_rows(root, reporting.REPORT_SEQUENCE_SQL), scale)



@pytest.mark.parametrize("scale", ["sf0.01"])
def test_upserts_match_sql(spark, scale):
    from recallkit.plans import refresh

    root = collection(scale)
    assert_same_rows(refresh.upsert_reviews_job(spark, root).collect(),
                     duckdb_rows(root, state.DISTINCT_REVIEWS_IN_SECONDS_SQL), "upsert_reviews")
    assert_same_rows(refresh.upsert_cards_job(spark, root).collect(),
                     duckdb_rows(root, refresh.CARD_UPSERT_SQL), "upsert_cards")
