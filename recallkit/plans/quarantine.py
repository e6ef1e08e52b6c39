"""A load that sets aside rows it cannot place instead of failing on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.operators.language import Detectors
from recallkit.operators.normalize import transform_cards, transform_reviews
from recallkit.operators.upsert import upsert
from recallkit.operators.versions import distinct_reviews, newest_versions
from recallkit.plans import inputs
from recallkit.sources.warehouse import PARTITIONED, Warehouse

REJECTED_TABLE = "rejected_rows"


def _split(rows: DataFrame, table: str, cursor: str, parent: Column) -> tuple[DataFrame, DataFrame]:
    """Rows with key and cursor, and the others with the reason why they are set aside."""
    bad = F.col("id").isNull() | F.col(cursor).isNull()
    changed = F.col("mod") if "mod" in rows.columns else F.lit(None)
    rejected = rows.where(bad).select(
        F.lit(table).alias("table_name"),
        F.when(F.col("id").isNull(), "null_key").otherwise("null_cursor").alias("reason"),
        "id", changed.cast("long").alias("mod"), parent.cast("long").alias("parent_id"), "exported_at",
    )
    return rows.where(~bad), rejected


def set_aside(wh: Warehouse, exports: inputs.Exports) -> inputs.Exports:
    """Store the rows that no keyed load can place, with the reason, and return all others.

    A row needs an id, and a card or note version also a modification time. The rows set aside
    are stored by export day. A run replaces the last stored day and those after it, so each row
    is stored once, also when a day is run again.
    """
    reviews, bad_reviews = _split(exports.reviews, "review_log", "id", F.col("cid"))
    cards, bad_cards = _split(exports.cards, "card_versions", "mod", F.col("nid"))
    notes, bad_notes = _split(exports.notes, "note_versions", "mod", F.lit(None))
    rejected = bad_reviews.unionByName(bad_cards).unionByName(bad_notes)
    stored = wh.partitions(REJECTED_TABLE)
    if stored:
        last = dt.datetime.strptime(f"{stored[-1]} +0000", "%Y%m%d %z")
        rejected = rejected.where(F.col("exported_at") >= F.lit(last))
    day = PARTITIONED[REJECTED_TABLE]
    days = [r[0] for r in rejected.select(day(rejected)).distinct().collect()]
    if days:
        wh.replace(REJECTED_TABLE, rejected, days)
    return inputs.Exports(reviews, cards, notes)


def load_with_quarantine(wh: Warehouse, exports: inputs.Exports, detectors: Detectors) -> DataFrame:
    """Load raw exports into ``wh`` and return the rows set aside, one per source row."""
    wh.init_tables()
    reviews, cards, notes = set_aside(wh, exports)
    batches = {
        "raw_revlog": transform_reviews(distinct_reviews(reviews)),
        "raw_cards": transform_cards(newest_versions(cards, count_versions=False)),
        "raw_notes": inputs.warehouse_notes(newest_versions(notes, count_versions=False), detectors, wh),
    }
    for name, batch in batches.items():
        wh.upsert(name, batch, ["id"], upsert)
    return wh.read(REJECTED_TABLE)
