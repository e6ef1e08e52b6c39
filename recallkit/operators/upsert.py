"""Keyed upserts on immutable tables: keep the target rows the batch does not touch.

``upsert`` is a left anti join of the target against the batch keys plus the batch. The
batch is first reduced to one row per key, as Parquet has no primary key to enforce it.
Batch keys are small relative to the target in a daily load, and the planner broadcasts
them at run time when they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row_per_key(batch: DataFrame, keys: list[str], newest_by: list[str] | None = None) -> DataFrame:
    """Reduce ``batch`` to one row per key; with ``newest_by``, the greatest such row wins.

    Without ``newest_by`` the rows of a key are copies, and each column takes their
    shared value (the smallest non-NULL one).
    """
    if not newest_by:
        values = [c for c in batch.columns if c not in keys]
        return batch.groupBy(*keys).agg(*[F.min(c).alias(c) for c in values]).select(*batch.columns)
    others = [c for c in batch.columns if c not in keys and c not in newest_by]
    best = batch.groupBy(*keys).agg(F.max(F.struct(*newest_by, *others)).alias("_b"))
    return best.select(*keys, *[F.col("_b")[c].alias(c) for c in newest_by + others]).select(
        *batch.columns
    )


def upsert(target: DataFrame, batch: DataFrame, keys: list[str] | str = "id") -> DataFrame:
    """Rows of ``batch`` replace target rows with the same key in every column, NULLs included.

    Target rows whose key is not in the batch stay; nothing is deleted. An empty batch
    leaves the target unchanged.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    batch = batch.select(*target.columns)
    kept = target.join(batch.select(*keys), keys, "left_anti")
    return kept.unionByName(batch)


def upsert_reviews(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert warehouse-form reviews by ``id``."""
    return upsert(target, one_row_per_key(batch, ["id"]), "id")


def upsert_cards(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert warehouse-form cards by ``id``; the batch overwrites unconditionally."""
    return upsert(target, one_row_per_key(batch, ["id"], ["modif_date"]), "id")


def upsert_notes(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert warehouse-form notes by ``id``."""
    return upsert(target, one_row_per_key(batch, ["id"], ["modif_date"]), "id")
