"""Reducing delivered export copies and versions to one row per key.

Exports deliver the same review several times and every card or note in several
versions, in any order. All reductions here are plain aggregations over structs, so Spark
combines them map-side before the shuffle: a key that holds a third of all rows still
shuffles only one partial row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_reviews(review_log: DataFrame) -> DataFrame:
    """One row per review id with its first and last arrival and its number of copies.

    The copy exported last gives every column, NULLs included: a later delivery replaces an
    earlier one whole, so values of different copies never mix.
    """
    values = [c for c in review_log.columns if c not in ("id", "exported_at")]
    reviews = review_log.groupBy("id").agg(
        F.max(F.struct("exported_at", *values)).alias("_last"),
        F.min("exported_at").alias("first_exported_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    return reviews.select(
        "id", *[F.col("_last")[c].alias(c) for c in values], "first_exported_at",
        F.col("_last")["exported_at"].alias("last_exported_at"), "copies",
    )


def newest_versions(
    versions: DataFrame,
    key: str = "id",
    cursor: str = "mod",
    tiebreak: str = "exported_at",
    count_versions: bool = True,
) -> DataFrame:
    """Newest row per key: greatest ``cursor``, then latest ``tiebreak``.

    One partial aggregation per key; when ``versions`` (the number of distinct cursor
    values of the key) is requested, a first aggregation per (key, cursor) precedes it.
    """
    others = [c for c in versions.columns if c not in (key, cursor, tiebreak)]
    if not count_versions:
        best = versions.groupBy(key).agg(F.max(F.struct(cursor, tiebreak, *others)).alias("_n"))
        return best.select(*[F.col(key) if c == key else F.col("_n")[c].alias(c) for c in versions.columns])
    per_cursor = versions.groupBy(key, cursor).agg(
        F.max(F.struct(tiebreak, *others)).alias("_b")
    )
    per_key = per_cursor.groupBy(key).agg(
        F.max(F.struct(cursor, "_b")).alias("_n"),
        F.count(F.lit(1)).alias("versions"),
    )
    cols = []
    for c in versions.columns:
        if c == key:
            cols.append(F.col(key))
        elif c == cursor:
            cols.append(F.col("_n")[cursor].alias(cursor))
        else:
            cols.append(F.col("_n")["_b"][c].alias(c))
    if count_versions:
        cols.append(F.col("versions"))
    return per_key.select(*cols)
