"""Exact deduplication of whole texts, safe for groups of copies of any size.

Copies are combined in three steps: within each task, then per digest and salt, then over
the salts of a digest. Every step groups by the whole text beside its digest, so two texts
are only ever merged when they are equal character for character. A group that holds a
third of all rows moves one row per task and is never gathered in one place.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.text import packed, present, without_white_space

#: More than twice the range of a long: length * SPAN - id orders by length, then by smaller id.
SPAN = Decimal(2**65)


def _digests(content: Column) -> dict[str, Column]:
    return {"digest": F.sha2(content, 256), "check": F.xxhash64(content)}


def _groups(docs: DataFrame, key: str, text: str, salts: int) -> DataFrame:
    """One row per distinct text: digest, check, keep_id, keep_length, group_size."""
    rows = docs.select(
        F.length(present(docs[text])).alias("length"),
        docs[key].cast("decimal(19,0)").alias("id"),
        without_white_space(docs[text]).alias("content"),
        F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
    ).select(
        "length", "content", "salt", F.sha2("content", 256).alias("digest"),
        (F.col("length").cast("decimal(10,0)") * F.lit(SPAN) - F.coalesce("id", F.lit(0))).cast("decimal(38,0)").alias("rank"),
    )
    # Grouping by fixed-width totals keeps this a hash aggregation although the key is long.
    salted = rows.groupBy("digest", "salt", "content").agg(
        F.count("*").alias("n"), F.max("length").alias("length"), F.max("rank").alias("rank")
    )
    whole = salted.groupBy("digest", "content").agg(
        F.sum("n").alias("group_size"), F.max("length").alias("keep_length"), F.max("rank").alias("rank")
    )
    return whole.select(
        "digest", F.xxhash64("content").alias("check"), "keep_length", "group_size",
        (F.col("keep_length").cast("decimal(10,0)") * F.lit(SPAN) - F.col("rank")).cast("long").alias("keep_id"),
    )


def exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 32) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Texts are equal when they match after their white space is deleted; a null text counts
    as empty, and all empty texts form one group. The document with the longest original
    text stays, and among equally long ones that with the smallest id. Rows that repeat an
    id get a row each and count in ``group_size``; a null id counts as 0.

    Returns one row per input row: the key, keep_id, group_size, kept and text_sha256.
    """
    members = docs.select(docs[key].alias("member"), *[c.alias(n) for n, c in _digests(without_white_space(docs[text])).items()])
    return members.join(_groups(docs, key, text, salts), ["digest", "check"]).select(
        F.col("member").alias(key), "keep_id", "group_size",
        (F.coalesce("member", F.lit(0)) == F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", salts: int = 32) -> DataFrame:
    """The rows of ``docs`` without exact copies: one row of each group, in its own columns.

    The choice is that of :func:`exact_copies`; of rows that repeat both id and text, one stays.
    """
    rows = packed(
        docs, keep_id=F.coalesce(docs[key].cast("long"), F.lit(0)), keep_length=F.length(present(docs[text])),
        **_digests(without_white_space(docs[text])),
    )
    on = ["keep_id", "digest", "check", "keep_length"]
    keepers = _groups(docs, key, text, salts).select(*on)
    return rows.join(keepers, on).dropDuplicates(on).select("doc.*")
