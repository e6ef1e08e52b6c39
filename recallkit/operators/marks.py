"""High-watermark state: reading, seeding and advancing the per-table load cursors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.schemas import MARKS, TRACKED_TABLES


def _tracked(spark, tables: tuple[str, ...]) -> DataFrame:
    return spark.createDataFrame([(t,) for t in tables], "table_name string")


def read_marks(marks: DataFrame, tables: tuple[str, ...] = TRACKED_TABLES) -> DataFrame:
    """Current mark of each tracked table; a missing row or a NULL mark reads as 0."""
    tracked = _tracked(marks.sparkSession, tables)
    return tracked.join(marks, "table_name", "left").select(
        "table_name", F.coalesce(F.col("last_processed"), F.lit(0)).cast("long").alias("mark")
    )


def seed_marks(marks: DataFrame, tables: tuple[str, ...] = TRACKED_TABLES) -> DataFrame:
    """Insert ``(table, 0)`` where no row of that table exists; an existing row wins, NULL or not."""
    spark = marks.sparkSession
    seed = spark.createDataFrame([(t, 0) for t in tables], MARKS)
    missing = seed.join(marks.select("table_name"), "table_name", "left_anti")
    return marks.select("table_name", F.col("last_processed").cast("long")).unionByName(missing)


def advance_marks(marks: DataFrame, new_values: DataFrame,
                  tables: tuple[str, ...] = TRACKED_TABLES) -> DataFrame:
    """Raise each tracked mark to ``new_values`` (``table_name``, ``value``); never lower it.

    A missing or NULL old mark and a NULL new value (the maximum of an empty table) count
    as 0. Rows of other tables pass through unchanged; missing tracked rows are inserted.
    """
    seeded = seed_marks(marks, tables)
    joined = seeded.join(new_values, "table_name", "left")
    tracked = F.col("table_name").isin(list(tables))
    advanced = F.greatest(
        F.coalesce(F.col("last_processed"), F.lit(0)), F.coalesce(F.col("value"), F.lit(0))
    ).cast("long")
    return joined.select(
        "table_name",
        F.when(tracked, advanced).otherwise(F.col("last_processed")).alias("last_processed"),
    )


def max_cursor(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """One row (``table_name``, ``value``): the largest cursor of ``df``, NULL when empty."""
    return df.agg(F.max(column).cast("long").alias("value")).select(
        F.lit(table_name).alias("table_name"), "value"
    )
