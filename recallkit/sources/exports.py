"""Scans of the raw collection exports, always with a declared schema.

Each export table is Parquet. A scan names only the columns it needs, so the Parquet reader
receives a pruned ``ReadSchema``, and a ``since`` cursor becomes a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallkit.schemas import SOURCE_SCHEMAS


def table_path(root: str, table: str) -> str:
    """Location of one export table under a collection folder."""
    return f"{root.rstrip('/')}/{table}.parquet"


def scan_table(
    spark: SparkSession,
    root: str,
    table: str,
    columns: list[str] | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read one export table with its declared schema, keeping only ``columns``."""
    schema = schema or SOURCE_SCHEMAS[table]
    if columns is not None:
        schema = StructType([schema[c] for c in columns])
    return spark.read.schema(schema).parquet(table_path(root, table))


CURSOR_COLUMNS = {"review_log": "id", "card_versions": "mod", "note_versions": "mod"}


def scan_collection(
    spark: SparkSession,
    root: str,
    table: str,
    columns: list[str],
    since: int | None = None,
) -> DataFrame:
    """Scan a source table's load columns, keeping rows whose cursor is above ``since``.

    The comparison is strict and a NULL cursor never passes.
    """
    df = scan_table(spark, root, table, columns)
    if since is not None:
        df = df.where(F.col(CURSOR_COLUMNS[table]) > F.lit(since))
    return df


def load_sources(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """All five source tables of a collection folder, lazily."""
    return {name: scan_table(spark, root, name) for name in SOURCE_SCHEMAS}
