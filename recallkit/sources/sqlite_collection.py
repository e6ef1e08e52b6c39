"""Read the collection's own SQLite file as a partitioned Spark source.

``spark.read.format("collection_sqlite")`` with options ``path`` (a file every executor
can read), ``table`` (``revlog``, ``cards`` or ``notes``), optional ``since`` (keep rows
whose cursor, ``id`` for reviews and ``mod`` otherwise, is above it) and ``partitions``.
The driver reads only the table's id range; each input partition then reads one id range
with its own read-only connection, so the scan runs on the executors.

The cursor is a reader option rather than a pushed filter, so it applies to exactly the
DataFrame it was given to.
"""

from __future__ import annotations

import sqlite3
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from recallkit.schemas import (
    CARD_SOURCE_COLUMNS,
    CARD_VERSIONS,
    NOTE_SOURCE_COLUMNS,
    NOTE_VERSIONS,
    REVIEW_LOG,
    REVIEW_SOURCE_COLUMNS,
)

# Columns read from each collection table, and the cursor the daily load filters on.
TABLES = {
    "revlog": (REVIEW_SOURCE_COLUMNS, REVIEW_LOG, "id"),
    "cards": (CARD_SOURCE_COLUMNS, CARD_VERSIONS, "mod"),
    "notes": (NOTE_SOURCE_COLUMNS, NOTE_VERSIONS, "mod"),
}
DEFAULT_PARTITIONS = 8


def _schema(table: str) -> StructType:
    columns, full, _ = TABLES[table]
    return StructType([full[c] for c in columns])


def _connect(path: str) -> sqlite3.Connection:
    return sqlite3.connect(f"file:{path}?mode=ro", uri=True)


@dataclass
class IdRange(InputPartition):
    low: int
    high: int  # exclusive, except for the last range


class CollectionReader(DataSourceReader):
    def __init__(self, options: dict, schema: StructType):
        self.path = options["path"]
        self.table = options["table"]
        self.since = options.get("since")
        self.parts = int(options.get("partitions", DEFAULT_PARTITIONS))
        self.columns = [f.name for f in schema.fields]

    def partitions(self) -> list[IdRange]:
        with _connect(self.path) as con:
            low, high = con.execute(f'SELECT min(id), max(id) FROM "{self.table}"').fetchone()
        if low is None:
            return [IdRange(0, -1)]
        step = max(1, -(-(high - low + 1) // self.parts))
        return [IdRange(lo, min(lo + step, high + 1)) for lo in range(low, high + 1, step)]

    def read(self, partition: IdRange):
        if partition.high < partition.low:
            return
        cursor = TABLES[self.table][2]
        cols = ", ".join(f'"{c}"' for c in self.columns)
        sql = f'SELECT {cols} FROM "{self.table}" WHERE id >= ? AND id < ?'
        args: list = [partition.low, partition.high]
        if self.since is not None:
            sql += f' AND "{cursor}" > ?'
            args.append(int(self.since))
        con = _connect(self.path)
        try:
            yield from con.execute(sql, args)
        finally:
            con.close()


class CollectionSource(DataSource):
    """The ``revlog``, ``cards`` and ``notes`` tables of a collection file."""

    @classmethod
    def name(cls) -> str:
        return "collection_sqlite"

    def schema(self) -> StructType:
        return _schema(self.options["table"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return CollectionReader(self.options, schema)


def scan_sqlite_collection(spark: SparkSession, path: str, table: str, since: int | None = None,
                           partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """The load columns of one collection table, optionally above a cursor."""
    spark.dataSource.register(CollectionSource)
    reader = spark.read.format("collection_sqlite").option("path", path).option("table", table)
    reader = reader.option("partitions", str(partitions))
    if since is not None:
        reader = reader.option("since", str(since))
    return reader.load()
