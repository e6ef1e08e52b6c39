"""A Parquet warehouse with versioned, atomically committed table states.

Parquet has no MERGE and a job may not overwrite the path it is reading, so every new
state of a table is written to a fresh version folder ``<root>/<table>/v=<n>``. Spark's
committer creates ``_SUCCESS`` only after all tasks commit; readers ignore versions
without it. A failed write leaves the previous state readable, and a retried write
simply takes the next version number. One writer per table is assumed.

The review table is partitioned by review month (reviews are keyed by their time, so a
day's batch lands in one or two months). A keyed upsert into it writes a version that
holds only the months the batch touches; readers take every month from the newest
version that has it, starting from the newest full version. The report by note and the rows
that loads set aside are stored in partitions too.

An upsert of cards, notes or tags writes a version that holds only the batch. Readers lay
these changes over the newest full version, and every so many changes the table is written in
full again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallkit.functions.units import review_timestamp, utc_date, utc_date_of_millis
from recallkit.operators.upsert import one_row_per_key, upsert
from recallkit.schemas import MARKS, WAREHOUSE_SCHEMAS
from recallkit.session import list_children, path_exists, write_marker

_PREFIX = "v="
_PART = "_part"
_FULL = "_full"
# Tables are written in full again and again, so smaller files are worth more than faster packing.
COMPRESSION = "zstd"


def _review_month(df: DataFrame) -> Column:
    day = utc_date_of_millis(df["id"])
    return (F.year(day) * 100 + F.month(day)).cast("int")


def _note_bucket(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(df["note_id"]), F.lit(NOTE_BUCKETS)).cast("int")


def _export_day(df: DataFrame) -> Column:
    day = utc_date(df["exported_at"])
    return (F.year(day) * 10_000 + F.month(day) * 100 + F.day(day)).cast("int")


# Parts of the tables kept by note, each replaced on its own.
NOTE_BUCKETS = 32
# Tables stored in partitions, with the expression that gives each row its partition.
PARTITIONED: dict[str, Callable[[DataFrame], Column]] = {
    "raw_revlog": _review_month, "report_by_note": _note_bucket, "note_history": _note_bucket, "rejected_rows": _export_day,
}
# Tables whose upserts are stored as changes, with their key.
CHANGED = {"raw_cards": "id", "raw_notes": "id", "field_tags": "tag"}
# Changes that may lie over a full version before the next upsert writes the table in full.
MOST_CHANGES = 20


class Warehouse:
    """Versioned table store rooted at a folder on any Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Listings are cached per table: this object is the tables' only writer.
        self._committed: dict[str, list[int]] = {}
        self._parts: dict[str, tuple[tuple[int, ...], dict[str, str]]] = {}

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def version_dir(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/{_PREFIX}{version:08d}"

    def _all_versions(self, name: str) -> list[int]:
        found = []
        for child in list_children(self.spark, self.table_dir(name)):
            if child.startswith(_PREFIX) and child[len(_PREFIX):].isdigit():
                found.append(int(child[len(_PREFIX):]))
        return sorted(found)

    def committed_versions(self, name: str) -> list[int]:
        if name not in self._committed:
            self._committed[name] = [
                v for v in self._all_versions(name)
                if path_exists(self.spark, self.version_dir(name, v) + "/_SUCCESS")
            ]
        return list(self._committed[name])

    def _committed_now(self, name: str, version: int) -> None:
        """Record a version this object has just committed."""
        if name in self._committed:
            self._committed[name].append(version)

    def exists(self, name: str) -> bool:
        return bool(self.committed_versions(name))

    def _partition_paths(self, name: str, versions: list[int]) -> dict[str, str]:
        """Latest folder of every partition, from the newest full version onwards."""
        cached = self._parts.get(name)
        if cached is not None and cached[0] == tuple(versions):
            return dict(cached[1])
        paths = self._list_partitions(name, versions)
        self._parts[name] = (tuple(versions), paths)
        return dict(paths)

    def _last_full(self, name: str, versions: list[int]) -> int:
        marked = set(list_children(self.spark, f"{self.table_dir(name)}/{_FULL}"))
        full = [v for v in versions if f"{_PREFIX}{v:08d}" in marked]
        return full[-1] if full else versions[0]

    def _list_partitions(self, name: str, versions: list[int]) -> dict[str, str]:
        start = self._last_full(name, versions)
        paths: dict[str, str] = {}
        for v in versions:
            if v < start:
                continue
            base = self.version_dir(name, v)
            for child in list_children(self.spark, base):
                if child.startswith(_PART + "="):
                    paths[child] = f"{base}/{child}"
        return paths

    def partitions(self, name: str) -> list[int]:
        """Partition values of the latest state of a partitioned table, ascending."""
        versions = self.committed_versions(name)
        if not versions:
            return []
        return sorted(int(k.split("=", 1)[1]) for k in self._partition_paths(name, versions))

    def read(self, name: str, schema: StructType | None = None,
             partitions: list[int] | None = None) -> DataFrame:
        """The latest committed state; an empty typed table when there is none yet.

        For a partitioned table, ``partitions`` limits the read to those partitions' folders.
        """
        schema = schema or WAREHOUSE_SCHEMAS.get(name)
        versions = self.committed_versions(name)
        if not versions:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed version")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        if name in PARTITIONED:
            paths = self._partition_paths(name, versions)
            if partitions is not None:
                wanted = {f"{_PART}={p}" for p in partitions}
                paths = {k: v for k, v in paths.items() if k in wanted}
            if not paths:
                return self.spark.createDataFrame([], schema)
            return reader.parquet(*sorted(paths.values()))
        if name in CHANGED:
            first = self._last_full(name, versions)
            table = reader.parquet(self.version_dir(name, first))
            changes = [
                reader.parquet(self.version_dir(name, v)).withColumn("_version", F.lit(v)) for v in versions if v > first
            ]
            if changes:
                newest = one_row_per_key(reduce(DataFrame.unionByName, changes), [CHANGED[name]], ["_version"])
                table = upsert(table, newest.drop("_version"), CHANGED[name])
            return table
        return reader.parquet(self.version_dir(name, versions[-1]))

    def written(self, name: str, version: int) -> DataFrame:
        """What one committed version holds by itself."""
        return self.spark.read.schema(WAREHOUSE_SCHEMAS[name]).parquet(self.version_dir(name, version))

    def _next_version(self, name: str) -> int:
        """A number above all used ones, those of failed full writes included.

        A full write is marked before its data lands, so a number that was only marked must
        never be given to a later, partial version.
        """
        marked = [int(m[len(_PREFIX):]) for m in list_children(self.spark, f"{self.table_dir(name)}/{_FULL}")
                  if m.startswith(_PREFIX)]
        return max([0, *self._all_versions(name), *marked]) + 1

    def _by_partition(self, name: str, rows: DataFrame) -> DataFrame:
        """Rows with their partition, dealt by it so that each gets few files; large ones are split."""
        dealt = rows.withColumn(_PART, PARTITIONED[name](rows)).hint("rebalance", _PART)
        if name == "raw_revlog":  # the date is the id read as a time, so it need not be shuffled beside it
            dealt = dealt.withColumn("review_date", review_timestamp("id"))
        return dealt

    def write(self, name: str, df: DataFrame) -> int:
        """Commit ``df`` as the complete next version of ``name`` and return its number."""
        version = self._next_version(name)
        path = self.version_dir(name, version)
        if name in PARTITIONED or name in CHANGED:
            # Marked as full before the data lands; only a committed version counts.
            write_marker(self.spark, f"{self.table_dir(name)}/{_FULL}/{_PREFIX}{version:08d}")
        if name in PARTITIONED:
            self._by_partition(name, df).write.partitionBy(_PART).parquet(path, compression=COMPRESSION)
            self._parts.pop(name, None)
        else:
            df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self._committed_now(name, version)
        return version

    def upsert(self, name: str, batch: DataFrame, keys: list[str], merge) -> int:
        """Commit ``merge(current, batch)`` as the next version and return its number.

        Of tables in ``CHANGED`` the version mostly holds the batch alone, merged with nothing.
        For a partitioned table only the partitions holding batch keys are read and
        rewritten; their number is collected to the driver (one value per partition).
        """
        if name in CHANGED and self.exists(name):
            versions = self.committed_versions(name)
            if versions[-1] - self._last_full(name, versions) < MOST_CHANGES:
                version = self._next_version(name)
                nothing = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
                merge(nothing, batch).write.parquet(self.version_dir(name, version), compression=COMPRESSION)
                self._committed_now(name, version)
                return version
        if name not in PARTITIONED:
            return self.write(name, merge(self.read(name), batch))
        part_of = PARTITIONED[name]
        touched = [r[0] for r in batch.select(part_of(batch).alias(_PART)).distinct().collect()]
        if not touched:
            return max([0, *self.committed_versions(name)])
        current = self.read(name, partitions=touched)
        merged = merge(current, batch)
        version = self._next_version(name)
        merged.withColumn(_PART, part_of(merged)).write.partitionBy(_PART).parquet(
            self.version_dir(name, version), compression=COMPRESSION
        )
        previous = self._parts.get(name)
        if previous is not None:
            base = self.version_dir(name, version)
            paths = dict(previous[1])
            paths.update({f"{_PART}={p}": f"{base}/{_PART}={p}" for p in touched})
            self._parts[name] = (previous[0] + (version,), paths)
        self._committed_now(name, version)
        return version

    def replace(self, name: str, rows: DataFrame, partitions: list[int]) -> int:
        """Commit ``rows`` as all that some partitions hold from now on; the files of others stay."""
        version = self._next_version(name)
        path = self.version_dir(name, version)
        for part in partitions:  # so that a partition left without rows is replaced too
            write_marker(self.spark, f"{path}/{_PART}={part}/_replaced")
        self._by_partition(name, rows).write.mode("append").partitionBy(_PART).parquet(path, compression=COMPRESSION)
        self._parts.pop(name, None)
        self._committed_now(name, version)
        return version

    def init_tables(self) -> None:
        """Create the typed raw tables if absent; existing tables and rows are left alone."""
        for name, schema in WAREHOUSE_SCHEMAS.items():
            if name == "etl_high_watermarks":
                continue
            if not self.exists(name):
                self.write(name, self.spark.createDataFrame([], schema))

    def read_marks(self) -> DataFrame:
        return self.read("etl_high_watermarks", MARKS)

    def write_marks(self, marks: DataFrame) -> int:
        return self.write("etl_high_watermarks", marks.select("table_name", "last_processed").coalesce(1))
