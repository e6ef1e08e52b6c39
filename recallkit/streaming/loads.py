"""Structured Streaming loads of export files into warehouse tables.

Each load reads a folder of export files with a declared schema, processes whatever is
available and stops (``trigger(availableNow=True)``); progress lives in the checkpoint,
so a later start picks up only new files. No high-watermark applies: late and repeated
deliveries are accepted.

The stream tables are merge-on-read: every micro-batch appends, under its own folder,
only the rows that are new or newer than what is stored for their key, and readers keep
the newest row per key. Each attempt writes to a fresh folder and is committed by a
marker named after the batch id; a replayed batch whose marker exists is skipped, so a
restart never applies a batch twice and never deletes anything.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallkit.functions.units import utc_date_of_millis
from recallkit.operators.language import Detectors, tag_field_strings
from recallkit.operators.normalize import transform_cards, transform_reviews
from recallkit.operators.upsert import one_row_per_key
from recallkit.schemas import CARD_VERSIONS, NOTE_VERSIONS, RAW_NOTES, REVIEW_LOG
from recallkit.session import list_children, path_exists, write_marker

_COMMITS = "_commits"
_PART = "_part"
_SNAPSHOTS = "_snapshots"


class StreamTable:
    """An append-only table of micro-batch outputs, resolved to one row per key on read."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType, key: str = "id",
                 order: list[str] | None = None,
                 partition: Callable[[DataFrame], Column] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = key
        self.order = order or []
        self.partition = partition

    def _leaves(self, path: str, parts: list | None) -> list[str]:
        """Data folders under one written folder, limited to ``parts`` when partitioned."""
        if self.partition is None:
            return [path]
        wanted = None if parts is None else {f"{_PART}={p}" for p in parts}
        return [
            f"{path}/{child}" for child in list_children(self.spark, path)
            if child.startswith(_PART + "=") and (wanted is None or child in wanted)
        ]

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(*self.schema.fieldNames())
        if self.partition is None:
            rows.write.parquet(path)
        else:
            rows.withColumn(_PART, self.partition(rows)).write.partitionBy(_PART).parquet(path)

    def _commit_marker(self, batch_id: int) -> str:
        return f"{self.root}/{_COMMITS}/{batch_id:012d}"

    def committed(self, batch_id: int) -> bool:
        return bool(list_children(self.spark, self._commit_marker(batch_id)))

    def _snapshot(self) -> int | None:
        """Batch id covered by the newest committed snapshot, if any."""
        done = [int(n) for n in list_children(self.spark, f"{self.root}/{_SNAPSHOTS}") if n.isdigit()]
        return max(done) if done else None

    def _paths(self) -> list[str]:
        paths = []
        covered = self._snapshot()
        if covered is not None:
            paths.append(f"{self.root}/snapshot={covered:012d}")
        for batch in sorted(list_children(self.spark, f"{self.root}/{_COMMITS}")):
            if covered is not None and int(batch) <= covered:
                continue
            for attempt in list_children(self.spark, f"{self.root}/{_COMMITS}/{batch}"):
                paths.append(f"{self.root}/batch={batch}/attempt={attempt}")
        return paths

    def raw(self, parts: list | None = None) -> DataFrame:
        """Every stored row; for a partitioned table, optionally only those in ``parts``."""
        paths = [leaf for p in self._paths() if path_exists(self.spark, p)
                 for leaf in self._leaves(p, parts)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """One row per key: the greatest by ``order`` (rows of a key are otherwise equal)."""
        return one_row_per_key(self.raw(), [self.key], self.order)

    def compact(self) -> None:
        """Write the resolved table as a snapshot covering every committed batch so far.

        Nothing is deleted; later reads start from the snapshot and skip the batch
        folders it covers. Run it between stream runs, not during one.
        """
        batches = sorted(int(b) for b in list_children(self.spark, f"{self.root}/{_COMMITS}"))
        if not batches or batches[-1] == self._snapshot():
            return
        last = batches[-1]
        self._write(self.read(), f"{self.root}/snapshot={last:012d}")
        write_marker(self.spark, f"{self.root}/{_SNAPSHOTS}/{last:012d}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the output of ``batch_id`` unless that batch already committed."""
        if self.committed(batch_id):
            return
        attempt = uuid.uuid4().hex[:12]
        self._write(rows, f"{self.root}/batch={batch_id:012d}/attempt={attempt}")
        write_marker(self.spark, f"{self._commit_marker(batch_id)}/{attempt}")


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _export_stream(spark: SparkSession, export_dir: str, schema: StructType,
                   max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(export_dir)


def _review_month(df: DataFrame) -> Column:
    day = utc_date_of_millis(df["id"])
    return (F.year(day) * 100 + F.month(day)).cast("int")


def review_table(spark: SparkSession, table_dir: str) -> StreamTable:
    """The stream review table, partitioned by review month."""
    schema = transform_reviews(spark.createDataFrame([], REVIEW_LOG), keep=("exported_at",)).schema
    return StreamTable(spark, table_dir, schema, order=["exported_at"], partition=_review_month)


def stream_load_reviews(spark: SparkSession, export_dir: str, table_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Load review export files into the review table, one row per review id on read.

    A batch appends new ids and copies exported later than the stored one, which they
    replace whole.
    """
    table = review_table(spark, table_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = transform_reviews(batch, keep=("exported_at",))
        months = [r[0] for r in rows.select(_review_month(rows)).distinct().collect()]
        table.append(_newer_rows(rows, table.raw(months), "id", ["exported_at"]), batch_id)

    _run(_export_stream(spark, export_dir, REVIEW_LOG, max_files_per_trigger), handle, checkpoint)
    return table.read().drop("exported_at")


def _newer_rows(batch: DataFrame, stored: DataFrame, key: str, order: list[str]) -> DataFrame:
    """Batch rows (best per key) whose ``order`` beats the stored best row of the key."""
    best = one_row_per_key(batch, [key], order)
    current = one_row_per_key(stored.select(key, *order), [key], order).select(
        key, F.struct(*order).alias("_stored")
    )
    return best.join(current, key, "left").where(
        F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))
    ).drop("_stored")


def _append_newest(stream: DataFrame, table: StreamTable, checkpoint: str, finish: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append the newest row of every key that an export delivers anew, whatever the arrival order.

    The newest rows are streaming state, so no batch reads the stored table.
    """
    others = [c for c in stream.columns if c != table.key and c not in table.order]
    newest = stream.groupBy(table.key).agg(F.max(F.struct(*table.order, *others)).alias("_newest")).select(table.key, "_newest.*")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.append(finish(batch), batch_id)

    _run(newest, handle, checkpoint, "update")


def card_table(spark: SparkSession, table_dir: str) -> StreamTable:
    schema = transform_cards(spark.createDataFrame([], CARD_VERSIONS)).schema
    schema = schema.add("exported_at", "timestamp")
    return StreamTable(spark, table_dir, schema, order=["modif_date", "exported_at"])


def stream_load_cards(spark: SparkSession, export_dir: str, table_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Load card export files; an older version never replaces a newer one."""
    table = card_table(spark, table_dir)
    versions = _export_stream(spark, export_dir, CARD_VERSIONS, max_files_per_trigger)
    _append_newest(transform_cards(versions, keep=("exported_at",)), table, checkpoint)
    return table.read().drop("exported_at")


def note_table(spark: SparkSession, table_dir: str) -> StreamTable:
    return StreamTable(spark, table_dir, StructType([*RAW_NOTES, *StructType().add("exported_at", "timestamp")]), order=["modif_date", "exported_at"])


def stream_load_notes(spark: SparkSession, export_dir: str, table_dir: str, checkpoint: str,
                      detectors: Detectors, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load note export files, tagging only the versions that become a note's newest."""
    table = note_table(spark, table_dir)
    versions = _export_stream(spark, export_dir, NOTE_VERSIONS, max_files_per_trigger)
    versions = versions.select("id", F.col("mod").alias("modif_date"), "exported_at", "flds")
    _append_newest(versions, table, checkpoint, lambda newest: tag_field_strings(newest, detectors))
    return table.read().drop("exported_at")


def stream_note_review_counts(spark: SparkSession, export_dir: str, card_dim: DataFrame,
                              table_dir: str, checkpoint: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct reviews per note, kept up to date while review exports stream in.

    ``card_dim`` maps ``card_id`` to ``note_id`` (NULL when the card's note is missing).
    The stream counts per card, with the seen review ids and the counts as state in the
    checkpoint. The counts, one row per card, are then added up by the cards' current notes.
    """
    schema = StructType().add("card_id", "long").add("reviews", "long")
    table = StreamTable(spark, table_dir, schema, key="card_id", order=["reviews"])
    reviews = _export_stream(spark, export_dir, REVIEW_LOG, max_files_per_trigger)
    distinct = reviews.select("id", F.col("cid").alias("card_id")).dropDuplicates(["id"])
    _run(distinct.groupBy("card_id").agg(F.count(F.lit(1)).alias("reviews")), table.append, checkpoint, "update")
    return table.read().join(card_dim.select("card_id", "note_id"), "card_id", "left").groupBy("note_id").agg(
        F.sum("reviews").alias("total_reviews")
    )
