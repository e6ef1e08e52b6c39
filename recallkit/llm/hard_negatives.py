"""Hard negatives of anchor vectors: rows of other labels that score just below a positive.

Every anchor is compared with all rows by inner product, exactly, but most rows are passed over
by bounds. Rows lie in buckets of one label and similar length. A bucket whose longest row can't
reach the wanted score is skipped. Otherwise its coordinate lists are used: a row that
reaches the score has each coordinate within a range that follows from the anchor's. The rows in
range on the anchor's largest coordinates are the candidates, and only these are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.llm.whitening import matrix
from recallkit.operators.sizing import materialize
from recallkit.session import new_run_dir

BUCKET_ROWS = 4096
#: So many anchors at most are broadcast at once; more are searched for in several passes.
ANCHORS_AT_ONCE = 50_000
#: Anchors are scored together in groups of this size.
GROUP = 256
#: How many of an anchor's largest coordinates are looked up.
FOCUS = 3
#: Lists are followed if they leave less than this part of a bucket; else all of it is scored at once.
SELECTIVE = 0.1
#: Room for rounding in bounds, which are compared as floating-point numbers. Scores are exact.
MARGIN = 1e-9
NEVER = np.iinfo(np.int64).max


class ScoreWindows:
    """The best ``count`` rows of every anchor within each of its ranges of scores.

    ``low`` and ``high`` have a row per anchor and a column per range, both ends included. Rows of the
    anchor's own label are searched if ``same``, otherwise those of all others.
    """

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same: bool) -> None:
        self.ids, self.labels, self.vectors, self.count, self.same = ids, labels, vectors.astype(float), count, same
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.focus = np.argsort(-np.abs(self.vectors), axis=1)[:, :FOCUS]
        # A range is raised to its last row's score once it is full; of equal scores the smaller id is better.
        self.low, self.high, self.last = np.where(low <= high, low, NEVER), high, np.full(low.shape, NEVER)
        self.found = np.zeros((3, 0), np.int64)
        self.new: list[np.ndarray] = []

    def search(self, ids: np.ndarray, label: str, vectors: np.ndarray) -> None:
        """Compare the anchors with a bucket of rows of one label."""
        vectors = vectors.astype(float)
        lengths = np.linalg.norm(vectors, axis=1)
        longest = lengths.max()
        if longest * self.lengths.max(initial=0) >= 2**53:
            raise ValueError("vectors are too long for exact scores")
        units = vectors / np.maximum(lengths, 1e-300)[:, None]
        lists = np.argsort(units, axis=0)
        # All lists in a row, each moved up by 4, are sorted as a whole, so one search serves all.
        values = (np.take_along_axis(units, lists, 0) + 4 * np.arange(units.shape[1])).T.ravel()
        anchors = np.flatnonzero((self.labels == label) == self.same)
        anchors = anchors[self.low[anchors].min(axis=1) <= self.lengths[anchors] * longest * (1 + MARGIN)]
        for start in range(0, len(anchors), GROUP):
            group = anchors[start : start + GROUP]
            wanted, focus = self.low[group].min(axis=1), self.focus[group]
            reach = np.maximum(self.lengths[group] * longest, 1e-300)
            # The angle to the anchor is at most this; a bound below 0 excludes nothing.
            apart = np.where(wanted > 0, np.arccos(np.clip(wanted / reach - MARGIN, 0, 1)), np.pi)[:, None]
            own = np.arccos(np.clip(np.take_along_axis(self.vectors[group], focus, 1) / np.maximum(self.lengths[group], 1e-300)[:, None], -1, 1))
            least = np.cos(np.minimum(own + apart, np.pi)) - MARGIN
            most = np.cos(np.maximum(own - apart, 0)) + MARGIN
            first, end = np.searchsorted(values, least + 4 * focus), np.searchsorted(values, most + 4 * focus, "right")
            narrowest = np.argmin(end - first, axis=1)[:, None]
            first, sizes = np.take_along_axis(first, narrowest, 1)[:, 0], np.take_along_axis(end - first, narrowest, 1)[:, 0]
            few = sizes < SELECTIVE * len(ids)

            which = np.repeat(np.flatnonzero(few), sizes[few])
            place = first[which] + np.arange(len(which)) - np.repeat(np.cumsum(sizes[few]) - sizes[few], sizes[few])
            rows = lists.T.ravel()[place]
            coordinates = units[rows[:, None], focus[which]]
            inside = ((coordinates >= least[which]) & (coordinates <= most[which])).all(axis=1)
            which, rows = which[inside], rows[inside]
            self._offer(group[which], ids[rows], np.einsum("ij,ij->i", self.vectors[group[which]], vectors[rows]))

            scores = self.vectors[group[~few]] @ vectors.T
            which, rows = np.nonzero(scores >= wanted[~few][:, None])
            self._offer(group[~few][which], ids[rows], scores[which, rows])
        self._settle()

    def _offer(self, anchors: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        scores = scores.astype(np.int64)
        for window in range(self.low.shape[1]):
            low = self.low[anchors, window]
            better = (scores > low) | (scores == low) & (ids < self.last[anchors, window])
            good = np.flatnonzero(better & (scores <= self.high[anchors, window]) & (ids != self.ids[anchors]))
            self.new.append(np.stack([anchors[good] * self.low.shape[1] + window, -scores[good], ids[good]]))
        if sum(part.shape[1] for part in self.new) > 1_000_000:
            self._settle()

    def _settle(self) -> None:
        """Keep the best rows of each range, and raise the ranges that are full."""
        if not any(part.shape[1] for part in self.new):
            self.new = []
            return
        found = np.concatenate([self.found, *self.new], axis=1)
        self.new = []
        found = found[:, np.lexsort(found[::-1])]
        _, first, sizes = np.unique(found[0], return_index=True, return_counts=True)
        rank = np.arange(found.shape[1]) - np.repeat(first, sizes)
        window, score, last = found[:, rank == self.count - 1]
        self.low.ravel()[window], self.last.ravel()[window] = -score, last
        self.found = found[:, rank < self.count]

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor ids, numbers of their ranges, row ids and scores."""
        anchors, windows = np.divmod(self.found[0], self.low.shape[1])
        return self.ids[anchors], windows, self.found[2], -self.found[1]


def _best_in_windows(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, count: int, same: bool) -> DataFrame:
    """The best rows (anchor_id, window, rank, id, score) of each range of scores, over the whole table."""
    ids, labels = anchors.column("id").to_numpy(), anchors.column("label").to_numpy()
    given = rows.sparkSession.sparkContext.broadcast((ids, labels, matrix(anchors.column("x").combine_chunks()).astype(np.int64), low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = ScoreWindows(*given.value, count, same)
        for batch in batches:
            if not batch.num_rows:
                continue
            found, names, vectors = batch.column("id").to_numpy(), batch.column("label").to_numpy(zero_copy_only=False), matrix(batch.column("x"))
            edges = np.flatnonzero(names[1:] != names[:-1]) + 1
            for start, end in zip([0, *edges], [*edges, len(names)], strict=True):
                for at in range(start, end, BUCKET_ROWS):
                    upto = min(at + BUCKET_ROWS, end)
                    windows.search(found[at:upto], names[at], vectors[at:upto])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in windows.best()], ["anchor_id", "window", "id", "score"])

    parts = rows.select("id", "label", "x").mapInArrow(search, "anchor_id long, window long, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return parts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100,
    key: str = "vec_id", label: str = "label", vector: str = "vector",
) -> DataFrame:
    """The best rows of other labels that score from ``least`` to ``most`` percent of a positive.

    ``vector`` is an array of integers, and the score of two rows their inner product; equal
    scores are ordered by id. An anchor's positives are the best ``positives`` other rows of its
    label. For each the best ``negatives`` rows in its range are returned, or all if there are fewer.

    Rows without an id, label or vector, with a null in the vector or nothing, or with a vector shorter than the
    longest take no part. Rows that repeat an id count each, but never for an anchor of that
    id; where anchors repeat an id, the one with the smallest label and vector is used.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = rows.sparkSession
    table = rows.select(
        rows[key].cast("long").alias("id"), rows[label].cast("string").alias("label"), rows[vector].cast("array<long>").alias("x"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("x", lambda c: c.isNotNull()))
    length = table.agg(F.max(F.size("x"))).first()[0]
    table = table.where((F.size("x") == length) & (F.size("x") > 0)).withColumn("length", F.aggregate("x", F.lit(0).cast("long"), lambda total, c: total + c * c))
    order = ["label", F.desc("length"), "id"]
    table = materialize(table.repartitionByRange(*order).sortWithinPartitions(*order), "rows-by-length")

    anchors = table.where("anchor").groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")
    anchors = materialize(anchors, "anchors")
    passes = -(-anchors.count() // ANCHORS_AT_ONCE)
    result = new_run_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    spark.createDataFrame([], schema).write.parquet(result)
    for number in range(passes):
        here = anchors.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        anywhere = np.full((len(here), 1), NEVER)
        nearest = materialize(_best_in_windows(table, here, -anywhere, anywhere, positives, same=True), "positives")
        known = nearest.toArrow()
        # One range for each positive, empty where an anchor has fewer.
        low, high = np.full((len(here), positives), NEVER), np.full((len(here), positives), -NEVER)
        ids = here.column("id").to_numpy()
        by_id = np.argsort(ids)
        at = by_id[np.searchsorted(ids, known.column("anchor_id").to_numpy(), sorter=by_id)], known.column("rank").to_numpy() - 1
        scores = known.column("score").to_numpy()
        low[at], high[at] = -(-least * scores // 100), most * scores // 100
        found = _best_in_windows(table, here, low, high, negatives, same=False).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        positive = nearest.select("anchor_id", (F.col("rank") - 1).cast("long").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        found = found.join(positive, ["anchor_id", "window"])
        found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(result)
    return spark.read.schema(schema).parquet(result)
