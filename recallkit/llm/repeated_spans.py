"""Removal of passages that an earlier document already has, over a whole corpus.

A passage counts from ``span`` words on, so it is found by its windows of ``span`` words. The
anchor of a window is the smallest hash of its eight-word phrases: equal windows have equal
anchors, and neighbouring windows mostly share one, which makes them a run. Three facts keep
the work small:

* an anchor that only one document has cannot belong to a repeated window;
* where all runs of an anchor are equal, as within a copied passage, a whole run is judged by
  its first document;
* only where an anchor's runs differ, as at the edges of a passage, single windows are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.llm.arrays import chunks, join_hashes, of_width, word_hashes, words
from recallkit.llm.text import present
from recallkit.operators.sizing import materialize

PHRASE_WORDS = 8
#: The filter of anchors with differing runs has 2 ** FILTER_BITS bits, whatever the corpus.
FILTER_BITS = 26


class _Windows:
    """The windows of a batch of texts: their documents, places, hashes and anchors."""

    def __init__(self, column: pa.Array, span: int) -> None:
        found = words(column)
        counts = np.maximum(np.diff(found.firsts) - span + 1, 0)
        self.doc = np.repeat(np.arange(len(counts)), counts)
        first = np.cumsum(counts) - counts
        self.place = np.arange(len(self.doc)) - np.repeat(first, counts)
        if not len(self.doc):
            self.hash = self.anchor = np.zeros(0, np.uint64)
            return
        at = self.place + np.repeat(found.firsts[:-1], counts)
        single = word_hashes(found)
        self.hash = of_width(span, single, join_hashes)[at]
        smallest = of_width(span - PHRASE_WORDS + 1, of_width(PHRASE_WORDS, single, join_hashes), np.minimum)[at]
        # Minima crowd the low end of their range; hashed again, they use the whole filter.
        self.anchor = join_hashes(smallest, smallest)


def _in_filter(anchors: np.ndarray, bits: np.ndarray) -> np.ndarray:
    place = anchors >> np.uint64(64 - FILTER_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def _anchor_filter(anchors: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that has the bits of all anchors, and perhaps of a few more."""
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    rows = anchors.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("slot")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bits[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    return bits


def repeated_windows(windows: DataFrame) -> DataFrame:
    """The windows (id, start, anchor, hash) that a document with a smaller id has too.

    Equal windows have equal anchors, so that in a large corpus no chance match of hashes counts.
    """
    content = ["anchor", "hash"]
    repeated = windows.groupBy(*content).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    return windows.join(repeated.select(*content, "first"), content).where("id > first").select("id", "start")


def repeated_ranges(docs: DataFrame, span: int) -> DataFrame:
    """Ranges of words (id, start, n) that repeat ``span`` words or more of a document with a smaller id.

    ``docs`` has id and text.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            w = _Windows(batch.column("text"), span)
            new = np.ones(len(w.doc), bool)
            new[1:] = (w.anchor[1:] != w.anchor[:-1]) | (w.doc[1:] != w.doc[:-1])
            new |= w.place % (4 * span) == 0  # in periodic texts a run could go on for ever
            first = np.flatnonzero(new)
            length = np.diff(np.append(first, len(new)))
            content = np.add.reduceat(w.hash * (np.uint64(2) * (np.arange(len(new)) - np.repeat(first, length)).astype(np.uint64) + np.uint64(1)), first) if len(first) else w.hash
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(w.doc[first])), pa.array(w.place[first]), pa.array(length), pa.array(w.anchor[first].view(np.int64)), pa.array(content.view(np.int64))],
                ["id", "start", "n", "anchor", "content"],
            )

    found = materialize(docs.mapInArrow(runs, "id long, start long, n long, anchor long, content long"), "passage-runs")
    anchors = found.groupBy("anchor").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), (F.min("content") != F.max("content")).alias("differ")
    ).where("first < last")
    anchors = materialize(anchors, "passage-anchors")
    whole = found.join(anchors.where("not differ"), "anchor").where("id > first").select("id", "start", "n")

    bits = docs.sparkSession.sparkContext.broadcast(_anchor_filter(anchors.where("differ").select("anchor")))

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            w = _Windows(batch.column("text"), span)
            at = np.flatnonzero(_in_filter(w.anchor, bits.value))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(w.doc[at])), pa.array(w.place[at]), pa.array(w.anchor[at].view(np.int64)), pa.array(w.hash[at].view(np.int64))],
                ["id", "start", "anchor", "hash"],
            )

    windows = materialize(docs.mapInArrow(single, "id long, start long, anchor long, hash long"), "passage-windows")
    edges = repeated_windows(windows).withColumn("n", F.lit(1).cast("long"))
    return whole.union(edges).select("id", "start", (F.col("n") + span - 1).alias("n"))


def remove_repeated_spans(docs: DataFrame, span: int = 50, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without the words of passages that a document with a smaller id has.

    A word goes if some window of ``span`` words that covers it also starts in a document with a
    smaller id; windows are taken from the original texts. A null text has no words. Rows
    that repeat an id are one document whose texts do not count against each other; words go
    from each of them where any of them repeats an earlier document. A null id counts as 0.

    Returns the key, n_words, n_removed, kept_text (the other words, joined by single spaces)
    and kept_sha256.
    """
    rows = docs.select(F.coalesce(docs[key].cast("long"), F.lit(0)).alias("id"), present(docs[text]).alias("text"))
    ranges = repeated_ranges(rows, span).groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("lengths"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            found = words(batch.column("text"))
            counts, total = np.diff(found.firsts), len(found.starts)
            starts, lengths = batch.column("starts"), batch.column("lengths")
            doc = pc.list_parent_indices(starts).to_numpy()
            first = np.minimum(found.firsts[doc] + starts.flatten().to_numpy(), found.firsts[doc + 1])
            last = np.minimum(first + lengths.flatten().to_numpy(), found.firsts[doc + 1])
            depth = np.bincount(first, minlength=total + 1) - np.bincount(last, minlength=total + 1)
            kept = np.cumsum(depth)[:total] == 0
            left = found.data[np.repeat(kept, found.ends - found.starts + 1)].tobytes()
            sizes = np.concatenate([[0], np.cumsum(kept * (found.ends - found.starts + 1))])[found.firsts]
            texts = [left[a : max(b - 1, a)] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]
            n_kept = np.concatenate([[0], np.cumsum(kept)])[found.firsts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), pa.array(counts - np.diff(n_kept)), pa.array(texts, pa.binary()).cast(pa.string()), pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())],
                ["id", "n_words", "n_removed", "kept_text", "kept_sha256"],
            )

    schema = "id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    return rows.join(ranges, "id", "left").mapInArrow(remove, schema).withColumnRenamed("id", key)
