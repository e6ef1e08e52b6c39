"""The best segmentations of whole texts into SentencePiece pieces, and their decoding.

A forward Viterbi pass over the lattice of pieces gives the best score of every prefix. That
score is an exact heuristic for a backward A* search, which therefore finds segmentations in
falling order of their score and opens no state in vain.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import accumulate, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from recallkit.llm.arrays import chunks
from recallkit.llm.lattices import Lattices, Segmented
from recallkit.llm.pieces import SPACE, Pieces, load_pieces

#: A worker forgets all segmented parts of texts once they have so many ids.
REMEMBERED = 1_000_000
#: Rows that are decoded together.
DECODED_ROWS = 1000


class Part(NamedTuple):
    """The best segmentation of a part of text, and how much the second best falls short of it."""

    ids: bytes  # little-endian 32-bit numbers
    score: float
    loss: float


#: A piece in a lattice: begin, end, ids and its own score.
Edge = tuple[int, int, tuple[int, ...], float]


class Segmenter:
    """Segments parts of texts, and remembers each by a number."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces, self.lattices = pieces, Lattices(pieces)
        self.clear()
        # Pieces by their text, and None for texts with which only longer pieces begin.
        self.beginnings: dict[str, tuple[tuple[int, ...], float] | None] = {
            piece[:n]: None for piece in pieces.known for n in range(1, len(piece))
        }
        self.beginnings |= {piece: ((number,), score) for piece, (number, score) in pieces.known.items()}

    def clear(self) -> None:
        """Forget all parts."""
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.parts: list[str] = []
        self.ranked: dict[tuple[str, int], list[tuple[float, tuple[int, ...]]]] = {}
        self.known = Segmented(np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))
        self.starts = np.zeros(0, np.int64)

    def numbered(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of the parts of each text. Parts that are not yet known are segmented, all at once."""
        found = []
        for text in texts:
            parts = self.pieces.cut(text)
            found.append(np.fromiter(map(self.numbers.__getitem__, parts), np.int64, len(parts)))
        self._segment_new()
        return found

    def _segment_new(self) -> None:
        new = list(islice(self.numbers, len(self.parts), None))
        if new:
            self.known = Segmented(*map(np.concatenate, zip(self.known, *self.lattices.best(new), strict=True)))
            self.starts = np.cumsum(self.known.sizes) - self.known.sizes
            self.parts += new

    def __getitem__(self, part: str) -> Part:
        number = self.numbers[part]
        if number >= len(self.parts):
            self._segment_new()
        start = self.starts[number]
        ids = self.known.ids[start : start + self.known.sizes[number]]
        return Part(ids.tobytes(), float(self.known.scores[number]), float(self.known.losses[number]))

    def ids(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts in a row, and where those of each part begin, with the end of the last."""
        sizes = self.known.sizes[numbers]
        begins = np.concatenate([[0], np.cumsum(sizes)])
        return self.known.ids[np.repeat(self.starts[numbers] - begins[:-1], sizes) + np.arange(begins[-1])], begins

    def lattice(self, part: str) -> tuple[list[Edge], list[float]]:
        """All pieces by where they begin, and the best score of each prefix."""
        find, size = self.beginnings.get, len(part)
        best = [0.0] + [float("-inf")] * size
        edges: list[Edge] = []
        for begin in range(size):
            before = best[begin]
            if part[begin] not in self.pieces.known:
                code = part[begin].encode()
                gain = len(code) * self.pieces.byte_score
                edges.append((begin, begin + 1, tuple(self.pieces.first_byte + b for b in code), gain))
                best[begin + 1] = max(best[begin + 1], before + gain)
            for end in range(begin + 1, size + 1):
                piece = find(part[begin:end], 0)
                if piece:
                    ids, gain = piece
                    edges.append((begin, end, ids, gain))
                    best[end] = max(best[end], before + gain)
                elif piece == 0:
                    break
        return edges, best

    def best_first(self, part: str) -> Iterator[tuple[float, tuple[int, ...]]]:
        """All segmentations of a part with their scores, the best first, by backward A* search.

        Of states with the same bound, to a millionth, the one nearest to the beginning is
        followed first: a part with many equally good segmentations yields them one by one.
        """
        edges, best = self.lattice(part)
        ending: list[list[Edge]] = [[] for _ in best]
        for edge in edges:
            ending[edge[1]].append(edge)
        order = 0
        queue: list[tuple] = [(0.0, len(part), order, 0.0, None)]
        while queue:
            _, end, _, score, after = heapq.heappop(queue)
            if not end:
                ids: list[int] = []
                while after:
                    piece, after = after
                    ids.extend(piece)
                yield score, tuple(ids)
                continue
            for begin, _, piece, gain in ending[end]:
                order += 1
                bound = round(best[-1] - best[begin] - gain - score, 6)
                heapq.heappush(queue, (bound, begin, order, gain + score, (piece, after)))

    def best_few(self, part: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The first ``n`` segmentations of ``best_first``, which are remembered."""
        if (part, n) not in self.ranked:
            self.ranked[part, n] = list(islice(self.best_first(part), n))
        return self.ranked[part, n]


def smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Places of the ``n`` smallest values in rising order of place; of equal values, the first ones."""
    if len(values) <= n:
        return np.arange(len(values))
    if not n:
        return np.arange(0)
    near = np.flatnonzero(values <= np.partition(values, n - 1)[n - 1])
    return np.sort(near[np.argsort(values[near], kind="stable")[:n]])


@lru_cache(maxsize=1)
def segmenter_of(model: bytes) -> Segmenter:
    """A worker's segmenter. It outlasts a task, as later tasks meet many of the same parts."""
    return Segmenter(load_pieces(model))


def best_changes(segmenter: Segmenter, parts: list[str], ids: Sequence[bytes], losses: Sequence[float], n_best: int, starts: Sequence[int] | None = None) -> list[tuple[float, list[tuple[int, int, tuple[int, ...]]]]]:
    """The second to n-th best segmentation of a text: score loss, and changes against the best one.

    A change is (place among the ids, ids replaced, new ids). Parts are segmented
    independently, so only the ``n_best - 1`` parts that lose least when changed can differ.
    ``ids`` and ``losses`` are those of the best segmentation, part by part. With ``starts``,
    the places of their first ids, other parts of the text may be left out.
    """
    nearest = heapq.nsmallest(n_best - 1, range(len(losses)), losses.__getitem__)
    choices: list[tuple[float, tuple]] = [(0.0, ())]
    for place in sorted(i for i in nearest if losses[i] < float("inf")):
        (top, _), *ranked = segmenter.best_few(parts[place], n_best)
        options = [(0.0, ())] + [(max(top - score, 0.0), ((place, ids),)) for score, ids in ranked]
        choices = heapq.nsmallest(n_best, ((a + b, x + y) for a, x in choices for b, y in options))
    if starts is None:
        starts = [size // 4 for size in accumulate(map(len, ids), initial=0)]
    return [(loss, [(starts[place], len(ids[place]) // 4, new) for place, new in changes]) for loss, changes in choices[1:]]


def apart(rows: DataFrame, column: str) -> tuple[DataFrame, list[Column]]:
    """Each row as ``value``, the named column, and ``row``, a struct of the others; and all columns made from these again.

    So the largest column goes to Python tasks only once.
    """
    others = [c for c in rows.columns if c != column] or rows.columns
    packed = rows.select(F.struct(*[rows[c] for c in others]).alias("row"), rows[column].alias("value"))
    return packed, [(F.col("row")[c] if c in others else F.col("value")).alias(c) for c in rows.columns]


ENCODED = [
    StructField("ids", ArrayType(IntegerType())),
    StructField("score", DoubleType()),
    StructField("others", ArrayType(StructType([
        StructField("loss", DoubleType()),
        StructField("changes", ArrayType(StructType([
            StructField("at", IntegerType()), StructField("length", IntegerType()), StructField("ids", ArrayType(IntegerType())),
        ]))),
    ]))),
]
_OTHERS = pa.list_(pa.struct([("loss", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))


def encode_pieces(docs: DataFrame, model: bytes, n_best: int = 3, text: str = "text") -> DataFrame:
    """Segment every whole text: ``doc``, the row as a struct, with ids, score and others.

    ``model`` is a SentencePiece model with byte pieces. ``ids`` and ``score`` are the best
    segmentation. ``others`` lists the next best ones, up to ``n_best`` in all: how much less
    each scores, and the runs of ids that it changes (``length`` ids from place ``at``, from
    0, give way to ``ids``). A null or empty text has no ids, score 0 and no others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = segmenter_of(shared.value)
        for batch in chunks(batches, "value"):
            if len(segmenter.known.ids) > REMEMBERED:
                segmenter.clear()
            texts = segmenter.numbered(batch.column("value").fill_null("").to_pylist())
            ids, begins = segmenter.ids(np.concatenate(texts))
            firsts = np.cumsum([0] + [len(numbers) for numbers in texts])
            scores, others = [], []
            for numbers, first in zip(texts, firsts.tolist()):
                scores.append(float(sum(segmenter.known.scores[numbers].tolist())))
                near = smallest(segmenter.known.losses[numbers], n_best - 1)
                parts = [segmenter.parts[number] for number in numbers[near]]
                best, _, losses = zip(*map(segmenter.__getitem__, parts), strict=True) if parts else ((), (), ())
                starts = (begins[first + near] - begins[first]).tolist()
                others.append([
                    {"loss": loss, "changes": [{"at": at, "length": length, "ids": ids} for at, length, ids in changes]}
                    for loss, changes in best_changes(segmenter, parts, best, losses, n_best, starts)
                ])
            ids = pa.ListArray.from_arrays(pa.array(begins[firsts].astype(np.int32)), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids, pa.array(scores, pa.float64()), pa.array(others, _OTHERS)], ["row", "value", "ids", "score", "others"])

    rows, columns = apart(docs, text)
    return rows.mapInArrow(encode, StructType([*rows.schema, *ENCODED])).select(F.struct(*columns).alias("doc"), "ids", "score", "others")


def piece_bytes(pieces: Pieces) -> pa.Array:
    """What each id stands for, in UTF-8."""
    first = pieces.first_byte
    return pa.array([bytes([i - first]) if first <= i <= first + 255 else text.encode() for i, text in enumerate(pieces.texts)], pa.large_binary())


def decode_ids(known: pa.Array, ids: pa.Array) -> str:
    """The text of an array of piece ids, given ``piece_bytes``."""
    data = known.take(ids).buffers()[2]  # all pieces, one after the other
    return data.to_pybytes().decode(errors="replace").replace(SPACE, " ")[1:] if data else ""


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids") -> DataFrame:
    """The rows of ``encoded`` with ``decoded``, the text of their ids; null ids give null.

    Decoding gives back every encoded text, but for ``▁`` itself, which becomes a space.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = piece_bytes(load_pieces(shared.value))
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED_ROWS):
                batch = whole.slice(at, DECODED_ROWS)
                texts = [decode_ids(known, x.values) if x.is_valid else None for x in batch.column("value")]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["row", "value", "decoded"])

    rows, columns = apart(encoded, ids)
    decoded = rows.mapInArrow(decode, StructType([*rows.schema, StructField("decoded", StringType())]))
    return decoded.select(*[column for column, name in zip(columns, encoded.columns, strict=True) if name != "decoded"], "decoded")
