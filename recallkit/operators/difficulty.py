"""How hard each note is, whatever the gaps at which it was reviewed.

The chance of recall is modelled as ``sigmoid(a - b * gap + n)``: ``a`` and ``b`` are common to
all notes, ``n`` is the note's own ease, and all of them are held near 0 by half their squares.
``gap`` is ``ln(1 + days)`` since the note's previous review.

Only ``a`` and ``b`` tie the notes together. For given ``a`` and ``b`` each note's ``n`` follows from
its own reviews, so a step of Newton's method is one pass over the notes that sums six
numbers. A note's gaps are first counted in narrow classes with their exact means; there are
a few hundred of them at most, so a note with a large part of all reviews is a short row too.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.operators.report import DAY_MILLIS
from recallkit.operators.sizing import materialize

#: Classes per unit of ``gap``. Replacing gaps by their class's mean changes chances by far less than 0.1 %.
GAP_CLASSES = 64
_SUMS = ["loss", "by_a", "by_b", "by_aa", "by_ab", "by_bb"]


class _Notes(NamedTuple):
    """A batch of notes: their own figures, and the gap classes of all of them in a row."""

    reviews: np.ndarray
    recalled: np.ndarray
    recalled_gap: np.ndarray
    first: np.ndarray
    count: np.ndarray
    gap: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Notes:
        classes = batch.column("classes")
        size = np.diff(classes.offsets.to_numpy())
        own = [batch.column(c).to_numpy().astype(float) for c in ("reviews", "recalled", "recalled_gap")]
        flat = classes.flatten()
        return cls(*own, np.cumsum(size) - size, *(flat.field(c).to_numpy().astype(float) for c in ("count", "gap")))

    def sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.first)

    def spread(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, np.diff(np.append(self.first, len(self.gap))))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def own_ease(notes: _Notes, a: float, b: float) -> np.ndarray:
    """Each note's ``n`` for given ``a`` and ``b``: the root of ``n + expected recalls - recalls``.

    The root lies between minus the lapses and the recalls. Newton's steps that would leave
    what is still possible are replaced by halving it.
    """
    low, high = notes.recalled - notes.reviews, notes.recalled.copy()
    n = np.zeros(len(low))
    for _ in range(200):
        chance = _sigmoid(a - b * notes.gap + notes.spread(n))
        off = n + notes.sum(notes.count * chance) - notes.recalled
        low, high = np.where(off <= 0, n, low), np.where(off >= 0, n, high)
        step = n - off / (1 + notes.sum(notes.count * chance * (1 - chance)))
        step = np.where((step < low) | (step > high), (low + high) / 2, step)
        moved = np.abs(step - n).max()
        n = step
        if moved < 1e-12:
            break
    return n


def _summed(notes: DataFrame, a: float, b: float) -> dict[str, float]:
    """The loss at ``a`` and ``b`` with every ``n`` at its best, and its first and second derivatives."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            of = _Notes.of(batch)
            n = own_ease(of, a, b)
            score = a - b * of.gap + of.spread(n)
            chance = _sigmoid(score)
            expected, weight = of.count * chance, of.count * chance * (1 - chance)
            w, wg, wgg = of.sum(weight), of.sum(weight * of.gap), of.sum(weight * of.gap**2)
            parts = [
                of.sum(of.count * np.logaddexp(0, score)) - of.recalled * (a + n) + b * of.recalled_gap + n**2 / 2,
                of.sum(expected) - of.recalled,
                of.recalled_gap - of.sum(expected * of.gap),
                w / (1 + w), -wg / (1 + w), wgg - wg**2 / (1 + w),
            ]
            yield pa.RecordBatch.from_arrays([pa.array([p.sum()]) for p in parts], _SUMS)

    total = notes.mapInArrow(sums, ", ".join(f"{c} double" for c in _SUMS)).agg(*[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in _SUMS]).first().asDict()
    total["loss"] += (a**2 + b**2) / 2
    total["by_a"] += a
    total["by_b"] += b
    total["by_aa"] += 1
    total["by_bb"] += 1
    return total


def _common(notes: DataFrame) -> tuple[float, float]:
    """``a`` and ``b`` at the minimum, by Newton's method; a step that raises the loss is halved."""
    at = np.zeros(2)
    here = _summed(notes, *at)
    while True:
        slope = np.array([here["by_a"], here["by_b"]])
        step = np.linalg.solve([[here["by_aa"], here["by_ab"]], [here["by_ab"], here["by_bb"]]], slope)
        while np.abs(step).max() > 1e-7:
            there = _summed(notes, *(at - step))
            if there["loss"] <= here["loss"]:
                break
            step /= 2
        else:
            return float(at[0]), float(at[1])
        at, here = at - step, there


def note_difficulty(sequence: DataFrame, days: float = 30.0) -> DataFrame:
    """Notes with their modelled chance of recall ``days`` after a review; lower means harder.

    ``sequence`` is a note sequence with review_id, note_id, ease and the previous review's id.
    A note's first review and those without an answer (ease 1 to 4) don't count; notes without
    any that counts have no row. Returns note_id, reviews, recalled and recall.
    """
    gap = F.log1p((F.col("review_id") - F.col("_prev_id")) / F.lit(DAY_MILLIS))
    recalled = (F.col("ease") > 1).cast("int")
    answers = sequence.where(F.col("_prev_id").isNotNull() & F.col("ease").between(1, 4)).select("note_id", gap.alias("gap"), recalled.alias("recalled"))
    classes = answers.groupBy("note_id", F.floor(F.col("gap") * GAP_CLASSES).alias("class")).agg(
        F.count("*").alias("count"), F.avg("gap").alias("gap"), F.sum("recalled").alias("recalled"), F.sum(F.col("recalled") * F.col("gap")).alias("recalled_gap")
    )
    notes = materialize(classes.groupBy("note_id").agg(
        F.sum("count").alias("reviews"), F.sum("recalled").alias("recalled"), F.sum("recalled_gap").alias("recalled_gap"),
        F.collect_list(F.struct("count", "gap")).alias("classes"),
    ), "note-gaps")
    a, b = _common(notes)

    def chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chance = _sigmoid(a - b * np.log1p(days) + own_ease(_Notes.of(batch), a, b))
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("note_id", "reviews", "recalled")), pa.array(chance)], ["note_id", "reviews", "recalled", "recall"])

    return notes.mapInArrow(chances, "note_id long, reviews long, recalled long, recall double")
