"""The difficulty of notes against a minimum over all reviews at once."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recallkit.operators.difficulty import note_difficulty
from recallkit.operators.report import note_sequence
from recallkit.plans import study
from tests.conftest import collection

DAY = 86_400_000


def _chances(rows):
    """Newton's method on ``a``, ``b`` and every note's term together, with all gaps unrounded."""
    last, counted = {}, []
    for review, note, ease in sorted(rows):
        if note in last and ease in (1, 2, 3, 4):
            counted.append((note, np.log1p((review - last[note]) / DAY), ease > 1))
        last[note] = review
    notes = sorted({n for n, _, _ in counted})
    x = np.zeros((len(counted), 2 + len(notes)))
    for row, (note, gap, _) in zip(x, counted, strict=True):
        row[[0, 1, 2 + notes.index(note)]] = 1, -gap, 1
    y = np.array([r for _, _, r in counted], float)
    theta = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ theta))
        theta -= 0.7 * np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + np.eye(len(theta)), x.T @ (p - y) + theta)
    end = theta[0] - theta[1] * np.log(31) + theta[2:]
    return {n: (sum(c[0] == n for c in counted), sum(c[0] == n and c[2] for c in counted), 1 / (1 + np.exp(-e))) for n, e in zip(notes, end, strict=True)}


def _found(spark, rows):
    sequence = note_sequence(spark.createDataFrame(rows, "review_id long, note_id long, ease short"))
    return {r.note_id: tuple(r)[1:] for r in note_difficulty(sequence).collect()}


def test_chances_are_those_of_the_common_minimum(spark):
    # Made-up reviews: note 0 has half of them, some notes are always recalled and some never.
    rng = random.Random(3)
    rows = []
    for note in range(40):
        at = rng.randrange(DAY)
        for _ in range(800 if note == 0 else rng.randint(1, 30)):
            at += int(DAY * rng.choice([0.0001, 0.3, 1, 7, 60, 400]) * (1 + rng.random()))
            lapse = {1: 0.0, 2: 1.0}.get(note, 0.1 + note % 5 / 8)
            rows.append((at * 40 + note, note, rng.choice([None, 0]) if rng.random() < 0.05 else 1 if rng.random() < lapse else 3))
    expected, found = _chances(rows), _found(spark, rows)
    assert found.keys() == expected.keys()
    for note, (reviews, recalled, chance) in expected.items():
        assert found[note] == (reviews, recalled, pytest.approx(chance, rel=2e-4))


def test_notes_without_counted_reviews_have_no_row(spark):
    assert _found(spark, [(5, 1, 3), (9, 2, 3), (10, 2, 0), (11, 3, None)]) == {}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_harder_notes_are_recalled_less(spark, scale):
    rows = study.note_difficulty(spark, collection(scale)).collect()
    assert rows and all(0 <= r.recalled <= r.reviews and 0 < r.recall_after_30_days < 1 for r in rows)
    always = [r.recall_after_30_days for r in rows if r.recalled == r.reviews > 2]
    never = [r.recall_after_30_days for r in rows if r.recalled == 0]
    assert not never or not always or max(never) < min(always)
