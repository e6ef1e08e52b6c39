import numpy as np
import pytest

from recallkit.llm import hard_negatives
from recallkit.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<long>, score long, rank int, id string"


def frame(spark, rows):
    """Rows with further columns, named as the operator may name its own."""
    return spark.createDataFrame([(*r, None, 7, "x") for r in rows], SCHEMA).repartition(3)


def compared(rows, anchor_ids, least=80, most=100):
    """Hard negatives by comparing every anchor with every row."""
    out = []
    for a, label, x in rows:
        if a not in anchor_ids:
            continue
        scored = sorted((-sum(p * q for p, q in zip(x, y, strict=True)), i, other) for i, other, y in rows if i != a)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [s for s in scored if s[2] != label and least * -score <= 100 * -s[0] <= most * -score][:5]
            out += [(a, positive, rank, i, -score, -negative) for rank, (negative, i, _) in enumerate(fitting, 1)]
    return sorted(out)


def clustered(seed, n=400, size=8):
    """Vectors of very different lengths, many of them close to others, some equal or zero."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, size))
    x = centres[rng.integers(0, 12, n)] + rng.choice([0.02, 0.3], (n, 1)) * rng.standard_normal((n, size))
    x = np.floor(x * rng.choice([5, 60, 64, 300], (n, 1))).astype(int)
    x[rng.integers(0, n, 20)] = x[0]
    x[rng.integers(0, n, 5)] = 0
    return [(int(i), int(rng.integers(0, 4)), v.tolist()) for i, v in zip(rng.permutation(n), x, strict=True)]


@pytest.mark.parametrize("at_once", [50_000, 7])
def test_negatives_match_a_comparison_of_all_rows(spark, monkeypatch, at_once):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", at_once)
    rows = clustered(seed=at_once)
    docs = frame(spark, rows)
    found = mine_hard_negatives(docs, docs["vec_id"] % 20 == 0)
    assert sorted(map(tuple, found.collect())) == compared(rows, set(range(0, 400, 20)))


@pytest.mark.parametrize("selective", [0.0, 0.1, 2.0])  # score whole buckets, either, or follow the lists only
@pytest.mark.parametrize("same", [True, False])
def test_every_row_within_a_range_of_scores_is_found(monkeypatch, selective, same):
    monkeypatch.setattr(hard_negatives, "SELECTIVE", selective)
    monkeypatch.setattr(hard_negatives, "GROUP", 5)
    rows = sorted(clustered(seed=5), key=lambda r: (r[1], -sum(v * v for v in r[2])))
    ids, labels, x = np.array([r[0] for r in rows]), np.array([str(r[1]) for r in rows]), np.array([r[2] for r in rows])
    scores = x[::20] @ x.T
    best = np.sort(scores, axis=1)
    low, high = np.stack([best[:, -60], best[:, 0], best[:, -3]], 1), np.stack([best[:, -9], best[:, 40], best[:, -1]], 1)
    windows = hard_negatives.ScoreWindows(ids[::20], labels[::20], x[::20], low, high, 4, same)
    for label in np.unique(labels):
        of_label = np.flatnonzero(labels == label)
        for part in np.array_split(of_label, 4):
            windows.search(ids[part], label, x[part])
    expected = []
    for a in range(len(scores)):
        for w in range(3):
            fitting = [(-s, i) for s, i, name in zip(scores[a], ids, labels, strict=True)
                       if low[a, w] <= s <= high[a, w] and i != ids[20 * a] and (name == labels[20 * a]) == same]
            expected += [(ids[20 * a], w, i, -s) for s, i in sorted(fitting)[:4]]
    assert sorted(zip(*windows.best(), strict=True)) == sorted(expected)


def test_rows_that_take_no_part_and_repeated_ids(spark):
    rows = [(0, 1, [10, 0]), (1, 1, [9, 1]), (2, 2, [8, 5]), (3, 2, [9, 0]), (4, 3, [9, 0])]
    odd = [(None, 1, [10, 0]), (5, None, [9, 0]), (6, 2, None), (7, 2, [9, None]), (8, 2, [9]), (0, 2, [9, 0]), (4, 3, [9, 0])]
    docs = frame(spark, rows + odd)
    found = sorted(map(tuple, mine_hard_negatives(docs, docs["vec_id"] == 0).collect()))
    assert found == [(0, 1, 1, 3, 90, 90), (0, 1, 2, 4, 90, 90), (0, 1, 3, 4, 90, 90), (0, 1, 4, 2, 90, 80)]


def test_tables_without_rows_anchors_or_positives(spark):
    for rows in ([], [(1, 1, [1, 2]), (2, 1, [1, 2])], [(0, 1, [1, 2]), (2, 2, [1, 2])], [(0, 1, None)], [(0, 1, []), (1, 1, [])]):
        docs = frame(spark, rows)
        assert mine_hard_negatives(docs, docs["vec_id"] == 0).count() == 0
