import hashlib
import random
import re

import pytest

from recallkit.llm.repeated_spans import remove_repeated_spans, repeated_windows
from tests.llm.corpora import corpus, frame, sentence


def expected(rows, span):
    docs = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    first = {}
    for i, words in sorted(docs.items()):
        for k in range(len(words) - span + 1):
            first.setdefault(tuple(words[k : k + span]), i)
    out = {}
    for i, words in docs.items():
        gone = {k + j for k in range(len(words) - span + 1) if first[tuple(words[k : k + span])] < i for j in range(span)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out[i] = (len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest())
    return out


def shuffled_passages(seed):
    """Texts put together from a few passages, some cut short, so that edges of all kinds occur."""
    rng = random.Random(seed)
    passages = [sentence(rng, rng.choice([12, 49, 50, 51, 90, 200])).split() for _ in range(6)] + [["a"] * 300, ["a", "b"] * 100]
    rows = []
    for i in rng.sample(range(1000), 50):
        words = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            cut = rng.randrange(len(passage))
            words += rng.choice([passage, passage[cut:], passage[:cut], sentence(rng, rng.randint(1, 60)).split()])
        rows.append((i, rng.choice([" ", "\n", "  "]).join(words)))
    return rows


@pytest.mark.parametrize(("rows", "span"), [(corpus(), 50), (shuffled_passages(1), 50), (shuffled_passages(2), 9)])
def test_removed_words_match_a_comparison_of_all_windows(spark, rows, span):
    found = {r[0]: tuple(r[1:]) for r in remove_repeated_spans(frame(spark, rows), span).collect()}
    assert found == expected(rows, span)
    assert any(r[1] for r in found.values())


def test_rows_that_repeat_an_id_and_no_rows(spark):
    text = " ".join(f"w{k}" for k in range(60))
    rows = [(4, text), (4, text), (9, text), (None, "a")]
    found = sorted((r["doc_id"], r["n_removed"]) for r in remove_repeated_spans(frame(spark, rows)).collect())
    assert found == [(0, 0), (4, 0), (4, 0), (9, 60)]
    assert remove_repeated_spans(frame(spark, [])).count() == 0


def test_windows_whose_hashes_match_by_chance_stay(spark):
    windows = spark.createDataFrame([(1, 0, 5, 9), (2, 3, 5, 9), (3, 7, 6, 9)], "id long, start long, anchor long, hash long")
    assert [tuple(r) for r in repeated_windows(windows).collect()] == [(2, 3)]
