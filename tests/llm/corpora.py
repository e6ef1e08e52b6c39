"""Small corpora made up for the tests: ordinary and odd texts, and columns whose names clash."""

from __future__ import annotations

import os
import random

import pytest

SYLLABLES = ["ta", "no", "ri", "sel", "mu", "ka", "do", "pen", "ly", "or"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, doc string, digest string, row string, fingerprint string, ids string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words))


def corpus(seed: int = 1, size: int = 60) -> list[tuple[int, str | None]]:
    """Texts with exact and near copies, shared passages, and empty, missing and very long ones."""
    rng = random.Random(seed)
    passage = sentence(rng, 70)
    texts: list[str | None] = []
    for _ in range(size):
        kind = rng.randrange(8)
        old = rng.choice(texts) if texts and kind < 3 else None
        if kind == 0 and old:
            texts.append(old.replace(" ", rng.choice(["  ", "\n", " \t"]), rng.randint(0, 5)))
        elif kind == 1 and old:
            texts.append(old + " " + sentence(rng, 2))
        elif kind == 2:
            texts.append(sentence(rng, rng.randint(0, 80)) + "\n" + passage + " " + sentence(rng, rng.randint(0, 80)))
        else:
            texts.append(sentence(rng, rng.choice([1, 3, 20, 120, 300])).capitalize() + rng.choice([".", "!", "", " ###"]))
    texts += [None, "", " \n\t ", "\x0b", "a", "É\xa0ß \x1c b", "x " * 30_000, "x" * 20_000, None, "漢字 かな 🙂 é", "one two\nthree\n\nthree\nthree "]
    return list(enumerate(texts))


def frame(spark, rows: list[tuple[int, str | None]], lang: str | None = "en", source: str | None = "s1"):
    """Documents with further columns, named as operators may name theirs."""
    return spark.createDataFrame([(i, t, lang, source, None, "a", "b", "c", "d", "e", "f") for i, t in rows], SCHEMA).repartition(3)


def tokenizer(name: str) -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, name), "rb") as file:
        return file.read()
