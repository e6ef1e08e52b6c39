import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recallkit.llm.lattices import Lattices
from recallkit.llm.pieces import SPACE, load_pieces
from recallkit.llm.segmentation import Segmenter, best_changes, decode_ids, decode_pieces, encode_pieces, piece_bytes
from recallkit.llm.token_counts import count_tokens
from tests.llm.corpora import corpus, frame, tokenizer


@pytest.fixture(scope="module")
def model():
    return tokenizer("piece_bpe_32k.model")


def every_segmentation(pieces, text):
    """All segmentations of a text as (score, ids), found by trying every cut."""
    if not text:
        return [(0.0, ())]
    out = []
    for n in range(1, min(len(text), pieces.longest) + 1):
        known = pieces.known.get(text[:n])
        if known:
            out += [(known[1] + score, (known[0], *ids)) for score, ids in every_segmentation(pieces, text[n:])]
    if text[0] not in pieces.known:
        code = text[0].encode()
        ids = tuple(pieces.first_byte + b for b in code)
        out += [(len(code) * pieces.byte_score + score, ids + rest) for score, rest in every_segmentation(pieces, text[1:])]
    return out


def with_changes(ids, changes):
    for at, length, new in sorted(changes, reverse=True):
        ids = ids[:at] + list(new) + ids[at + length :]
    return ids


@pytest.mark.parametrize("text", ["the cat", "a  b", "\n\tx", "Ñandú.", "²., é", "it's 12%", "🙂a", "tion,"])
def test_the_best_segmentations_come_first(model, text):
    pieces = load_pieces(model)
    segmenter = Segmenter(pieces)
    parts = pieces.cut(text)
    found = [segmenter[p] for p in parts]
    everything = sorted(every_segmentation(pieces, SPACE + text.replace(" ", SPACE)), reverse=True)
    best = [i for p in found for i in memoryview(p.ids).cast("i")]
    total = sum(p.score for p in found)
    ranked = [(total, best)] + [(total - loss, with_changes(best, changes)) for loss, changes in best_changes(segmenter, parts, [p.ids for p in found], [p.loss for p in found], 6)]
    assert len(ranked) == min(6, len(everything))
    scores = {ids: score for score, ids in everything}
    for (score, ids), (expected, _) in zip(ranked, everything):
        assert score == pytest.approx(expected) and scores[tuple(ids)] == pytest.approx(score)
    assert len({tuple(ids) for _, ids in ranked}) == len(ranked)


def test_parts_segmented_together_have_their_best_segmentations(model):
    rng = random.Random(9)
    pieces = load_pieces(model)
    parts = ["".join(rng.choices(["th", "e", "in", "g", "é", "ß", "漢", "🙂", "Q"], k=rng.randint(1, 6))) for _ in range(300)]
    parts += ["x" * 150_000, "a"]  # longer than what is otherwise taken together
    found = list(Lattices(pieces).best(parts))
    assert len(found) > 1
    ids, sizes, scores, losses = map(np.concatenate, zip(*found))
    runs = np.split(ids, np.cumsum(sizes)[:-1])
    assert len(runs) == len(parts) and decode_ids(piece_bytes(pieces), pa.array(np.append(pieces.known[SPACE][0], runs[-2]))) == parts[-2]
    for part, run, score, loss in zip(parts[:300], runs, scores, losses):
        ranked = sorted(every_segmentation(pieces, part), reverse=True)
        assert score == pytest.approx(ranked[0][0]) and tuple(run.tolist()) in {i for s, i in ranked if s == pytest.approx(score)}
        assert loss == pytest.approx(ranked[0][0] - ranked[1][0] if len(ranked) > 1 else float("inf"))


def test_other_columns_and_missing_values_stay(spark, model):
    docs = spark.createDataFrame([(1, "the cat", "x"), (2, None, None), (3, "", "y")], "doc_id long, text string, note string")
    encoded = encode_pieces(docs, model)
    assert sorted(tuple(r["doc"]) for r in encoded.collect()) == sorted(map(tuple, docs.collect()))
    rows = encoded.select("doc.doc_id", F.when(F.col("doc.text") != "", F.col("ids")).alias("ids"), "doc.note")
    decoded = decode_pieces(rows, model)
    assert decoded.columns == ["doc_id", "ids", "note", "decoded"]
    assert {r["doc_id"]: (r["note"], r["decoded"]) for r in decoded.collect()} == {1: ("x", "the cat"), 2: (None, None), 3: ("y", None)}
    assert sorted(r["decoded"] or "" for r in decode_pieces(rows.select("ids"), model).collect()) == ["", "", "the cat"]


def test_decoding_gives_back_every_text_and_counts_agree(spark, model):
    rng = random.Random(4)
    odd = ["".join(rng.choices(["a", " ", "  ", "\n", ".", "é", "²", "漢", "🙂", "\x00", "Th", "'"], k=rng.randint(1, 15))) for _ in range(200)]
    rows = corpus() + [(1000 + k, text) for k, text in enumerate(odd)]
    docs = frame(spark, rows)
    encoded = encode_pieces(docs, model).select("doc.doc_id", "ids", "score", "others").cache()
    assert {r["doc_id"]: r["decoded"] for r in decode_pieces(encoded, model).collect()} == {i: text or "" for i, text in rows}
    counts = {r["doc_id"]: r["n_tokens"] for r in count_tokens(docs, model).collect()}
    assert counts == {r["doc_id"]: len(r["ids"]) for r in encoded.collect()}
    assert all(len(r["others"]) == 2 for r in encoded.where("size(ids) > 20").collect())


def test_no_documents(spark, model):
    assert encode_pieces(frame(spark, []), model).count() == 0
    assert count_tokens(frame(spark, []), model).count() == 0
