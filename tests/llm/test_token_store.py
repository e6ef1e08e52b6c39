import random
import string
import uuid

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from recallkit.llm import token_store
from recallkit.llm.token_codec import decode_ids, encode_ids
from tests.llm.corpora import corpus, frame, tokenizer


@pytest.mark.parametrize("ids", [[], [5], [0, 4_000_000, 7] * 5, [3] * 5000, list(range(3000)) * 2])
def test_frames_give_back_their_ids(ids):
    assert decode_ids(encode_ids(np.array(ids, int))).tolist() == ids


def test_random_frames_and_damage():
    rng = np.random.default_rng(5)
    for size in (1023, 1024, 1025, 9000):
        ids = rng.zipf(1.2, size) % 49_000
        frame_ = encode_ids(ids)
        assert (decode_ids(frame_) == ids).all()
    with pytest.raises(ValueError, match="damaged"):
        decode_ids(frame_[:-600] + bytes(600))  # damaged on purpose


def test_repeated_text_takes_less_room_than_its_frequencies():
    rng = np.random.default_rng(5)
    assert len(encode_ids(np.tile(rng.integers(0, 40_000, 100), 100))) < 0.5 * len(encode_ids(rng.permutation(np.tile(rng.integers(0, 40_000, 100), 100))))


def test_text_that_returns_in_other_blocks_takes_less_room():
    rng = np.random.default_rng(5)
    passage = rng.integers(0, 40_000, 600)
    ids = np.concatenate([part for _ in range(60) for part in (passage, rng.integers(0, 40_000, rng.integers(500, 900)))])
    frame_ = encode_ids(ids)
    assert (decode_ids(frame_) == ids).all()
    assert len(frame_) < 0.9 * len(encode_ids(rng.permutation(ids)))


def test_ids_equal_those_of_the_tokenizer(spark, tmp_path, monkeypatch):
    definition = tokenizer("word_bpe_49k.json").decode()
    plain = Tokenizer.from_str(definition)
    rng = random.Random(2)
    signs = ["a", "B", "'s", "don't", "é", "É", "²", "1", ",", ".", "!", ")", "|", "<|endoftext|>", "<|ENDOFTEXT|>", "Σ", "ΑΣ", "İ", "́", " ", "\n", "\x1c", "\xa0", "#*", "漢", "H\u0331", "J\u030c", "T\u0308", "W\u030a", "Y\u030a"]
    rows = corpus() + [(1000 + k, "".join(rng.choices(signs, k=rng.randint(1, 12)))) for k in range(300)]
    rows = [(i - 30, text) for i, text in rows] + [(5, "again"), (5, "again")]
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    token_store.write_token_store(frame(spark, rows), folder, definition, end_id=1)
    found = sorted(token_store.read_token_store(spark, folder, token_store.ids_crc32).collect())
    before, expected = 0, []
    for i, text in sorted(rows, key=lambda r: r[0]):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1])
        expected.append((i, before, len(ids), token_store.ids_crc32(ids)))
        before += len(ids)
    of = lambda rows_: sorted((r[0], r[2], r[3]) for r in rows_)
    assert of(found) == of(expected)
    assert [r for r in map(tuple, found) if r[0] != 5] == [r for r in expected if r[0] != 5]


def test_capitals_with_marks_keep_their_ids():
    definition = tokenizer("word_bpe_49k.json").decode()
    plain, words = Tokenizer.from_str(definition), token_store.WordTokenizer(definition)
    marks = [chr(m) for m in range(0x300, 0x370)]
    texts = [f"{letter}{first}{mark}" for letter in string.ascii_uppercase for first in ("", "\u0323", "\u0591") for mark in marks]
    ids, firsts = words.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_empty_store(spark, tmp_path):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    token_store.write_token_store(frame(spark, []), folder, tokenizer("word_bpe_49k.json").decode(), end_id=1)
    assert token_store.read_token_store(spark, folder, token_store.ids_crc32).count() == 0


def test_the_word_that_parts_others_may_occur_itself():
    definition = tokenizer("word_bpe_49k.json").decode()
    plain, words = Tokenizer.from_str(definition), token_store.WordTokenizer(definition)
    texts = [f"one {words.divider} two", words.divider, f"{words.divider}.{words.divider}", "", f"a{words.divider}", " ".join(f"w{k}" for k in range(1000))]
    ids, firsts = words.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize(("places", "remembered"), [(4, 1 << 12), (1 << 10, 40), (1, 0)])
def test_forgotten_parts_are_encoded_again(monkeypatch, places, remembered):
    monkeypatch.setattr(token_store, "PLACES", places)
    monkeypatch.setattr(token_store, "REMEMBERED_IDS", remembered)
    definition = tokenizer("word_bpe_49k.json").decode()
    plain, words = Tokenizer.from_str(definition), token_store.WordTokenizer(definition)
    rng = random.Random(3)
    for _ in range(8):
        texts = [" ".join(rng.choices(["one", "Two", "three,", "fourteen", "é", "5", "sixty-seven"], k=rng.randint(0, 9))) for _ in range(5)]
        ids, firsts = words.encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_of_small_letters_keep_their_ids():
    definition = tokenizer("word_bpe_49k.json").decode()
    plain, words = Tokenizer.from_str(definition), token_store.WordTokenizer(definition)
    letters, rng = string.ascii_lowercase + "".join(map(chr, range(0xAA, 0x100))), random.Random(4)
    texts = [*letters, *("".join(rng.choices(letters, k=rng.randint(2, 40))) for _ in range(2000)), *("".join(rng.choices(string.ascii_lowercase + "ßéüÿ", k=9)) for _ in range(2000))]
    ids, firsts = words.encode(pa.array(texts))
    assert [ids[a:b].tolist() for a, b in zip(firsts, firsts[1:])] == [plain.encode(t, add_special_tokens=False).ids for t in texts]
