"""The final form of every job's result, on small tables made up for these tests."""

import base64
import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from recallkit.llm import jobs
from tests.llm.corpora import corpus, frame, tokenizer

ROWS = corpus(seed=6, size=40)
TEXTS = dict(ROWS)
PAGES = [(1, "http://a/1", "<p>é</p>"), (2, "http://a/2", None), (3, "http://b/1", "<p>é</p>"), (4, None, ""), (5, "http://b/1", "x" * 70_000)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    frame(spark, ROWS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    rng = random.Random(7)
    vectors = [(k, [rng.gauss(0, 1) for _ in range(18)], k % 10) for k in range(201)]
    vectors += [(300, None, 1), (301, [None] * 18, 1), (302, [float("nan")] * 18, 1), (400, vectors[3][1], None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{root}/embeddings.parquet")
    return root


def by_document(found, columns):
    assert found.columns[: len(columns)] == columns
    rows = found.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(TEXTS)
    return {r["doc_id"]: r for r in rows}


def test_repeats(spark, folder):
    found = by_document(jobs.documents_without_repeats(spark, folder), ["doc_id", "n_words", "n_removed", "kept_sha256"])
    assert {i: r["n_words"] for i, r in found.items()} == {i: len(words(t)) for i, t in ROWS}
    whole = [r for r in found.values() if not r["n_removed"]]
    assert whole and len(whole) < len(found)
    assert all(r["kept_sha256"] == hashlib.sha256(" ".join(words(TEXTS[r["doc_id"]])).encode()).hexdigest() for r in whole)


def test_quality(spark, folder):
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    for i, r in by_document(jobs.quality_verdicts(spark, folder), columns).items():
        assert r["word_chars"] == len("".join(words(TEXTS[i])))
        assert r["base_failed"] == (r["n_words"] < 50 or 100 * r["n_repeat_words"] > 50 * r["n_words"])
        assert not (r["base_failed"] and r["kept"])


def test_token_ids(spark, folder):
    plain, before = Tokenizer.from_str(tokenizer("word_bpe_49k.json").decode()), 0
    found = by_document(jobs.stored_token_ids(spark, folder), ["doc_id", "start", "n_tokens", "ids_crc32"])
    for i, text in ROWS:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[i])[1:4] == (before, len(ids), zlib.crc32(ids.tobytes()))
        before += len(ids)


def test_pieces_and_their_counts(spark, folder):
    tokenizer("piece_bpe_32k.model")
    pieces = by_document(jobs.document_pieces(spark, folder), ["doc_id", "ids", "n_ids", "score", "others", "restored"])
    counts = by_document(jobs.document_token_counts(spark, folder), ["doc_id", "n_tokens"])
    assert all(r["restored"] and r["n_ids"] == len(r["ids"]) == counts[i]["n_tokens"] for i, r in pieces.items())


def test_mix_and_languages(spark, folder):
    mixed = by_document(jobs.source_mixture(spark, folder), ["doc_id", "domain", "lang", "source", "n_words", "copies"])
    assert {(r["domain"], r["lang"], r["source"]) for r in mixed.values()} == {("curated", "en", "s1")}
    assert all(0 <= r["copies"] <= 4 for r in mixed.values())
    for i, r in by_document(jobs.document_languages(spark, folder), ["doc_id", "held_out", "lang_pred", "score"]).items():
        assert r["held_out"] == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= r["score"] <= 1
        assert r["lang_pred"] == ("en" if any(c.isalpha() for c in TEXTS[i] or "") else "und")


def test_copies(spark, folder):
    bare = {i: "".join(words(t)) for i, t in ROWS}
    for i, r in by_document(jobs.exact_copy_groups(spark, folder), ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]).items():
        equal = [j for j in bare if bare[j] == bare[i]]
        keep = min(equal, key=lambda j: (-len(TEXTS[j] or ""), j))
        assert tuple(r)[1:5] == (keep, len(equal), keep == i, hashlib.sha256(bare[i].encode()).hexdigest())
    near = by_document(jobs.near_copy_groups(spark, folder), ["doc_id", "fingerprint", "component_id"])
    assert all(re.fullmatch("[0-9a-f]{16}", r["fingerprint"]) and r["component_id"] <= i for i, r in near.items())
    assert {near[i]["fingerprint"] for i, t in ROWS if not words(t)} == {"0" * 16}
    similar = by_document(jobs.similar_document_groups(spark, folder), ["doc_id", "n_shingles", "component_id", "kept"])
    assert all(r["kept"] == (r["component_id"] == i) for i, r in similar.items())
    assert all(r["n_shingles"] == len(set(zip(w, w[1:])) or set(w)) for i, r in similar.items() if (w := words((TEXTS[i] or "").lower())) and TEXTS[i].isascii())


def test_archive(spark, folder):
    found = jobs.archived_pages(spark, folder)
    assert found.columns[:5] == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    first: dict[bytes, int] = {}
    expected = []
    for page, _, html in PAGES:
        body = (html or "").encode()
        of = first.setdefault(body, page)
        expected.append((page, len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), "response" if of == page else "revisit", None if of == page else of))
    assert sorted(tuple(r)[:5] for r in found.collect()) == expected


def test_embeddings(spark, folder):
    white = jobs.whitened_embeddings(spark, folder).collect()
    assert sorted((r["vec_id"], r["component"]) for r in white) == [(i, c) for i in [*range(201), 400] for c in range(1, 17)]
    assert {r["n"] for r in white} == {201} and all(r["identity_error"] <= 1e-4 for r in white)
    hard = jobs.hard_negatives_of_embeddings(spark, folder).collect()
    assert hard and {r["anchor_id"] for r in hard} <= {0, 100, 200}
    assert all(80 * r["positive_score"] <= 100 * r["negative_score"] <= 100 * r["positive_score"] for r in hard)
