import random
import re
import time

import numpy as np

from recallkit.llm.similar_sets import _nodes, linked_sets, shingle_sets, similar_documents, trees_for
from tests.llm.corpora import corpus, frame, sentence


def shingles(text, width=2):
    words = re.findall(r"[^\x09-\x0D\x20]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def groups(sets, percent=80):
    """The smallest key reachable from each key, by comparing all pairs."""
    label, changed = {k: k for k in sets}, True
    links = [(a, b) for a in sets for b in sets if b < a and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            least = min(label[a], label[b])
            if label[a] != least or label[b] != least:
                label[a] = label[b] = least
                changed = True
    return label


def variants(rng, words, count, changes):
    """Texts that each differ from one text in a few words."""
    out = []
    for _ in range(count):
        new = list(words)
        for place in rng.sample(range(len(words)), rng.randint(*changes)):
            new[place] = sentence(rng, 1)
        out.append(" ".join(new))
    return out


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    texts = [t for _, t in corpus(seed=2, size=80)]
    for length, changes in ((12, (0, 1)), (60, (1, 4)), (200, (4, 12)), (100, (3, 6))):
        texts += variants(rng, sentence(rng, length).split(), 25, changes)
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    found = similar_documents(frame(spark, rows), shingle_words=2).collect()
    sets = {i: shingles(t) for i, t in rows}
    expected = groups(sets)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found} == {
        i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()
    }
    assert len(found) == len(rows)


def test_large_nodes_branch_and_dense_ones_are_compared_in_parts(spark, monkeypatch):
    from recallkit.llm import similar_sets

    monkeypatch.setattr(similar_sets, "SMALL_NODE", 4)
    monkeypatch.setattr(similar_sets, "PART_DOCS", 10)
    rng = random.Random(5)
    texts = variants(rng, sentence(rng, 80).split(), 90, (1, 3)) + [f"the end {sentence(rng, n % 3)}" for n in range(90)]
    rows = list(enumerate(texts))
    expected = groups({i: shingles(t) for i, t in rows})
    found = similar_documents(frame(spark, rows), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == expected


def test_longer_shingles_and_another_similarity(spark):
    rng = random.Random(6)
    rows = list(enumerate(variants(rng, sentence(rng, 70).split(), 30, (1, 6)) + ["a b", "A b", "a", "b c d e f", "b c d e f g"]))
    found = similar_documents(frame(spark, rows), shingle_words=5, percent=60).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == groups({i: shingles(t, 5) for i, t in rows}, 60)


def test_links_of_the_exact_wanted_similarity_count():
    sets = [range(0, 10), range(2, 10), range(3, 10), range(100, 101), range(100, 101), []]
    firsts = np.cumsum([0, *map(len, sets)])
    hashes = np.array([v for s in sets for v in s], np.uint64)
    assert linked_sets(hashes, firsts, 80).tolist() == [0, 0, 0, 3, 3, 5]
    assert linked_sets(hashes, firsts, 81).tolist() == [0, 1, 1, 3, 3, 5]


def test_pairs_of_just_the_wanted_similarity_meet_in_some_node(spark):
    rng = random.Random(7)
    rows = []
    for pair in range(300):
        words = sentence(rng, 46).split()
        # 45 word pairs each, 40 of them shared: a similarity of 80 in 100.
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:41], *sentence(rng, 5).split()]))]
    docs = spark.createDataFrame(rows, "id long, text string")
    sets = shingle_sets(docs, 2).withColumnRenamed("id", "doc").selectExpr("*", "doc as component").cache()
    met = {i for r in _nodes(sets, 80, range(trees_for(0.99999, 80))).groupBy("path").agg({"doc": "collect_set"}).collect() for i in r[1] if i ^ 1 in r[1]}
    assert len(met) == 600


def test_missing_texts_missing_ids_and_repeated_ids(spark):
    one, two = "a b c d e f g h", "q r s t u v w x"
    rows = [(7, one), (7, two), (3, two), (9, one), (None, "k"), (4, None), (5, ""), (6, " \n")]
    found = similar_documents(frame(spark, rows)).collect()
    assert sorted((r["doc_id"], r["component_id"], r["kept"]) for r in found) == [
        (0, 0, True), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True), (7, 3, False), (7, 3, False), (9, 3, False)
    ]
    assert similar_documents(frame(spark, [])).count() == 0


def edited_copies(rng, count, least, most, length=400):
    """Sorted shingle hashes of copies of one made-up text, each with some share of its shingles replaced."""
    sets = []
    for share in rng.uniform(least, most, count):
        kept = np.flatnonzero(rng.random(length) > share)
        sets.append(np.unique(np.concatenate([kept, rng.integers(length, 10**6, length - len(kept))])).astype(np.uint64))
    return sets


def joined(sets):
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def test_edited_copies_are_linked_as_by_a_comparison_of_all():
    rng = np.random.default_rng(5)
    for most in (0.1, 0.2, 0.3, 0.5):
        sets = edited_copies(rng, 120, 0, most, length=60)
        expected = groups({i: set(s.tolist()) for i, s in enumerate(sets)})
        assert linked_sets(*joined(sets), 80).tolist() == [expected[i] for i in range(len(sets))]


def test_thousands_of_edited_copies_without_links_take_seconds():
    sets = edited_copies(np.random.default_rng(6), 4000, 0.15, 0.3)
    started = time.process_time()
    assert len(np.unique(linked_sets(*joined(sets), 80))) == len(sets)
    assert time.process_time() - started < 8
