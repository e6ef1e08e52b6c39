import random
import re

import xxhash
from pyspark.sql import functions as F

from recallkit.llm.components import components
from recallkit.llm.near_copies import drop_near_copies, fingerprints, linked_groups, near_copies, near_links
from tests.llm.corpora import corpus, frame, sentence


def simhash(text):
    words = re.findall(r"[^\x09-\x0D\x20]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, radius):
    """The smallest key reachable from each key, by comparing all pairs."""
    label = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if label[b] < label[a] and (values[a] ^ values[b]).bit_count() <= radius:
                    label[a], changed = label[b], True
    return label


def test_fingerprints_and_groups_match_a_comparison_of_all_pairs(spark):
    rows = corpus()
    found = near_copies(frame(spark, rows)).collect()
    prints = {i: simhash(text) for i, text in rows}
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(prints, 4)


def test_trees_find_every_link_in_dense_and_chained_groups(spark):
    rng = random.Random(3)
    values = [0]
    for _ in range(400):
        base = rng.choice(values) if rng.random() < 0.8 else rng.getrandbits(64)
        values.append(base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    values = list(dict.fromkeys(values))
    expected = groups(dict(enumerate(values)), 4)
    label = {i: min(group) for group in linked_groups(values, 4) for i in group}
    assert {i: label.get(i, i) for i in range(len(values))} == expected
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    distinct = spark.createDataFrame(list(zip(signed, range(len(values)))), "fingerprint long, first_doc long")
    for tree_size in (100_000, 20, 7):  # whole shards, and shards in several parts
        linked = {r["node"]: r["component"] for r in components(near_links(distinct, 4, tree_size)).collect()}
        assert {i: linked.get(i, i) for i in range(len(values))} == expected


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(10, 90)]
    star = [(200, i) for i in range(201, 300)]
    links = spark.createDataFrame(chain + star + star + [(5, 5)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {i: 10 for i in range(11, 91)} | {i: 200 for i in range(201, 300)}


def test_dropping_keeps_the_smallest_id_of_each_group(spark):
    rows = corpus()
    docs = frame(spark, rows)
    left = drop_near_copies(docs.union(docs))
    assert left.schema == docs.schema
    label = groups({i: simhash(t) for i, t in rows}, 4)
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(label.values()))


def test_rows_that_repeat_an_id_are_one_document(spark):
    one, two = "a b c d e f g h", "q r s t u v w x"
    found = near_copies(frame(spark, [(7, one), (7, two), (3, two), (9, one), (None, "k")])).select("doc_id", "component_id").distinct().collect()
    assert {r[0]: r[1] for r in found} == {7: 3, 3: 3, 9: 3, 0: 0}


def test_one_id_with_two_nearly_equal_texts(spark):
    rng = random.Random(6)
    one = sentence(rng, 300)
    two = next(t for t in (f"{one} {sentence(rng, 1)}" for _ in range(1000)) if 0 < (simhash(one) ^ simhash(t)).bit_count() <= 4)
    docs = frame(spark, [(7, one), (7, two), (9, two), (8, "k")])
    assert sorted(r["component_id"] for r in near_copies(docs).collect()) == [7, 7, 7, 8]
    assert sorted(r["doc_id"] for r in drop_near_copies(docs).collect()) == [7, 8]


def test_texts_without_an_id_are_kept_apart(spark):
    one, two = "a b c d e f g h", "q r s t u v w x"
    left = drop_near_copies(frame(spark, [(None, one), (None, one), (None, two), (None, "k"), (0, "m n o"), (5, two)]))
    assert sorted((r["text"], r["doc_id"]) for r in left.collect()) == [(one, None), ("k", None), ("m n o", 0), (two, 5)]


def test_no_documents(spark):
    assert near_copies(frame(spark, [])).count() == 0
    assert fingerprints(frame(spark, [(1, None)])).select(F.col("fingerprint")).first()[0] == 0
