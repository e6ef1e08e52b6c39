import hashlib
import re
from collections import defaultdict

from recallkit.llm.exact_copies import drop_exact_copies, exact_copies
from tests.llm.corpora import corpus, frame


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    return {
        i: (min(group)[1], len(group), min(group)[1] == i, hashlib.sha256(squeezed.encode()).hexdigest())
        for squeezed, group in groups.items() for _, i in group
    }


def test_groups_match_a_plain_grouping(spark):
    rows = corpus()
    found = {r[0]: tuple(r[1:]) for r in exact_copies(frame(spark, rows), salts=2).collect()}
    assert found == expected(rows)
    assert any(not kept for _, _, kept, _ in found.values())


def test_dropping_keeps_one_whole_row_of_each_group(spark):
    rows = corpus()
    docs = frame(spark, rows)
    left = drop_exact_copies(docs.union(docs))
    assert left.schema == docs.schema
    assert sorted((r["doc_id"], r["text"]) for r in left.collect()) == sorted((i, t) for i, t in rows if expected(rows)[i][2])


def test_no_documents(spark):
    assert exact_copies(frame(spark, [])).count() == 0
    assert drop_exact_copies(frame(spark, [])).count() == 0


def test_missing_and_extreme_ids(spark):
    rows = [(None, "a"), (-(2**63), "b c"), (2**63 - 1, "bc "), (5, "bc")]
    found = {r["doc_id"]: r["keep_id"] for r in exact_copies(frame(spark, rows)).collect()}
    assert found == {None: 0, -(2**63): -(2**63), 2**63 - 1: -(2**63), 5: -(2**63)}
