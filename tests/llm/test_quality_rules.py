import re
from collections import Counter

from pyspark.sql import functions as F

from recallkit.llm.quality_rules import POLICIES, ablations, passes, quality_ledger, rule_bits
from tests.llm.corpora import corpus, frame


def measured(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    phrases = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k in range(len(words) - 2) if phrases[tuple(words[k : k + 3])] > 1 for j in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measurements_match_a_plain_count(spark):
    rows = [*corpus(), (900, "a b c a b c a b"), (901, "a b c d a b c"), (902, "a a a a"), (903, "a a a"), (904, "x\ny\nx\nx \n x")]
    found = quality_ledger(frame(spark, rows)).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: measured(text) for i, text in rows}


def test_repeats_are_found_among_phrases_that_share_a_hash(spark):
    rows = corpus(seed=3)
    docs = frame(spark, rows)
    for few_hashes in (lambda phrase: F.lit(7), lambda phrase: F.length(phrase) % 3):
        found = quality_ledger(docs, phrase_hash=few_hashes).select("doc_id", "n_repeat_words").collect()
        assert {r[0]: r[1] for r in found} == {i: measured(text)[4] for i, text in rows}


def test_bits_policies_and_ablations_agree(spark):
    ledger = quality_ledger(frame(spark, corpus())).cache()
    rows = ledger.collect()
    few = rule_bits(["few_words"])
    assert all(bool(r["failed"] & few) == (r["n_words"] < 50) for r in rows)
    mask = rule_bits(POLICIES["web-1"])
    assert ledger.where(passes("web-1")).count() == sum(not r["failed"] & mask for r in rows)
    for r in ablations(ledger, "web-1").collect():
        bit = rule_bits([r["rule"]])
        assert r["failed"] == sum(bool(x["failed"] & bit) for x in rows)
        assert r["failed_alone"] == sum(x["failed"] & mask == bit for x in rows)


def test_no_documents(spark):
    assert quality_ledger(frame(spark, [])).count() == 0
