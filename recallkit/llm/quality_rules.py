"""Quality rules evaluated once per document and kept as a ledger of failure bits.

The ledger stores each document's measurements and one integer whose bit i says that rule i
failed. A policy is a version name for a set of rules; applying one, or measuring what
each of its rules adds, only reads the bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.text import WORD_PATTERN, present, without_white_space

#: A rule's place is its bit: add new rules at the end, so that stored ledgers stay readable.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "upper_case": "10 * n_upper > 3 * word_chars",
    "long_words": "word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_phrases")
#: Policies by version; a published version is not changed, a new one is added.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE,
    "web-1": (*BASE, "symbols", "repeated_lines", "upper_case", "long_words"),
}


def rule_bits(names: Iterable[str]) -> int:
    order = list(RULES)
    return sum(1 << order.index(name) for name in set(names))


def _repeated_places() -> Column:
    """Places of three-word phrases that the text has more than once, from ``phrases``.

    These are sorted by hash, then by their words, so equal phrases are neighbours even if
    others share their hash.
    """
    phrases = F.col("phrases")
    last = F.size(phrases) - 1

    def same(a: Column, b: Column) -> Column:
        left, right = F.get(phrases, a), F.get(phrases, b)
        return (left["hash"] == right["hash"]) & (left["words"] == right["words"])

    repeated = F.filter(F.sequence(F.lit(0), last), lambda i: ((i > 0) & same(i, i - 1)) | ((i < last) & same(i, i + 1)))
    return F.when(last >= 1, F.transform(repeated, lambda i: F.get(phrases, i)["place"]))


def quality_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text", phrase_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """Measure every document and evaluate every rule once.

    A null text has no words. Rows that repeat an id are measured each on their own.
    ``phrase_hash`` only speeds up the search for repeated phrases.

    Returns the key, the measurements and ``failed``, the bits of the rules that failed.
    """
    rows = docs.select(docs[key].alias("id"), present(docs[text]).alias("body"))
    rows = rows.select(
        "id",
        F.regexp_extract_all("body", F.lit(WORD_PATTERN), F.lit(0)).alias("words"),
        F.length(without_white_space(F.col("body"))).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("body", F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
        F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias("lines"),
    )

    def phrase(i: Column) -> Column:
        three = F.concat_ws(" ", F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
        return F.struct(phrase_hash(three).alias("hash"), three.alias("words"), i.alias("place"))

    rows = rows.withColumn("phrases", F.when(F.size("words") >= 3, F.sort_array(F.transform(F.sequence(F.lit(0), F.size("words") - 3), phrase))))
    rows = rows.withColumn("places", F.sort_array(_repeated_places()))
    # A phrase covers three words, or fewer where the next repeated phrase begins within it.
    covered = F.aggregate(
        F.sequence(F.lit(1), F.size("places")), F.lit(0).cast("long"),
        lambda total, i: total + F.coalesce(F.least(F.lit(3), F.get("places", i) - F.get("places", i - 1)), F.lit(3)),
    )
    measured = rows.select(
        F.col("id").alias(key), F.size("words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size("places") > 0, covered).otherwise(0).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"), "n_upper",
    )
    failed = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(rule), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return measured.withColumn("failed", failed)


def passes(policy: str) -> Column:
    """Whether a ledger row passes every rule of a policy."""
    return F.col("failed").bitwiseAND(F.lit(rule_bits(POLICIES[policy])).cast("long")) == 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: documents it fails, and those that it alone fails.

    The ledger is first counted by its failure bits, so at most 2 ** rules rows remain.
    """
    mask = F.lit(rule_bits(POLICIES[policy])).cast("long")
    counts = ledger.groupBy(F.col("failed").bitwiseAND(mask).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(rule_bits([name])).cast("long").alias("bit")) for name in POLICIES[policy]])
    return (
        counts.select("bits", "n", F.inline(rules)).groupBy("rule").agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
            F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
        )
    )
