import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recallkit.llm.source_mix import mix_sources, plan_mix
from tests.llm.corpora import SCHEMA, frame


def docs(spark, leaves):
    """Leaves as (lang, source, documents, words of each)."""
    rows = [(lang, source, " ".join(["w"] * words)) for lang, source, n, words in leaves for _ in range(n)]
    return spark.createDataFrame([(i, t, lang, s, None, "a", "b", "c", "d", "e", "f") for i, (lang, s, t) in enumerate(rows)], SCHEMA)


def words_by(plan, *levels):
    return {tuple(r[:-1]): r[-1] for r in plan.groupBy(*levels).agg(F.sum(F.col("n_words") * F.col("copies"))).collect()}


def test_shortages_go_to_siblings_before_other_branches(spark):
    data = docs(spark, [("en", "a", 10, 10), ("en", "b", 100, 10), ("de", "c", 200, 10), ("de", None, 200, 10)])
    plan = plan_mix(data, [data["lang"], data["source"]], {("en",): 1.0, ("de",): 1.0}, budget_share=0.2, max_epochs=1)
    # 1,020 of 5,100 words: 510 for each language; source a holds 100 of its 255, b takes the rest.
    # Source c ends 5 words below its 255, which go to its sibling.
    assert words_by(plan, "level_0", "level_1") == {("en", "a"): 100, ("en", "b"): 410, ("de", "c"): 250, ("de", "unknown"): 260}


def test_epochs_repeat_whole_sources_before_a_prefix(spark):
    data = docs(spark, [("en", "a", 10, 10), ("en", "b", 90, 10)])
    plan = plan_mix(data, [data["source"]], {("a",): 1.0, ("b",): 3.0}, budget_share=1.0, max_epochs=4).cache()
    assert words_by(plan, "level_0") == {("a",): 250, ("b",): 750}
    assert Counter(r["copies"] for r in plan.where("level_0 = 'a'").collect()) == {2: 5, 3: 5}
    mixed = mix_sources(data, plan)
    assert mixed.schema == data.schema and mixed.count() == 100
    again = plan_mix(data.repartition(5), [data["source"]], {("a",): 1.0, ("b",): 3.0}, budget_share=1.0, max_epochs=4)
    assert sorted(again.collect()) == sorted(plan.collect())
    other = plan_mix(data, [data["source"]], {("a",): 1.0, ("b",): 3.0}, budget_share=1.0, max_epochs=4, seed=1)
    assert sorted(other.collect()) != sorted(plan.collect())


@pytest.mark.parametrize(("seed", "share"), enumerate([0.2, 0.45, 0.5, 0.75, 0.9]))
def test_one_text_with_half_of_a_source_leaves_its_branch_at_its_target(spark, seed, share):
    data = docs(spark, [("en", "a", 1, 500), ("en", "a", 100, 5), ("en", "b", 2000, 5), ("de", "c", 2000, 5)])
    weights = {("en",): 11.0, ("de",): 10.0, ("en", "a"): 1.0, ("en", "b"): 10.0}
    found = words_by(plan_mix(data, [data["lang"], data["source"]], weights, budget_share=share, max_epochs=1, seed=seed), "level_0")
    assert found == {("en",): pytest.approx(11_000 * share, abs=2.5), ("de",): pytest.approx(10_000 * share, abs=2.5)}


def share_out(budget, nodes):
    """Budgets of nodes given as {name: (weight, capacity)}: those that fill up leave the rest to others."""
    out = {n: None if w == 0 else 0.0 for n, (w, _) in nodes.items()}
    still = {n for n, (w, _) in nodes.items() if w}
    while still:
        each = budget / sum(nodes[n][0] for n in still)
        full = {n for n in still if nodes[n][1] <= each * nodes[n][0]}
        for n in full or still:
            out[n] = nodes[n][1] if full else each * nodes[n][0]
        budget -= sum(nodes[n][1] for n in full)
        still = still - full if full else set()
    return out


def prefix(lengths, budget):
    """Epochs, and documents of the last one, of a leaf whose documents have these lengths, in order."""
    size = sum(lengths)
    if budget is None:
        return 0, 0
    epochs, rest = (int(budget / size + 1e-9), 0) if size else (0, 0)
    rest = int(budget) - epochs * size
    n, total = 0, 0
    while n < len(lengths) and (total + lengths[n] <= rest or 2 * (total + lengths[n] - rest) < lengths[n]):
        total += lengths[n]
        n += 1
        if total > rest:
            break
    return epochs, n


@pytest.mark.parametrize("seed", range(4))
def test_the_mix_is_that_of_a_planner_in_one_piece(spark, seed):
    rng = random.Random(seed)
    leaves = [(lang, f"s{k}", rng.randint(1, 30), rng.choice([3, 17, 40])) for lang in ("en", "de", "fr") for k in range(rng.randint(1, 5))]
    leaves += [(lang, s, 1, rng.choice([211, 797])) for lang, s, _, _ in rng.sample(leaves, 3)]
    weights = {("en",): 2.3, ("fr",): 0.7, ("en", "s0"): 3.1, ("de", "s1"): 0.0, ("de", "s2"): 0.37}
    data, epochs, share = docs(spark, leaves), rng.choice([1, 3]), rng.choice([0.313, 0.771])
    rows = data.select("doc_id", "lang", "source", F.size(F.split("text", " ")), F.xxhash64(F.lit(seed), "doc_id")).collect()
    order = {}
    for i, lang, source, words, at in sorted(rows, key=lambda r: r[4] % 2**64):
        order.setdefault(lang, {}).setdefault(source, []).append((i, words))

    def lengths(lang, source):
        return [n for _, n in order[lang][source]]

    total = sum(sum(lengths(lang, s)) for lang in order for s in order[lang])
    capacity = {lang: {s: sum(lengths(lang, s)) * epochs for s in order[lang]} for lang in order}
    of_lang = share_out(total * share, {lang: (weights.get((lang,), 1.0), sum(capacity[lang].values())) for lang in order})
    expected = {}
    for lang, sources in order.items():
        nodes = {s: (weights.get((lang, s), 1.0), capacity[lang][s]) for s in sources}
        budgets = share_out(of_lang[lang], nodes)
        ends = {s: prefix(lengths(lang, s), budgets[s]) for s in sources}
        choice = sorted((s for s in sources if budgets[s] and budgets[s] < capacity[lang][s]), key=lambda s: (-max(lengths(lang, s)), s))
        again = choice[len(choice) // 2 :]
        used = sum(ends[s][0] * sum(lengths(lang, s)) + sum(lengths(lang, s)[: ends[s][1]]) for s in sources if s not in again)
        left = max(sum(b for b in budgets.values() if b) - used, 0)
        ends |= {s: prefix(lengths(lang, s), b) for s, b in share_out(left, {s: nodes[s] for s in again}).items()}
        for s, documents in sources.items():
            expected |= {i: ends[s][0] + (k < ends[s][1]) for k, (i, _) in enumerate(documents)}
    plan = plan_mix(data, [data["lang"], data["source"]], weights, budget_share=share, max_epochs=epochs, seed=seed)
    assert {r["doc_id"]: r["copies"] for r in plan.collect()} == expected


def test_documents_without_an_id_stay_in_the_mix(spark):
    data = frame(spark, [(None, "a b"), (None, "c"), (3, "d e")])
    mixed = mix_sources(data, plan_mix(data, [data["lang"]], {}, budget_share=2.0, max_epochs=2))
    assert sorted(r["text"] for r in mixed.collect()) == ["a b", "a b", "c", "c", "d e", "d e"]


def test_weight_zero_excludes_a_branch(spark):
    data = docs(spark, [("en", "a", 10, 10), ("de", "b", 10, 10), ("de", "e", 3, 0)])
    plan = plan_mix(data, [data["lang"], data["source"]], {("de",): 0.0}, budget_share=1.0, max_epochs=3)
    assert words_by(plan, "level_0") == {("en",): 200, ("de",): 0}
    assert plan.where("level_0 = 'de' and copies > 0").count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (2, "")]])
def test_documents_without_words(spark, rows):
    data = frame(spark, rows, lang=None, source=None)
    plan = plan_mix(data, [data["lang"]], {}, budget_share=1.0, max_epochs=2)
    assert [r["copies"] for r in plan.collect()] == [1] * len(rows)
