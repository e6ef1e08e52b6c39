"""Mixing sources to target weights through a tree such as domain, language and source.

Every node's budget is shared among its children by weight. A child that holds less than
its share takes all it holds and leaves the rest to its siblings; only what a whole branch
cannot use goes to the branches beside it. Each leaf then takes all its documents as often as
its budget allows, and for what is left of the budget the first ones of a seeded order.

Documents stay whole, so a leaf with a very long one can end far from its budget. What such
leaves leave open or overdraw is shared among their siblings with shorter documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.llm.text import WORD_PATTERN, packed, present
from recallkit.operators.sizing import materialize

#: Each leaf's order is cut into so many ranges, so that no task sorts or sums a whole leaf.
RANGES = 4096


def _shares(nodes: DataFrame, parent: list[str], weight: Column) -> DataFrame:
    """Split ``parent_budget`` among sibling nodes by weight, none above its ``capacity``.

    With siblings sorted by capacity per weight, those that fill up are the first ones: a
    node is full if the level at which it fills can be paid for all nodes from it on. Nodes
    of weight 0, and all below them, get no budget (null).
    """
    siblings = Window.partitionBy(*parent)
    order = siblings.orderBy("level", *[c for c in nodes.columns if c.startswith("level_")])
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    nodes = nodes.withColumn("weight", weight).withColumn("level", F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")))
    nodes = nodes.withColumn("level", F.coalesce("level", F.lit(float("inf"))))
    nodes = nodes.withColumn("used", F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
    nodes = nodes.withColumn("weights", F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    paid = F.col("used") + F.col("level") * F.col("weights") <= F.col("parent_budget")
    nodes = nodes.withColumn("full", F.coalesce((F.col("weight") > 0) & paid, F.lit(False)))
    full = F.coalesce(F.sum(F.when(F.col("full"), F.col("capacity"))).over(siblings), F.lit(0.0))
    open_weights = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    share = F.when(F.col("full"), F.col("capacity")).otherwise(F.col("weight") * (F.col("parent_budget") - full) / open_weights)
    nodes = nodes.withColumn("budget", F.when((F.col("weight") > 0) & F.col("parent_budget").isNotNull(), F.least("capacity", share)))
    return nodes.drop("weight", "level", "used", "weights", "full", "parent_budget")


def _weight(levels: list[str], weights: Mapping[tuple[str, ...], float]) -> Column:
    """The weight of a node's path; 1 for paths that are not named."""
    named = {path: w for path, w in weights.items() if len(path) == len(levels)}
    out = F.lit(1.0)
    for path, w in named.items():
        here = F.lit(True)
        for column, name in zip(levels, path, strict=True):
            here = here & (F.col(column) == F.lit(name))
        out = F.when(here, F.lit(float(w))).otherwise(out)
    return out


def _budgets(leaves: DataFrame, levels: list[str], weights: Mapping[tuple[str, ...], float], budget_share: float) -> DataFrame:
    """The leaves (size, capacity) with their ``budget``, shared out from the top of the tree."""
    nodes = None
    for depth in range(1, len(levels) + 1):
        above = levels[: depth - 1]
        here = leaves
        if depth < len(levels):
            here = leaves.groupBy(*levels[:depth]).agg(F.sum("capacity").alias("capacity"), F.sum("size").alias("size"))
        if nodes is None:
            here = here.withColumn("parent_budget", F.sum("size").over(Window.partitionBy()) * F.lit(float(budget_share)))
        else:
            here = here.join(nodes, above)
        here = _shares(here, above, _weight(levels[:depth], weights))
        nodes = here.select(*levels[:depth], F.col("budget").alias("parent_budget"))
    return here


def _ends(leaves: DataFrame, rows: DataFrame, ranges: DataFrame, levels: list[str]) -> DataFrame:
    """The leaves with their full ``epochs`` and the words at which the last one ends (``until``).

    The document that crosses the budget is taken if the leaf then ends nearer to it.
    """
    epochs = F.when(F.col("size") > 0, F.floor(F.col("budget") / F.col("size") + 1e-9)).otherwise(F.lit(0)).cast("long")
    leaves = leaves.withColumn("epochs", epochs).withColumn("rest", F.floor("budget").cast("long") - F.col("epochs") * F.col("size"))
    crossed = ranges.join(leaves.select(*levels, "rest"), levels).where("start <= rest and rest < start + n")
    document = rows.join(crossed, [*levels, "range"]).where("start + upto > rest").groupBy(*levels).agg(
        F.min(F.struct((F.col("start") + F.col("upto")).alias("end"), "n_words")).alias("next")
    )
    end, length = F.col("next.end"), F.col("next.n_words")
    until = F.when(2 * (end - F.col("rest")) < length, end).otherwise(end - length)
    until = F.when(F.col("rest").isNotNull(), F.coalesce(until, F.lit(0)))
    return leaves.join(document, levels, "left").withColumn("until", until).drop("rest", "next")


def plan_mix(
    docs: DataFrame, tree: Sequence[Column], weights: Mapping[tuple[str, ...], float], budget_share: float,
    max_epochs: int, seed: int = 0, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """How often each document enters the mix.

    ``tree`` names the levels from the top; a null level counts as ``unknown``. ``weights``
    gives the weight of nodes by path, 1 where absent; a weight of 0 excludes a node. The
    mix aims at ``budget_share`` times all words of the corpus, and uses no document more than
    ``max_epochs`` times.

    A leaf's last epoch is the part of its seeded order that ends nearest to its budget, so
    it is off by half a document at most. Of the leaves of one branch that have a choice, the
    half with the longest documents keeps this; the other half shares by weight what is then
    left of the branch's budget, and ends anew. Documents without words cost nothing. Rows that repeat an
    id are planned each on their own.

    Returns the key, level_0 and so on, n_words and copies (0: left out).
    """
    levels = [f"level_{k}" for k in range(len(tree))]
    rows = docs.select(
        docs[key].alias("id"), *[F.coalesce(c.cast("string"), F.lit("unknown")).alias(n) for c, n in zip(tree, levels, strict=True)],
        F.regexp_count(present(docs[text]), F.lit(WORD_PATTERN)).cast("long").alias("n_words"),
    ).withColumn("order", F.xxhash64(F.lit(seed), "id")).withColumn("range", F.shiftrightunsigned("order", 52).cast("int"))
    within = Window.partitionBy(*levels, "range").orderBy("order", "id", "n_words").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = materialize(rows.withColumn("upto", F.sum("n_words").over(within)).drop("order"), "mix-documents")
    before = Window.partitionBy(*levels).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy(*levels, "range").agg(F.sum("n_words").alias("n"), F.max("n_words").alias("longest"))
    ranges = materialize(ranges.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0))), "mix-ranges")
    leaves = ranges.groupBy(*levels).agg(F.sum("n").alias("size"), F.max("longest").alias("longest"))
    ranges = ranges.drop("longest")

    leaves = _budgets(leaves.withColumn("capacity", F.col("size").cast("double") * max_epochs), levels, weights, budget_share)
    leaves = _ends(leaves, rows, ranges, levels)
    siblings = Window.partitionBy(*levels[:-1])
    has_choice = F.coalesce((F.col("budget") > 0) & (F.col("budget") < F.col("capacity")), F.lit(False))
    leaves = leaves.withColumn("has_choice", has_choice)
    place = F.row_number().over(Window.partitionBy(*levels[:-1], "has_choice").orderBy(F.desc("longest"), levels[-1]))
    again = F.col("has_choice") & (2 * place > F.count_if("has_choice").over(siblings))
    leaves = leaves.withColumn("again", again)
    kept = F.when(~F.col("again"), F.col("epochs") * F.col("size") + F.col("until"))
    left = F.sum("budget").over(siblings) - F.coalesce(F.sum(kept).over(siblings), F.lit(0))
    leaves = materialize(leaves.withColumn("parent_budget", F.greatest(left, F.lit(0.0))), "mix-leaves")

    known = [*levels, "size", "capacity"]
    second = _shares(leaves.where("again").select(*known, "parent_budget"), levels[:-1], _weight(levels, weights))
    ends = [*levels, "epochs", "until"]
    plan = leaves.where("not again").select(ends).union(_ends(second, rows, ranges, levels).select(ends))

    last = (F.col("start") + F.col("upto") <= F.col("until")) & (F.col("epochs") < max_epochs)
    copies = F.coalesce(F.col("epochs") + last.cast("int"), F.lit(0))
    # The plan reaches the documents through the ranges, so that no task gets a whole leaf.
    found = rows.join(ranges.join(plan, levels), [*levels, "range"])
    return found.select(F.col("id").alias(key), *levels, "n_words", copies.alias("copies"))


def mix_sources(docs: DataFrame, plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs``, each repeated as its plan says, in the columns of ``docs``.

    Rows that share an id are repeated alike, as often as the plan uses any of them; so are
    those with a null id.
    """
    copies = plan.where("copies > 0").groupBy(F.col(key).alias("planned")).agg(F.max("copies").cast("int").alias("copies"))
    rows = packed(docs, id=docs[key]).join(copies, F.col("id").eqNullSafe(F.col("planned")))
    return rows.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
