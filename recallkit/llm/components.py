"""Connected components of a link table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.session import work_root


def _stars(links: DataFrame, upwards: bool) -> DataFrame:
    """Link the neighbours of every node to its smallest one; ``upwards`` moves only the larger.

    Minima are combined before they are shuffled, and the join that hands them out is one
    that adaptive execution splits where a node has very many links.
    """
    both = links.union(links.select("b", "a")) if upwards else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(smallest, "a")
    moved = moved.where("b > a").select("b", "m") if upwards else moved.select("b", "m").union(smallest.select("a", "m"))
    return moved.toDF("a", "b").where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns a and b, of longs).

    Returns node and component for all linked nodes but the smallest of each component.
    Each round replaces links by shorter ones that connect the same nodes, until every
    node is linked to its component's smallest. Every round is checkpointed.
    """
    work_root(links.sparkSession)

    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = state(links)
    while True:
        links = _stars(_stars(links, upwards=True), upwards=False).checkpoint()
        now = state(links)
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
