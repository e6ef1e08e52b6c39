"""Near-duplicate documents by the Jaccard similarity of their sets of word shingles.

Candidates come from trees of chosen paths. Every document keeps a number of minwise tokens. A
node of a tree picks a few of their places by its path, and its documents go to one child per
pick, named by the token there; so two documents share a child the more often the more alike they are.
Small nodes, and those whose documents are all alike, are compared; large ones branch on. One tree
can part two similar documents, so independent trees are grown until the wanted recall is reached.

A node's documents are first clustered by their minwise tokens. Only clusters are then compared on
the full sets, and a cluster that several trees find is compared once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.llm.arrays import chunks, join_hashes, of_width, sums_by_document, word_hashes, words
from recallkit.llm.components import components
from recallkit.llm.text import present
from recallkit.operators.sizing import materialize
from recallkit.session import work_root

#: Minwise tokens of a document, each the upper half of a 64-bit hash.
TOKENS = 64
_FACTORS = np.random.default_rng(1).integers(0, 2**63, (2, TOKENS), np.uint64) * np.uint64(2) + np.uint64(1)
#: Nodes of up to so many documents are compared, and so is every node at the greatest depth.
SMALL_NODE = 200
DEPTH = 4
#: The first few trees find most links, and the others pass over documents that are already connected.
FIRST_TREES = 3
#: A larger node is cut into parts of about so many documents and shingles, and every two parts are compared.
PART_DOCS, PART_SHINGLES = 5_000, 2_000_000


def trees_for(recall: float, percent: int) -> int:
    """Trees that find a pair of just the wanted similarity with this chance, even at the greatest depth."""
    similarity, shared = percent / 100, 1.0
    picks, more = divmod(1 / similarity, 1)
    for _ in range(DEPTH):
        apart = 1 - similarity * shared
        shared = 1 - apart**picks * (1 - more + more * apart)
    return int(np.ceil(np.log(1 - recall) / np.log(1 - shared)))


def _sets(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text as sorted hashes, and where each text's begin."""
    found = words(column)
    upper = (found.data >= 65) & (found.data <= 90)
    found.data[upper] += 32
    single, counts = word_hashes(found), np.diff(found.firsts)
    doc_of = np.repeat(np.arange(len(counts)), counts)
    # Runs that begin in one text and end in the next are no shingles.
    first = np.flatnonzero(np.arange(len(single)) + width <= found.firsts[1:][doc_of])
    docs, hashes = doc_of[first], of_width(width, single, join_hashes)[first] if len(first) else single[:0]
    short = np.flatnonzero((counts > 0) & (counts < width))
    whole = [reduce(join_hashes, (single[i : i + 1] for i in range(found.firsts[d], found.firsts[d + 1]))) for d in short]
    docs, hashes = np.concatenate([docs, short]), np.concatenate([hashes, *whole])
    order = np.lexsort((hashes, docs))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = (docs[1:] != docs[:-1]) | (hashes[1:] != hashes[:-1])
    return hashes[new], np.searchsorted(docs[new], np.arange(len(counts) + 1))


def shingle_sets(docs: DataFrame, width: int) -> DataFrame:
    """Size, 128-bit digest (x, y) and minwise tokens of the shingle set of each row of ``docs`` (id, text)."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            hashes, firsts = _sets(batch.column("text"), width)
            x, y = (sums_by_document(h, firsts).view(np.int64) for h in (hashes, join_hashes(hashes, hashes)))
            some = np.flatnonzero(np.diff(firsts))
            tokens = np.zeros((len(x), TOKENS), "<u4")
            for k, (turn, factor) in enumerate(_FACTORS.T):
                if len(some):
                    tokens[some, k] = np.minimum.reduceat((hashes ^ turn) * factor, firsts[some]) >> np.uint64(32)
            packed = pa.array([t.tobytes() for t in tokens], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(firsts)), pa.array(x), pa.array(y), packed], ["id", "n_shingles", "x", "y", "tokens"]
            )

    return docs.mapInArrow(describe, "id long, n_shingles long, x long, y long, tokens binary")


def _tokens(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<u4").reshape(-1, TOKENS)


def _branch(rows: DataFrame, percent: int, roots: range | None = None) -> DataFrame:
    """The children of each row's node, or of the roots of some trees, that the row's document goes to."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = _tokens(batch.column("tokens")).astype(np.uint64)
            given = batch.column("path").to_numpy().view(np.uint64)
            for path in [given] if roots is None else [np.full(len(given), root, np.uint64) for root in roots]:
                start = join_hashes(path, path)
                chance = (start >> np.uint64(40)) / 2.0**24
                for pick in range(int(100 / percent) + 1):
                    chosen = np.flatnonzero(pick + 1 <= 100 / percent + chance)
                    # An odd step makes all picks of a node differ.
                    place = (start[chosen] + np.uint64(pick) * (start[chosen] >> np.uint64(8) | np.uint64(1))) % np.uint64(TOKENS)
                    child = join_hashes(join_hashes(path[chosen], place), tokens[chosen, place.astype(int)])
                    kept = batch.take(pa.array(chosen))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(child.view(np.int64)), *[kept.column(c) for c in ("doc", "component", "n_shingles", "alike")]],
                        ["path", "doc", "component", "n_shingles", "above"],
                    )

    return rows.select("path", "doc", "component", "n_shingles", "alike", "tokens").mapInArrow(
        children, "path long, doc long, component long, n_shingles long, above long"
    )


def _nodes(sets: DataFrame, percent: int, trees: range) -> DataFrame:
    """Documents by node (path, part, other) that are to be compared, from all levels of some trees."""
    rows = sets.select("*", F.lit(0).cast("long").alias("path"), F.lit(0).cast("long").alias("alike"))
    nodes, roots = None, trees
    for depth in range(1, DEPTH + 1):
        members = _branch(rows, percent, roots)
        sizes = members.groupBy("path").agg(
            F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), F.min("component").alias("least"), F.max("component").alias("most")
        )
        # A node whose documents are all connected has nothing to add.
        members = materialize(members.join(sizes.where("least < most").drop("least", "most"), "path"), "tree-level")
        # Branching only repeats a node that keeps most of the documents of the node above.
        done = (F.col("n") <= SMALL_NODE) | (2 * F.col("n") > F.col("above")) & (F.col("above") > 0) | F.lit(depth == DEPTH)
        here = members.where(done).select("path", "doc", "n", "weight")
        nodes = here if nodes is None else nodes.union(here)
        large = members.where(~done)
        if depth == DEPTH or large.isEmpty():
            break
        rows = large.select("path", "doc", F.col("n").alias("alike")).join(sets, "doc")
        roots = None
    parts = F.greatest(F.ceil(F.col("n") / PART_DOCS), F.ceil(F.col("weight") / PART_SHINGLES)).cast("int")
    nodes = nodes.select("path", "doc", F.when(F.col("n") <= 2, 1).otherwise(parts).alias("parts"))
    nodes = nodes.withColumn("own", F.pmod(F.xxhash64("doc"), F.col("parts")).cast("int"))
    nodes = nodes.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("partner")).where("parts = 1 or partner <> own")
    return nodes.select("path", F.least("own", "partner").alias("part"), F.greatest("own", "partner").alias("other"), "doc")


def connected(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` items the first one that it hangs together with.

    ``near(item, others)`` says which others an item is linked to. An item is left out of all later
    comparisons once it is reached, so a dense group costs little more than one comparison with each.
    """
    label, left = np.arange(count), np.arange(count)
    while len(left):
        seed, left = left[0], left[1:]
        reached = [seed]
        while reached and len(left):
            linked = near(reached.pop(), left)
            if linked.any():
                label[left[linked]] = seed
                reached.extend(left[linked])
                left = left[~linked]
    return label


def linked_sets(hashes: np.ndarray, firsts: np.ndarray, percent: int) -> np.ndarray:
    """For each set the first one that it is connected with by links of the wanted similarity.

    Sets that differ too much are told apart by counts alone, so that many edited copies of one
    text that are no longer similar enough are not all compared with each other: two sets share
    at most as many common shingles as the lesser of them has, and shared rare ones are looked up.
    """
    sizes = np.diff(firsts)
    distinct, hashes, spread = np.unique(hashes, return_inverse=True, return_counts=True)
    marked = np.zeros(len(distinct), bool)
    owners = np.repeat(np.arange(len(sizes)), sizes)
    rare = spread <= max(2, len(sizes) // 100)
    n_common = np.bincount(owners[~rare[hashes]], minlength=len(sizes))
    by_shingle, ends_at = owners[np.argsort(hashes, kind="stable")], np.cumsum(spread)

    def most_shared(item: int, others: np.ndarray) -> np.ndarray:
        own = hashes[firsts[item] : firsts[item + 1]]
        own = own[rare[own] & (spread[own] > 1)]
        ends = np.cumsum(spread[own])
        holders = by_shingle[np.arange(spread[own].sum()) + np.repeat(ends_at[own] - ends, spread[own])]
        return np.minimum(n_common[item], n_common[others]) + np.bincount(holders, minlength=len(sizes))[others]

    def near(item: int, others: np.ndarray) -> np.ndarray:
        linked = (100 * sizes[others] >= percent * sizes[item]) & (100 * sizes[item] >= percent * sizes[others]) & (sizes[others] > 0)
        most = most_shared(item, others)
        linked &= 100 * most >= percent * (sizes[item] + sizes[others] - most)
        others = others[linked]
        if len(others):
            own, ends = hashes[firsts[item] : firsts[item + 1]], np.cumsum(sizes[others])
            marked[own] = True
            places = np.arange(ends[-1]) + np.repeat(firsts[others] - ends + sizes[others], sizes[others])
            common = np.add.reduceat(marked[hashes[places]], ends - sizes[others], dtype=np.int64)
            marked[own] = False
            linked[linked] = 100 * common >= percent * (sizes[item] + sizes[others] - common)
        return linked

    return connected(len(sizes), near)


def _by_group(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of one group after another, from batches sorted by the keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy() for k in keys]
        starts = [0, *(np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for start, end in zip(starts, starts[1:], strict=False):
            if start and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _clusters(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Documents (cluster, doc) of each node that may be linked, judged by their minwise tokens.

    The bound lies five standard deviations below the tokens that documents of the wanted
    similarity are expected to share. Equal clusters of several nodes are one.
    """
    similarity = percent / 100
    bound = TOKENS * similarity - 5 * (TOKENS * similarity * (1 - similarity)) ** 0.5

    def cluster(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters: list[np.ndarray] = []
        docs: list[np.ndarray] = []
        held = 0
        for node in _by_group(batches, ["path", "part", "other"]):
            ids, component, tokens = node.column("doc").to_numpy(), node.column("component").to_numpy(), _tokens(node.column("tokens"))
            label = connected(len(ids), lambda item, others, t=tokens: (t[others] == t[item]).sum(axis=1) >= bound)
            order = np.lexsort((ids, label))
            for members in np.split(order, np.flatnonzero(np.diff(label[order])) + 1):
                if len(members) > 1 and np.ptp(component[members]):
                    own = ids[members].view(np.uint64)
                    name = np.sum(join_hashes(own, own), dtype=np.uint64).view(np.int64)
                    clusters.append(np.full(len(members), name)), docs.append(ids[members])
                    held += len(members)
            if held > 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (clusters, docs)], ["cluster", "doc"])
                clusters, docs, held = [], [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in (clusters, docs)], ["cluster", "doc"])

    node = ["path", "part", "other"]
    rows = nodes.join(sets.select("doc", "component", "tokens"), "doc").select(*node, "doc", "component", "tokens")
    return rows.repartition(*node).sortWithinPartitions(*node).mapInArrow(cluster, "cluster long, doc long").distinct()


def _confirmed(clusters: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect the documents of each cluster whose full sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cluster in _by_group(batches, ["cluster"]):
            ids, parts = cluster.column("id").to_numpy(), list(chunks(iter(cluster.combine_chunks().to_batches()), "text"))
            sets = [_sets(part.column("text"), width) for part in parts]
            sizes = np.concatenate([np.diff(firsts) for _, firsts in sets])
            label = linked_sets(np.concatenate([hashes for hashes, _ in sets]), np.concatenate([[0], np.cumsum(sizes)]), percent)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(ids[label])], ["a", "b"])

    rows = clusters.join(docs, clusters["doc"] == docs["id"]).select("cluster", "id", "text")
    return rows.repartition("cluster").sortWithinPartitions("cluster").mapInArrow(confirm, "a long, b long").where("a <> b").distinct()


def similar_documents(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, recall: float = 0.99999, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The group of similar documents that each document belongs to.

    A document's set holds its distinct runs of ``shingle_words`` words, with A-Z in lower case; fewer words
    are one run. Documents are linked if the shared part of their sets is at least ``percent`` of all
    of both. Of pairs that are just so similar, about ``recall`` are found; the more similar, the surer.
    Texts without words (or null) are linked with nothing. Rows that repeat an id are one document
    with several texts. A null id counts as 0.

    Returns one row per input row: the key, n_shingles (the size of the set), component_id (the
    smallest id that can be reached by links) and kept (whether that is the document itself).
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.coalesce(docs[key].cast("long"), F.lit(0)).alias("id"), present(docs[text]).alias("text"))
    rows = materialize(shingle_sets(docs, shingle_words), "shingle-sets")
    sets = rows.where("n_shingles > 0").groupBy("x", "y", "n_shingles").agg(F.min("id").alias("doc"), F.min("tokens").alias("tokens"))
    sets = materialize(sets, "distinct-sets")
    equal = rows.join(sets.select("x", "y", "n_shingles", "doc"), ["x", "y", "n_shingles"]).where("id <> doc").select("id", "doc")

    trees = trees_for(recall, percent)
    links, labelled = None, sets.withColumn("component", F.col("doc"))
    for some in (range(FIRST_TREES), range(FIRST_TREES, trees)):
        clusters = _clusters(_nodes(labelled, percent, some), labelled, percent)
        found = materialize(_confirmed(clusters, docs, shingle_words, percent), "similar-pairs")
        links = found if links is None else links.union(found)
        reached = components(links if some.start == 0 else links.union(equal))
        labelled = sets.join(reached, sets["doc"] == reached["node"], "left").select(sets["*"], F.coalesce("component", "doc").alias("component"))
        labelled = materialize(labelled, "connected-sets") if some.start == 0 else labelled
    component = F.coalesce("component", "id")
    return rows.join(reached, rows["id"] == reached["node"], "left").select(
        F.col("id").alias(key), "n_shingles", component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
