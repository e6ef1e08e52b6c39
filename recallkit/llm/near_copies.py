"""Near-duplicate search by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``radius`` of 64 bits are linked. The bits are cut into
``radius + 2`` blocks. As the differences touch ``radius`` blocks at most, linked
fingerprints agree in two whole blocks at least. So each fingerprint enters one shard per
pair of blocks, chosen by the bits of that pair, and only fingerprints of one shard are
compared. A task holds one shard's BK-tree and follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.llm.arrays import chunks, sums_by_document, words
from recallkit.llm.components import components
from recallkit.llm.text import packed, present
from recallkit.session import work_root

BITS = 64
#: For each byte value a 64-bit number whose byte j is bit j of the value: adding such numbers counts eight bits at once.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view("<u8").ravel()


def _majority_bits(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """For each document the number whose bits are set in more than half of its hashes."""
    counts = np.diff(firsts)
    # Bytes count up to 255, so documents are summed in runs of 255 hashes first.
    runs = -(-counts // 255)
    run_firsts = np.concatenate([[0], np.cumsum(runs)])
    run_of = np.arange(run_firsts[-1]) - np.repeat(run_firsts[:-1], runs)
    starts = np.repeat(firsts[:-1], runs) + 255 * run_of
    lanes = SPREAD[hashes.astype("<u8").view(np.uint8)].reshape(-1, 8)
    partial = np.add.reduceat(lanes, starts, axis=0) if len(starts) else lanes
    bits = sums_by_document(partial.astype("<u8").view(np.uint8).reshape(-1, BITS), run_firsts)
    return np.packbits(2 * bits > counts[:, None], axis=1, bitorder="little").view("<u8").ravel()


def fingerprints(docs: DataFrame, shingle_words: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The SimHash of every document: its key and ``fingerprint``, 64 bits as a long.

    Shingles are runs of ``shingle_words`` words with A-Z in lower case, joined by single
    spaces and counted as often as they occur; a shorter text is one shingle, and a text
    without words (or null) has fingerprint 0. They are hashed by XXH64 with seed 42.
    """

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            data, starts, ends, firsts = words(batch.column("text"))
            upper = (data >= 65) & (data <= 90)
            data[upper] += 32
            counts = np.diff(firsts)
            shingles = np.where(counts > 0, np.maximum(counts - shingle_words + 1, 1), 0)
            shingle_firsts = np.concatenate([[0], np.cumsum(shingles)])
            first = np.arange(shingle_firsts[-1]) + np.repeat(firsts[:-1] - shingle_firsts[:-1], shingles)
            last = np.minimum(first + shingle_words, np.repeat(firsts[1:], shingles)) - 1
            view, digest = data.tobytes(), xxhash.xxh64_intdigest
            hashes = np.fromiter(
                (digest(view[a:b], 42) for a, b in zip(starts[first].tolist(), ends[last].tolist(), strict=True)), np.uint64, len(first)
            )
            found = _majority_bits(hashes, shingle_firsts).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found)], ["id", "fingerprint"])

    rows = docs.select(docs[key].cast("long").alias("id"), present(docs[text]).alias("text"))
    return rows.mapInArrow(simhash, "id long, fingerprint long").withColumnRenamed("id", key)


class BKTree:
    """Distinct fingerprints, each under a parent by its distance to it. Found ones are removed."""

    def __init__(self, fingerprints: list[int]) -> None:
        self.value = fingerprints
        self.children: list[dict[int, int]] = [{} for _ in fingerprints]
        self.parent = [-1] * len(fingerprints)
        self.live = [1] * len(fingerprints)  # fingerprints left in the subtree
        self.here = [True] * len(fingerprints)
        for i in range(1, len(fingerprints)):
            node, new = 0, fingerprints[i]
            while True:
                self.live[node] += 1
                distance = (fingerprints[node] ^ new).bit_count()
                below = self.children[node].get(distance)
                if below is None:
                    self.children[node][distance], self.parent[i] = i, node
                    break
                node = below

    def remove(self, node: int) -> None:
        self.here[node] = False
        while node >= 0:
            self.live[node] -= 1
            node = self.parent[node]

    def take(self, wanted: int, radius: int) -> list[int]:
        """Remove and return the nodes within the radius of a fingerprint."""
        found, open_nodes = [], [0]
        while open_nodes:
            node = open_nodes.pop()
            if not self.live[node]:
                continue
            distance = (self.value[node] ^ wanted).bit_count()
            if distance <= radius and self.here[node]:
                found.append(node)
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        for node in found:
            self.remove(node)
        return found


def linked_groups(fingerprints: list[int], radius: int) -> Iterator[list[int]]:
    """Indices of fingerprints that hang together by links, in groups of two or more.

    Each fingerprint leaves the tree when it is first reached, so a dense group costs about
    one search per member over the few that are left, not a comparison of all its pairs.
    """
    tree = BKTree(fingerprints)
    for seed in range(len(fingerprints)):
        if tree.here[seed]:
            tree.remove(seed)
            group = [seed]
            for member in group:  # grows while it is read
                group.extend(tree.take(fingerprints[member], radius))
            if len(group) > 1:
                yield group


def _block_pairs(fingerprint: Column, radius: int) -> Column:
    """The shard keys of a fingerprint: per pair of blocks its number and the pair's bits."""
    edges = [BITS * k // (radius + 2) for k in range(radius + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:], strict=False)]
    keys = []
    for number, (a, b) in enumerate(combinations(masks, 2)):
        mask = (a | b) - (1 << BITS if (a | b) >> (BITS - 1) else 0)
        keys.append(F.struct(F.lit(number).alias("pair"), fingerprint.bitwiseAND(F.lit(mask).cast("long")).alias("bits")))
    return F.array(*keys)


def _tree_links(radius: int):
    """Links of each tree's groups to their smallest document, for rows sorted by tree."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a: list[int] = []
        b: list[int] = []

        def search(rows: dict[int, int]) -> None:
            docs = list(rows.values())
            for group in linked_groups(list(rows), radius):
                smallest = min(docs[i] for i in group)
                # Fingerprints of rows that repeat an id can share their document.
                others = [docs[i] for i in group if docs[i] != smallest]
                a.extend(others)
                b.extend([smallest] * len(others))

        tree, rows = None, {}
        for batch in batches:
            names = zip(*[batch.column(c).to_pylist() for c in ("pair", "bits", "part", "other")], strict=True)
            values = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            for name, value, doc in zip(names, values, batch.column("first_doc").to_pylist(), strict=True):
                if name != tree:
                    search(rows)
                    tree, rows = name, {}
                rows[value] = doc
            if a:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a.clear(), b.clear()
        search(rows)
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return links


def near_links(distinct: DataFrame, radius: int, tree_size: int = 100_000) -> DataFrame:
    """Links (a, b) between ``first_doc`` values that connect all fingerprints within the radius.

    ``distinct`` has one row per fingerprint. A shard of more than ``tree_size`` fingerprints
    is cut into parts, and a tree is built for every two parts, so that each tree stays
    bounded and no two fingerprints of the shard are missed.
    """
    rows = distinct.select("fingerprint", "first_doc", F.inline(_block_pairs(F.col("fingerprint"), radius)))
    shared = rows.groupBy("pair", "bits").agg(F.count("*").alias("n")).where("n > 1")
    rows = rows.join(shared, ["pair", "bits"]).withColumn("parts", F.ceil(F.col("n") / tree_size).cast("int"))
    rows = rows.withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("partner")).where("parts = 1 or partner <> own")
    rows = rows.select("fingerprint", "first_doc", "pair", "bits", F.least("own", "partner").alias("part"), F.greatest("own", "partner").alias("other"))
    tree = ["pair", "bits", "part", "other"]
    return rows.repartition(*tree).sortWithinPartitions(*tree).mapInArrow(_tree_links(radius), "a long, b long")


def near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of near copies that each document belongs to.

    Documents are linked when their SimHash fingerprints differ in at most ``radius`` bits,
    texts without words included. Rows that repeat an id count as one document with several
    texts. A null id counts as 0.

    Returns one row per input row: the key, fingerprint (a long) and component_id, the
    smallest id that can be reached by links.
    """
    work_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, key, text).select(F.coalesce(key, F.lit(0)).alias("id"), "fingerprint").checkpoint()
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first_doc")).checkpoint()
    links = near_links(distinct, radius)
    repeated = rows.groupBy("id").agg(F.min("fingerprint").alias("x"), F.max("fingerprint").alias("y")).where("x <> y").select("id")
    own = rows.join(repeated, "id", "left_semi").join(distinct, "fingerprint").select(F.col("id").alias("a"), F.col("first_doc").alias("b"))
    found = components(links.union(own))
    groups = distinct.join(found, F.col("first_doc") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "first_doc").alias("component_id")
    )
    return rows.join(groups, "fingerprint").select(F.col("id").alias(key), "fingerprint", "component_id")


def drop_near_copies(docs: DataFrame, shingle_words: int = 4, radius: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the smallest id of each group of near copies, in their own columns.

    Of rows that repeat that id, one stays. Rows with a null id are one document per text,
    which only stays if no near copy has an id (below 2 ** 62).
    """
    # The ids that texts without one get lie above all that are likely to be in use.
    by_text = F.xxhash64(present(docs[text])).bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1))
    own = F.coalesce(docs[key].cast("long"), by_text)
    found = near_copies(docs.select(own.alias("id"), docs[text].alias("text")), shingle_words, radius, "id", "text")
    kept = found.where("id = component_id").select("id").distinct()
    return packed(docs, id=own).join(kept, "id").dropDuplicates(["id"]).select("doc.*")
