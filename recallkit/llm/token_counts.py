"""Token counts of whole texts under a unigram vocabulary, without keeping any token.

Distinct parts of texts go into a trie. Each node holds the best score of its prefix, found
once from the nodes above it, so parts with a common beginning share that work. The node at
which a part ends has its number of tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recallkit.llm.arrays import chunks
from recallkit.llm.pieces import Pieces, load_pieces
from recallkit.llm.text import present

#: A worker starts a new trie once it has so many nodes.
NODES = 1_000_000


class CountTrie(dict):
    """Token counts by part of text; a part that is not yet known is inserted when it is asked for."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        # Pieces from their last letter to their first: the scores end under None.
        self.backwards: dict = {}
        for piece, (_, score) in pieces.known.items():
            node = self.backwards
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[None] = score
        self.clear()

    def clear(self) -> None:
        super().clear()
        self.below: dict[tuple[int, str], int] = {}
        self.parent, self.letter, self.score, self.count = [-1], [""], [0.0], [0]

    def __missing__(self, part: str) -> int:
        node, below = 0, self.below
        for letter in part:
            child = below.get((node, letter))
            if child is None:
                child = below[node, letter] = self._add(node, letter)
            node = child
        count = self[part] = self.count[node]
        return count

    def _add(self, node: int, letter: str) -> int:
        """The best last piece of the prefix that ends with this letter; of equally good ones, the longest."""
        parent, letters, scores = self.parent, self.letter, self.score
        size = len(letter.encode())
        best, count = scores[node] + size * self.pieces.byte_score, self.count[node] + size
        above, pieces = node, self.backwards.get(letter)
        if pieces is not None and None in pieces:
            best, count = scores[node] + pieces[None], self.count[node] + 1
        while pieces is not None and above:
            pieces = pieces.get(letters[above])
            above = parent[above]
            if pieces is not None and None in pieces:
                score = scores[above] + pieces[None]
                if score >= best:
                    best, count = score, self.count[above] + 1
        parent.append(node)
        letters.append(letter)
        scores.append(best)
        self.count.append(count)
        return len(parent) - 1


def count_tokens(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The number of tokens of every whole text: the key and n_tokens.

    ``model`` is a SentencePiece model with byte pieces. A null or empty text has no tokens.
    Rows that repeat an id are counted each on their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = load_pieces(shared.value)
        trie = CountTrie(pieces)
        for batch in chunks(batches, "text"):
            if len(trie.parent) > NODES:
                trie.clear()
            counts = [sum(map(trie.__getitem__, pieces.cut(t))) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64())], ["id", "n_tokens"])

    rows = docs.select(docs[key].alias("id"), present(docs[text]).alias("text"))
    return rows.mapInArrow(count, StructType([rows.schema["id"], StructField("n_tokens", LongType())])).withColumnRenamed("id", key)
