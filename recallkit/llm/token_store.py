"""Token ids of a corpus in compressed binary frames, written and read by Spark.

A store is a Parquet table with one row per frame: the ids of some whole documents in the
format of :mod:`recallkit.llm.token_codec`, with the documents' ids and lengths beside it.
Frames lie in ascending order of document id.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from recallkit.llm.arrays import Words, chunks, word_hashes, words
from recallkit.llm.token_codec import decode_ids, encode_ids
from recallkit.llm.text import present

#: A frame is closed once it has so many ids; a longer document is a frame of its own.
FRAME_IDS = 1 << 21
#: New parts of texts are given to the tokenizer in texts of so many parts.
TOGETHER = 256
#: A Python worker remembers parts of texts in so many places (a power of two), 16 bytes each,
PLACES = 1 << 20
#: and forgets all once they have so many ids together.
REMEMBERED_IDS = 1 << 22
_BYTES = np.arange(256)
SIGNS = np.isin(_BYTES, np.frombuffer(b".,!*$%&#|", np.uint8))
CAPITALS = (_BYTES >= 65) & (_BYTES <= 90)
LETTERS = CAPITALS | (_BYTES >= 97) & (_BYTES <= 122)
#: The letters from U+00C0 to U+00FF have this byte first; two signs among them have these second.
LATIN, NO_LETTER = 0xC3, (0x97, 0xB7)
#: Combining marks and most other scripts begin with this byte or a higher one.
MARKS = 0xCC
#: The bytes of words that have small letters from a to z and U+00DF to U+00FF alone.
SMALL = bytes([*range(97, 123), LATIN, *(byte for byte in range(0x9F, 0xC0) if byte != NO_LETTER[1])])


def _ids(tokenizer: Tokenizer, texts: list[str]) -> list[np.ndarray]:
    return [np.array(code.ids, "<i4") for code in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


class WordTokenizer:
    """Ids of whole texts for tokenizers that drop white space and never join words across it.

    Texts are cut at white space and between a letter and one of SIGNS, where such a tokenizer
    always parts them. Each distinct part is encoded once; the rest works on all parts together.
    """

    def __init__(self, definition: str) -> None:
        # Spark runs a task on every core, so threads of the tokenizer's own would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.lower_case = "Lowercase" in str(self.tokenizer.normalizer)
        # The part with a hash lies at the place of its last bits: its ids in `codes` and their number. A later one replaces it.
        self.hashes, self.places = np.zeros(PLACES, np.uint64), np.zeros((PLACES, 2), np.int32)
        self.codes, self.used = np.zeros(REMEMBERED_IDS, np.int32), 0
        # A word with an id of its own, to part others: the last learned, as texts rarely have it.
        suffix = self.tokenizer.model.end_of_word_suffix or ""
        for token, number in sorted(self.tokenizer.get_vocab().items(), key=lambda entry: -entry[1]):
            self.divider, self.divider_id = token.removesuffix(suffix), number
            if self.divider.isalpha() and not self.divider.encode().translate(None, SMALL) and _ids(self.tokenizer, [self.divider])[0].tolist() == [number]:
                break
        self.of_small = self._for_small_letters()

    def _for_small_letters(self) -> Tokenizer:
        """The same model without normalising and patterns, if these leave words of small letters as they are."""
        bare = Tokenizer(self.tokenizer.model)
        bare.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
        letters = bytes(SMALL[:26]).decode() + "".join(chr(0x40 + byte) for byte in SMALL[27:])
        normal = self.tokenizer.normalizer.normalize_str(letters) if self.tokenizer.normalizer else letters
        same = normal == letters and self.tokenizer.pre_tokenizer.pre_tokenize_str(letters) == bare.pre_tokenizer.pre_tokenize_str(letters)
        special = any(token.content.strip().isalpha() for token in self.tokenizer.get_added_tokens_decoder().values())
        return bare if same and not special else self.tokenizer

    def _encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of all parts, where each part's begin, and how many it has.

        Many parts are encoded as one text, with the dividing word between them.
        """
        small = np.array([not part.translate(None, SMALL) for part in parts])
        order = np.concatenate([np.flatnonzero(small), np.flatnonzero(~small)])
        codes: list[np.ndarray] = []
        sizes: list[np.ndarray] = []
        between = f" {self.divider} ".encode()
        for tokenizer, chosen in ((self.of_small, order[: small.sum()]), (self.tokenizer, order[small.sum() :])):
            runs = [[parts[k] for k in chosen[at : at + TOGETHER].tolist()] for at in range(0, len(chosen), TOGETHER)]
            for run, ids in zip(runs, _ids(tokenizer, [between.join(run).decode() for run in runs]), strict=True):
                divides = ids == self.divider_id
                cuts = np.flatnonzero(divides)
                if len(cuts) == len(run) - 1:
                    codes.append(ids[~divides])
                    sizes.append(np.diff(cuts, prepend=-1, append=len(ids)) - 1)
                else:  # a part has the dividing word's id itself
                    alone = _ids(tokenizer, [part.decode() for part in run])
                    codes += alone
                    sizes.append(np.array([len(found) for found in alone]))
        counts = np.zeros(len(parts), np.int64)
        counts[order] = np.concatenate(sizes)
        starts = np.zeros(len(parts), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(codes), starts, counts

    def _parts(self, found: Words) -> Words:
        """Words cut into parts, with ASCII letters in lower case where that keeps their ids."""
        data = found.data
        if not len(found.starts):
            return found
        # Special tokens, such as <|endoftext|>, are neither cut nor lowered.
        special = np.zeros(len(data), bool)
        opening = np.flatnonzero((data[:-1] == ord("<")) & (data[1:] == ord("|")))
        for word in np.unique(np.searchsorted(found.starts, opening, "right") - 1).tolist():
            special[found.starts[word] : found.ends[word]] = True
        letter = LETTERS[data]
        letter[1:] |= (data[:-1] == LATIN) & (data[1:] != NO_LETTER[0]) & (data[1:] != NO_LETTER[1])
        cuts = np.flatnonzero(letter[:-1] & SIGNS[data[1:]] & ~special[1:]) + 1
        if self.lower_case:
            # With a mark, some letters compose in one case only, as J with U+030C does in lower case.
            marked = np.add.reduceat(data >= MARKS, found.starts) > 0
            kept = special | np.repeat(marked, np.diff(np.append(found.starts, len(data))))
            data = data + np.uint8(32) * (CAPITALS[data] & ~kept)
        firsts = found.firsts + np.searchsorted(cuts, np.append(found.starts, len(data))[found.firsts])
        return Words(data, np.sort(np.append(found.starts, cuts)), np.sort(np.append(found.ends, cuts)), firsts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin, with the end of the last."""
        found = self._parts(words(texts))
        hashes = word_hashes(found)
        place = (hashes & np.uint64(PLACES - 1)).astype(np.int64)
        starts, counts = self.places.take(place, axis=0).T
        new = np.flatnonzero(self.hashes.take(place) != hashes)
        codes = self.codes
        if len(new):
            _, example, part = np.unique(hashes[new], return_index=True, return_inverse=True)
            example, data = new[example], found.data.tobytes()
            bounds = zip(found.starts[example].tolist(), found.ends[example].tolist(), strict=True)
            fresh, begins, sizes = self._encode_parts([data[a:b] for a, b in bounds])
            starts[new], counts[new] = (self.used + begins)[part], sizes[part]
            upto = self.used + len(fresh)
            if upto <= len(codes):
                codes[self.used : upto] = fresh
                self.hashes[place[example]] = hashes[example]
                example = example[self.hashes[place[example]] == hashes[example]]  # of parts with one place, one stays
                self.places[place[example], 0], self.places[place[example], 1] = starts[example], counts[example]
                self.used = upto
            else:
                codes = np.concatenate([codes[: self.used], fresh])
                self.hashes[:], self.used = 0, 0
        ends = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
        at = np.repeat(starts - ends[:-1], counts)
        at += np.arange(len(at))
        return codes.take(at), ends[found.firsts]


@lru_cache(maxsize=1)
def tokenizer_of(definition: str) -> WordTokenizer:
    """A worker's tokenizer. It outlasts a task, as later tasks meet many of the same words."""
    return WordTokenizer(definition)


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of document id.

    ``tokenizer`` is the definition (JSON) of a word tokenizer that drops white space. A
    null text is empty and has only the end id. Rows that repeat an id follow each other.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = tokenizer_of(definition.value)
        keys: list[pa.Array] = []
        lengths: list[np.ndarray] = []
        ids: list[np.ndarray] = []
        first, before = None, 0

        def frame() -> pa.RecordBatch:
            nonlocal before
            of_all = np.concatenate(ids)
            row = [[pa.concat_arrays(keys).to_pylist()], [np.concatenate(lengths).tolist()], [before], [encode_ids(of_all)], [first]]
            before += len(of_all)
            keys.clear(), lengths.clear(), ids.clear()
            types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(row, types, strict=True)], ["keys", "lengths", "before", "frame", "first"])

        for batch in chunks(batches, "text"):
            found, firsts = tokenizer.encode(batch.column("text"))
            first = batch.column("id")[0].as_py() if first is None else first
            keys.append(batch.column("id"))
            lengths.append(np.diff(firsts) + 1)
            ids.append(np.insert(found, firsts[1:], end_id))
            if sum(map(len, ids)) >= FRAME_IDS:
                yield frame()
        if keys:
            yield frame()

    rows = docs.select(docs[key].cast("long").alias("id"), present(docs[text]).alias("text"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")
    ordered.mapInArrow(frames, "keys array<long>, lengths array<long>, before long, frame binary, first long").write.parquet(folder)


def read_token_store(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], int], key: str = "doc_id") -> DataFrame:
    """Decode a store and describe each document's ids.

    ``summary`` turns a document's ids into one number. Returns the key, start (the ids of
    all documents before it), n_tokens and summary. Damaged frames raise an error.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):  # one frame at a time
                row = {name: batch.column(name)[at].as_py() for name in batch.schema.names}
                ids, lengths = decode_ids(row["frame"]), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                found = [summary(ids[a:b]) for a, b in zip(ends - lengths, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["keys"], pa.int64()), pa.array([row["first"]] * len(ends), pa.int64()), pa.array(row["before"] + ends - lengths), pa.array(lengths), pa.array(found, pa.int64())],
                    ["id", "first", "within", "n_tokens", "summary"],
                )

    store = spark.read.parquet(folder)
    # Each written part counts its own ids; the parts' sizes, one row each, give the rest.
    size = F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)
    in_order = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    parts = store.groupBy("first").agg(F.sum(size).alias("size")).select("first", F.coalesce(F.sum("size").over(in_order), F.lit(0)).alias("offset"))
    rows = store.mapInArrow(documents, "id long, first long, within long, n_tokens long, summary long")
    return rows.join(parts, rows["first"].eqNullSafe(parts["first"])).select(
        F.col("id").alias(key), (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "summary"
    )


def ids_crc32(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit numbers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
