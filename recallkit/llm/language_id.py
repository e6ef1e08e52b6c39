"""Language identification in two steps: first the family, then languages within it.

Texts are described by the shares of their hashed character trigrams. Linear support vector
machines tell each family from the others; within the chosen family one machine per pair of
languages votes. As the features are shares, a machine's answer is the mean weight of a
text's trigrams, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from recallkit.llm.arrays import SPACE, chunks, sums_by_document, text_bytes
from recallkit.llm.text import packed, present

#: Closely related languages; a language that is not listed is a family of its own.
FAMILIES = {
    "Germanic": ("de", "en", "nl", "sv", "da", "no"),
    "Romance": ("es", "fr", "it", "pt", "ro", "ca"),
    "Slavic": ("cs", "pl", "ru", "sk", "uk", "bg"),
}
BUCKETS = 4096
UNDETERMINED = "und"
#: Share of a text's trigrams to feature value: keeps typical feature vectors near length 1.
SCALE = 10.0

#: ASCII characters other than letters read as spaces.
_READ_AS = np.arange(256, dtype=np.uint8)
_READ_AS[[b for b in range(128) if not chr(b).isalpha()]] = SPACE


@dataclass(frozen=True)
class LanguageModel:
    """Weights by trigram bucket, one column per machine, and what each machine decides."""

    languages: tuple[str, ...]
    families: tuple[tuple[int, ...], ...]
    pairs: tuple[tuple[int, int], ...]
    weights: np.ndarray  # (BUCKETS, families + pairs)
    bias: np.ndarray


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The trigram buckets of lower-case texts in a row, and where each text's begin."""
    data, offsets = text_bytes(column)
    data = _READ_AS[data].astype(np.uint32)
    if len(data) < 3:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    used = (data[1:-1] != SPACE) | (data[:-2] != SPACE) & (data[2:] != SPACE)
    for back in (1, 2):  # trigrams across two texts
        crossing = offsets[1:-1] - back
        used[crossing[(crossing >= 0) & (crossing < len(used))]] = False
    at = np.flatnonzero(used)
    return ((code[at] * np.uint32(2654435761)) >> np.uint32(20)).astype(np.int64), np.searchsorted(at, offsets)


def _support_vectors(features: np.ndarray, positive: np.ndarray, cost: float = 10.0, passes: int = 30) -> tuple[np.ndarray, float]:
    """A linear machine by dual coordinate descent on the squared hinge loss; the last weight is the bias."""
    x = np.hstack([features, np.ones((len(features), 1), features.dtype)])
    y = np.where(positive, 1.0, -1.0)
    # Both sides weigh the same, however many examples each has.
    limit = 1 / (2 * cost * np.where(positive, 0.5 / max(positive.mean(), 1e-9), 0.5 / max(1 - positive.mean(), 1e-9)))
    norms = (x * x).sum(1) + limit
    alpha, w, order = np.zeros(len(x)), np.zeros(x.shape[1]), np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            new = max(alpha[i] - (y[i] * (x[i] @ w) - 1 + limit[i] * alpha[i]) / norms[i], 0.0)
            if new != alpha[i]:
                w += (new - alpha[i]) * y[i] * x[i]
                alpha[i] = new
    return w[:-1], float(w[-1])


def train_language_id(
    labelled: DataFrame, per_language: int = 300, families: Mapping[str, tuple[str, ...]] = FAMILIES,
    key: str = "doc_id", text: str = "text", lang: str = "lang",
) -> LanguageModel:
    """Fit the machines on about ``per_language`` whole texts of each language.

    The texts are chosen by a hash of their id; the expected size of the choice is the only
    data that reaches the driver. Rows without a label, or whose text has no letter, are
    not used. Without any labelled text the model knows no language.
    """
    rows = labelled.select(labelled[key].alias("id"), F.lower(present(labelled[text])).alias("text"), labelled[lang].alias("lang"))
    rows = rows.where(F.col("lang").isNotNull())
    share = {r["lang"]: per_language / r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = tuple(sorted(share))
    if not languages:
        return LanguageModel((), (), (), np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang"))
    chosen = rows.where((F.pmod(F.xxhash64("id", F.lit("language sample")), F.lit(1 << 30)) < limit * (1 << 30)) & F.col("text").rlike(r"\p{L}"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, "text"):
            buckets, firsts = _trigrams(batch.column("text"))
            shares = [
                (SCALE * np.bincount(buckets[a:b], minlength=BUCKETS) / max(b - a, 1)).astype(np.float32).tobytes()
                for a, b in zip(firsts[:-1], firsts[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), pa.array(shares, pa.binary())], ["id", "lang", "shares"])

    id_type = rows.schema["id"].dataType.simpleString()
    sample = sorted(chosen.mapInArrow(count, f"id {id_type}, lang string, shares binary").collect(), key=lambda r: (str(r["id"]), r["shares"]))
    features = np.frombuffer(b"".join(r["shares"] for r in sample), np.float32).reshape(-1, BUCKETS)
    label = np.array([languages.index(r["lang"]) for r in sample], int)

    family_of = {language: name for name, members in families.items() for language in members}
    groups: dict[str, list[int]] = {}
    for i, language in enumerate(languages):
        groups.setdefault(family_of.get(language, language), []).append(i)
    members = tuple(tuple(group) for group in groups.values())
    pairs = tuple(pair for group in members for pair in combinations(group, 2))
    machines = [_support_vectors(features, np.isin(label, group)) for group in members]
    for a, b in pairs:
        of_pair = (label == a) | (label == b)
        machines.append(_support_vectors(features[of_pair], label[of_pair] == a))
    return LanguageModel(languages, members, pairs, np.stack([w for w, _ in machines], 1).astype(np.float32) * SCALE, np.array([b for _, b in machines]))


def _decide(model: LanguageModel, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language and the confidence in the less certain of the two steps."""

    def sure(margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-2 * np.clip(margin, -30, 30)))

    family = answers[:, : len(model.families)].argmax(1)
    votes = np.full((len(answers), len(model.languages)), -np.inf)
    for number, group in enumerate(model.families):
        votes[np.ix_(family == number, group)] = 0
    margins = np.zeros_like(votes)
    for column, (a, b) in enumerate(model.pairs, len(model.families)):
        answer = answers[:, column]
        votes[:, a] += answer > 0
        votes[:, b] += answer <= 0
        margins[:, a] += answer
        margins[:, b] -= answer
    best = (votes + 1e-3 * np.tanh(margins)).argmax(1)  # the margins settle equal votes
    rows, confidence = np.arange(len(best)), sure(answers[np.arange(len(best)), family]) if len(model.families) > 1 else np.ones(len(best))
    rivals = np.array([len(next(g for g in model.families if i in g)) - 1 for i in range(len(model.languages))])[best]
    within = np.where(rivals > 0, sure(margins[rows, best] / np.maximum(rivals, 1)), 1.0)
    return best, np.minimum(confidence, within)


def _with_language(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace ``text`` (lower case) and ``lettered`` by lang_pred and score; ``row`` is carried along."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in chunks(batches, "text"):
            best, score = np.full(batch.num_rows, len(known.languages)), np.zeros(batch.num_rows)
            if known.languages:
                buckets, firsts = _trigrams(batch.column("text"))
                means = np.stack([sums_by_document(w[buckets], firsts) for w in known.weights.T], 1)
                found, sure = _decide(known, means / np.maximum(np.diff(firsts), 1)[:, None] + known.bias)
                lettered = batch.column("lettered").to_numpy(zero_copy_only=False)
                best, score = np.where(lettered, found, best), np.where(lettered, sure, 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names[best], pa.string()), pa.array(score)], ["row", "lang_pred", "score"])

    return rows.mapInArrow(answer, StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())]))


def _readable(text: Column) -> dict[str, Column]:
    return {"text": F.lower(present(text)), "lettered": present(text).rlike(r"\p{L}")}


def identify_language(docs: DataFrame, model: LanguageModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The language of every whole text: the key, lang_pred and score (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, and so is every text if
    the model knows no language. Rows that repeat an id are answered each on their own.
    """
    rows = docs.select(docs[key].alias("row"), *[c.alias(n) for n, c in _readable(docs[text]).items()])
    return _with_language(rows, model).withColumnRenamed("row", key)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy: a fifth of all ids."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def keep_known_languages(docs: DataFrame, model: LanguageModel, text: str = "text", lang: str = "lang") -> DataFrame:
    """The rows of ``docs`` in a language the model knows, with ``lang`` set to it.

    Documents that cannot be given a language are dropped.
    """
    rows = _with_language(packed(docs, **_readable(docs[text])).withColumnRenamed("doc", "row"), model)
    rows = rows.where(F.col("lang_pred") != UNDETERMINED)
    return rows.select(*[(F.col("lang_pred") if c == lang else F.col("row")[c]).alias(c) for c in docs.columns])
