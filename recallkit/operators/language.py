"""Language tagging: character n-gram naive Bayes models trained and scored on Spark.

Training counts space-padded character n-grams per language (an ``explode`` and a
``groupBy``) and turns the counts into add-one smoothed log probabilities. Scores are
stored as integers (``round(1e6 * ln p)``) so that sums do not depend on the order in
which Spark adds them, and ties go to the alphabetically first language.

Scoring explodes each distinct text into n-grams, joins them to the gram table (broadcast
after a size check) and sums one score per language and model. Texts are deduplicated first, so
equal texts always get equal labels and are scored once.

The cascade tags a note from its first fields: the primary detector on each usable
candidate in order, then the fallback detector on each; the first label on the allow-list
wins. Both detectors score a text in the same pass over its n-grams.
"""

from __future__ import annotations

import hashlib
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.functions.text import (
    WHITESPACE,
    clean_text,
    is_usable,
    split_fields,
    word_count,
)
from recallkit.operators.sizing import checked_broadcast, materialize

# Languages whose detection tags a note (the study languages of the collection).
DEFAULT_ALLOWED = ("pt", "pl", "it")
# A winning text of more than this many words is a sentence: its language is kept, its word is not.
MAX_WORD_COUNT = 3
# Placeholder stored when no language or word is found.
UNKNOWN = "NULL"
# Fields examined per note: the first CANDIDATE_SPAN - 1 of the first CANDIDATE_SPAN fields.
CANDIDATE_SPAN = 3

PRIMARY_NGRAMS = (1, 2, 3, 4)
FALLBACK_NGRAMS = (2, 3)
_SCALE = 1_000_000.0


def word_ngrams(word: Column, sizes: tuple[int, ...]) -> Column:
    """Character n-grams of one word padded with a space on each side.

    N-grams made only of spaces are dropped. Positional ``substr`` walks the UTF-8 string
    from its start, so n-grams are always taken from single (short) words, never from a
    whole text: the work then stays linear in the text length.
    """
    padded = F.concat(F.lit(" "), word, F.lit(" "))
    length = F.length(word) + 2

    def of_size(n: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(length - n + 1, F.lit(1)))
        # The function takes the start alone: a second parameter would be given the place in the array.
        grams = F.transform(starts, lambda start: F.substr(padded, start, F.lit(n)))
        return F.when(length >= n, grams).otherwise(F.array().cast("array<string>"))

    parts = [of_size(n) for n in sizes]
    every = F.concat(*parts) if len(parts) > 1 else parts[0]
    return F.filter(every, lambda g: F.trim(g) != "")


def char_ngrams(text: Column, sizes: tuple[int, ...]) -> Column:
    """Array of the character n-grams of every white-space separated word of ``text``."""
    words = F.filter(F.split(text, "[" + WHITESPACE + "]+"), lambda w: F.length(w) > 0)
    return F.flatten(F.transform(words, lambda w: word_ngrams(w, sizes)))


def explode_ngrams(df: DataFrame, text_col: str, sizes: tuple[int, ...], keep: list[str],
                   outer: bool = False) -> DataFrame:
    """One row per n-gram occurrence of ``text_col``, with the ``keep`` columns."""
    explode = F.explode_outer if outer else F.explode
    return df.select(*keep, explode(char_ngrams(F.col(text_col), sizes)).alias("gram"))


@dataclass
class Detectors:
    """Primary and fallback models, trained together and stored as one n-gram table.

    ``grams`` holds per gram two arrays of score offsets aligned with ``languages``: one
    for the primary model and one for the fallback model (NULL when the gram's length is
    not among that model's sizes). A text is scored by both models in a single pass.
    """

    languages: list[str]
    primary_sizes: tuple[int, ...]
    fallback_sizes: tuple[int, ...]
    primary_unseen: list[int]
    fallback_unseen: list[int]
    grams: DataFrame  # gram string, primary array<long>, fallback array<long>

    def label(self, texts: DataFrame, text_col: str) -> DataFrame:
        """Both labels for each distinct text: ``text_col``, ``primary``, ``fallback``."""
        return score_texts(texts, self, text_col)

    @property
    def version(self) -> str:
        """A name for the trained models, which changes with the phrases they learned from."""
        trained = (self.languages, self.primary_sizes, self.fallback_sizes, self.primary_unseen, self.fallback_unseen)
        return hashlib.md5(repr(trained).encode()).hexdigest()

    @property
    def sizes(self) -> tuple[int, ...]:
        return tuple(sorted(set(self.primary_sizes) | set(self.fallback_sizes)))

    def table(self) -> DataFrame:
        """Both models in long form: one row per (model, gram, language) with its log probability."""
        langs = F.array(*[F.lit(x) for x in self.languages])
        parts = []
        for name, unseen in (("primary", self.primary_unseen), ("fallback", self.fallback_unseen)):
            base = F.array(*[F.lit(x) for x in unseen])
            parts.append(
                self.grams.where(F.col(name).isNotNull())
                .select("gram", F.posexplode(name).alias("_i", "_d"))
                .select(
                    F.lit(name).alias("model"),
                    "gram",
                    F.element_at(langs, F.col("_i") + 1).alias("lang"),
                    (F.col("_d") + F.element_at(base, F.col("_i") + 1)).alias("log_prob_e6"),
                )
            )
        return parts[0].unionByName(parts[1])


def _log_e6(numerator: Column, denominator: float) -> Column:
    return F.round(F.log(numerator.cast("double") / F.lit(denominator)) * F.lit(_SCALE)).cast("long")


def train_detectors(
    docs: DataFrame,
    primary_sizes: tuple[int, ...] = PRIMARY_NGRAMS,
    fallback_sizes: tuple[int, ...] = FALLBACK_NGRAMS,
    text_col: str = "cleaned",
    lang_col: str = "lang",
) -> Detectors:
    """Train both multinomial naive Bayes models on already cleaned ``docs``.

    One pass counts every n-gram per language; each model then takes the counts of its
    own n-gram sizes. Only per-language totals and vocabulary sizes reach the driver.
    """
    sizes = tuple(sorted(set(primary_sizes) | set(fallback_sizes)))
    docs = docs.select(F.col(text_col).alias("_t"), F.col(lang_col).alias("_l")).where(
        F.col("_t").isNotNull() & F.col("_l").isNotNull()
    )
    grams = explode_ngrams(docs, "_t", sizes, ["_l"])
    counts = materialize(grams.groupBy("gram", "_l").agg(F.count(F.lit(1)).alias("_c")))
    in_p = F.length("gram").isin(list(primary_sizes))
    in_f = F.length("gram").isin(list(fallback_sizes))
    summary = (
        counts.groupBy("_l")
        .agg(F.sum(F.when(in_p, F.col("_c"))).alias("_tp"), F.sum(F.when(in_f, F.col("_c"))).alias("_tf"))
        .orderBy("_l")
        .collect()
    )
    vocab = counts.agg(
        F.count_distinct(F.when(in_p, F.col("gram"))).alias("_vp"),
        F.count_distinct(F.when(in_f, F.col("gram"))).alias("_vf"),
    ).collect()[0]
    languages = [r["_l"] for r in summary]
    denom_p = [int(r["_tp"] or 0) + int(vocab["_vp"]) + 1 for r in summary]
    denom_f = [int(r["_tf"] or 0) + int(vocab["_vf"]) + 1 for r in summary]
    unseen_p = [round(_SCALE * math.log(1.0 / d)) for d in denom_p]
    unseen_f = [round(_SCALE * math.log(1.0 / d)) for d in denom_f]

    wide = counts.groupBy("gram").pivot("_l", languages).agg(F.sum("_c"))

    def offsets(denoms: list[int], unseen: list[int]) -> Column:
        return F.array(*[
            _log_e6(F.coalesce(F.col(f"`{lang}`"), F.lit(0)) + 1, float(d)) - F.lit(u)
            for lang, d, u in zip(languages, denoms, unseen)
        ])

    length = F.length("gram")
    table = wide.select(
        "gram",
        F.when(length.isin(list(primary_sizes)), offsets(denom_p, unseen_p)).alias("primary"),
        F.when(length.isin(list(fallback_sizes)), offsets(denom_f, unseen_f)).alias("fallback"),
    )
    return Detectors(languages, tuple(primary_sizes), tuple(fallback_sizes), unseen_p, unseen_f,
                     checked_broadcast(table))


def _argmax_label(languages: list[str], n: Column, unseen: list[int], sums: list[Column]) -> Column:
    candidates = [
        F.struct(
            (n * F.lit(unseen[i]) + F.coalesce(sums[i], F.lit(0))).alias("score"),
            F.lit(-i).alias("order"),
            F.lit(languages[i]).alias("lang"),
        )
        for i in range(len(languages))
    ]
    return (F.greatest(*candidates) if len(candidates) > 1 else candidates[0])["lang"]


_KEY = ["_k1", "_k2", "_k3"]


def _text_key(text: Column) -> list[Column]:
    return [F.xxhash64(text).alias("_k1"), F.hash(text).alias("_k2"), F.length(text).alias("_k3")]


def score_texts(texts: DataFrame, detectors: Detectors, text_col: str = "text") -> DataFrame:
    """Both labels for each distinct text: ``text_col``, ``primary`` and ``fallback``.

    The primary label is never NULL (a text without n-grams gets the first language). The
    fallback declines, with NULL, when none of the text's n-grams is known to it, as a
    detector that fails on the text would.
    """
    distinct = texts.select(F.col(text_col).alias("_t")).where(F.col("_t").isNotNull()).distinct()
    # N-gram rows carry a compact key instead of their (possibly very long) text: two
    # 64/32-bit hashes and the length, a collision of all three being negligible.
    keyed = distinct.select("_t", *_text_key(F.col("_t")))
    exploded = explode_ngrams(keyed, "_t", detectors.sizes, _KEY, outer=True)
    joined = exploded.join(detectors.grams, "gram", "left")
    k = len(detectors.languages)
    length = F.length("gram")
    aggs = [
        F.count(F.when(length.isin(list(detectors.primary_sizes)), F.lit(1))).alias("_np"),
        F.count(F.when(length.isin(list(detectors.fallback_sizes)), F.lit(1))).alias("_nf"),
        F.count("fallback").alias("_kf"),
    ]
    aggs += [F.sum(F.col("primary")[i]).alias(f"_p{i}") for i in range(k)]
    aggs += [F.sum(F.col("fallback")[i]).alias(f"_f{i}") for i in range(k)]
    agg = joined.groupBy(*_KEY).agg(*aggs).join(keyed, _KEY)
    primary = _argmax_label(detectors.languages, F.col("_np"), detectors.primary_unseen,
                            [F.col(f"_p{i}") for i in range(k)])
    fallback = _argmax_label(detectors.languages, F.col("_nf"), detectors.fallback_unseen,
                             [F.col(f"_f{i}") for i in range(k)])
    return agg.select(
        F.col("_t").alias(text_col),
        primary.alias("primary"),
        F.when(F.col("_kf") == 0, F.lit(None).cast("string")).otherwise(fallback).alias("fallback"),
    )


def label_texts(df: DataFrame, text_col: str, detectors) -> DataFrame:
    """Add ``primary`` and ``fallback`` labels of ``text_col`` to every row of ``df``.

    ``detectors`` is anything with a ``label(texts, text_col)`` method returning one row
    per distinct text, so other detectors can replace the trained models.
    """
    return df.join(detectors.label(df.select(text_col), text_col), text_col, "left")


def clean_phrases(phrases: DataFrame) -> DataFrame:
    """One cleaned text per labelled phrase (copies collapse), with its word count."""
    distinct = phrases.where(F.col("text").isNotNull()).groupBy("phrase_id").agg(
        F.min(F.struct("text", "lang")).alias("_p")
    )
    cleaned = clean_text(F.col("_p")["text"])
    return distinct.select(
        "phrase_id",
        cleaned.alias("cleaned"),
        word_count(cleaned).alias("word_count"),
        F.col("_p")["lang"].alias("lang"),
    )


def field_rows(notes: DataFrame, key: str = "note_id", flds: str = "flds") -> DataFrame:
    """One row per field: key, position from 0, field text and the note's field count."""
    fields = split_fields(F.col(flds))
    return notes.where(F.col(flds).isNotNull()).select(
        F.col(key), F.posexplode(fields).alias("position", "field"), F.size(fields).alias("n_fields")
    ).select(key, F.col("position").cast("int"), "field", F.col("n_fields").cast("int"))


def clean_fields(fields: DataFrame, key: str = "note_id") -> DataFrame:
    cleaned = clean_text(F.col("field"))
    return fields.select(
        key, "position", cleaned.alias("cleaned")
    ).select(key, "position", "cleaned", word_count("cleaned").alias("word_count"),
             is_usable("cleaned").alias("usable"))


def candidate_fields(notes: DataFrame, key: str = "note_id", flds: str = "flds",
                     skip_last_field: bool = True) -> DataFrame:
    """The fields the cascade examines, cleaned: positions ``0 .. min(3, n) - 2``.

    With ``skip_last_field=False`` all of the first three fields are examined.
    """
    fields = split_fields(F.col(flds))
    span = F.least(F.size(fields), F.lit(CANDIDATE_SPAN))
    take = span - 1 if skip_last_field else span
    picked = notes.where(F.col(flds).isNotNull()).select(
        F.col(key), F.posexplode(F.slice(fields, 1, take)).alias("position", "field")
    ).select(key, F.col("position").cast("int"), "field")
    return clean_fields(picked, key).withColumn("sentence", F.col("word_count") > MAX_WORD_COUNT)


def score_candidates(candidates: DataFrame, detectors: Detectors) -> DataFrame:
    """Both labels for every usable candidate row (columns ``primary`` and ``fallback`` added)."""
    return label_texts(candidates.where("usable"), "cleaned", detectors)


def detect_cascade(
    notes: DataFrame,
    detectors: Detectors,
    key: str = "note_id",
    flds: str = "flds",
    allowed: tuple[str, ...] = DEFAULT_ALLOWED,
    skip_last_field: bool = True,
) -> DataFrame:
    """Language, study word, deciding detector and winning position per ``key``.

    ``notes`` must hold one row per key. Each usable candidate makes two attempts, the
    primary one in pass 0 and the fallback one in pass 1; the winner is the allowed
    attempt with the smallest (pass, position), found by one aggregation. Keys without a
    winner get the string 'NULL' for both language and word, ``decided_by = 'none'``
    and a NULL position.
    """
    scored = score_candidates(candidate_fields(notes, key, flds, skip_last_field), detectors)
    attempts = scored.select(
        key, "position", "cleaned", "word_count",
        F.explode(F.array(
            F.struct(F.lit(0).alias("pass"), F.col("primary").alias("label")),
            F.struct(F.lit(1).alias("pass"), F.col("fallback").alias("label")),
        )).alias("_a"),
    ).select(key, "position", "cleaned", "word_count", "_a.pass", "_a.label")
    winners = attempts.where(F.col("label").isin(list(allowed))).groupBy(key).agg(
        F.min(F.struct("pass", "position", "label", "cleaned", "word_count")).alias("_w")
    )
    w = F.col("_w")
    joined = notes.select(key).join(winners, key, "left")
    return joined.select(
        key,
        F.coalesce(w["label"], F.lit(UNKNOWN)).alias("language"),
        F.when(w.isNull() | (w["word_count"] > MAX_WORD_COUNT), F.lit(UNKNOWN))
        .otherwise(w["cleaned"]).alias("word"),
        F.when(w.isNull(), F.lit("none"))
        .when(w["pass"] == 0, F.lit("primary"))
        .otherwise(F.lit("fallback")).alias("decided_by"),
        w["position"].alias("position"),
    )


def tag_key(flds: Column, detectors: Detectors) -> Column:
    """A digest that names a field string's tags by these detectors; NULL for a NULL string."""
    return F.md5(F.concat(F.lit(detectors.version + "\x1f"), flds))


def new_tags(rows: DataFrame, detectors: Detectors, flds: str = "flds",
             allowed: tuple[str, ...] = DEFAULT_ALLOWED) -> DataFrame:
    """``word`` and ``language`` of each distinct ``tag`` (see ``tag_key``) of the rows.

    Field strings can be whole articles, so they are never keys of a grouping or join.
    """
    distinct = rows.where(F.col("tag").isNotNull()).groupBy("tag").agg(F.first(flds).alias(flds))
    return detect_cascade(distinct, detectors, key="tag", flds=flds, allowed=allowed).select("tag", "word", "language")


def with_tags(rows: DataFrame, tags: DataFrame) -> DataFrame:
    """Rows with the ``word`` and ``language`` of their ``tag``, which goes; 'NULL' for both without one."""
    return rows.join(tags, "tag", "left").select(
        *[c for c in rows.columns if c != "tag"],
        F.coalesce("word", F.lit(UNKNOWN)).alias("word"), F.coalesce("language", F.lit(UNKNOWN)).alias("language"),
    )


def tag_field_strings(rows: DataFrame, detectors: Detectors, flds: str = "flds",
                      allowed: tuple[str, ...] = DEFAULT_ALLOWED) -> DataFrame:
    """Add ``word`` and ``language`` to rows from their field string.

    Each distinct field string is tagged once, so equal strings always get equal results.
    NULL field strings get 'NULL' for both.
    """
    rows = rows.withColumn("tag", tag_key(F.col(flds), detectors))
    return with_tags(rows, new_tags(rows, detectors, flds, allowed))
