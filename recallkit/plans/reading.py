"""Jobs on what the learner can read with the words known so far."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.functions.text import tokens
from recallkit.operators.language import clean_fields, field_rows
from recallkit.operators.sizing import checked_broadcast, materialize
from recallkit.plans import inputs
from recallkit.plans.language_jobs import CURRENT_NOTE_FIELDS, SQL_WHITE_SPACE, CLEANED_TEXT_SQL_EXPR
from recallkit.plans.reporting import STAGED_NOTE_IDS
from recallkit.plans.study import KNOWN_SECONDS

#: Fields of more words are sentences; shorter ones are terms to learn.
TERM_WORDS = 3


def unread_words(sentences: DataFrame, known: DataFrame) -> DataFrame:
    """How many distinct words of each sentence are not known, and the word if it is a single one.

    ``sentences`` has note_id, position and the array ``distinct_words``; ``known`` has distinct
    words. Frequent words make no large group: sentences are joined to one row per word, and
    counted by sentence.
    """
    words = sentences.select("note_id", "position", F.explode("distinct_words").alias("word"))
    looked_up = words.join(checked_broadcast(known.select("word", F.lit(True).alias("known"))), "word", "left")
    new = F.col("known").isNull()
    return looked_up.groupBy("note_id", "position").agg(
        F.count("*").alias("words"), F.count_if(new).alias("new_words"), F.min(F.when(new, F.col("word"))).alias("new_word")
    ).withColumn("new_word", F.when(F.col("new_words") == 1, F.col("new_word")))


def readable_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence in the notes with its new words; those with one new word are next to study.

    A note is known if its latest review has an interval of three weeks or more. The words
    of its first field are then known, if that is a term and not a sentence.
    """
    notes = inputs.current_notes(spark, root).select(F.col("id").alias("note_id"), "flds")
    fields = clean_fields(field_rows(notes)).where((F.col("position") == 0) | (F.col("word_count") > TERM_WORDS))
    fields = materialize(fields.select("note_id", "position", "word_count", F.array_distinct(tokens("cleaned")).alias("distinct_words")), "field-words")

    interval_known = F.coalesce(F.col("ivl") >= KNOWN_SECONDS, F.lit(False))
    latest = inputs.note_intervals(spark, root).groupBy("note_id").agg(
        F.max(F.struct("review_id", interval_known.alias("known")))["known"].alias("known")
    )
    terms = fields.where((F.col("position") == 0) & (F.col("word_count") <= TERM_WORDS))
    known = terms.join(latest.where("known"), "note_id", "left_semi").select(F.explode("distinct_words").alias("word")).distinct()
    return unread_words(fields.where(F.col("word_count") > TERM_WORDS), known)


# Reference statement of the result above, in DuckDB SQL over the export tables.
READABLE_SENTENCES_SQL = CURRENT_NOTE_FIELDS + """, split AS (
  SELECT note_id, position, regexp_extract_all(""" + CLEANED_TEXT_SQL_EXPR.replace("{x}", "field") + """, '[^""" + SQL_WHITE_SPACE + """]+') AS words
  FROM exploded),
latest AS (SELECT note_id, arg_max(coalesce(CASE WHEN ivl < 0 THEN -ivl ELSE ivl * 86400 END >= 1814400, false), review_id) AS known
  FROM (""" + STAGED_NOTE_IDS + """ SELECT staged.*, ivl FROM staged JOIN (
    SELECT id, ivl FROM review_log QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC) = 1) r ON r.id = review_id)
  WHERE note_id IS NOT NULL GROUP BY note_id),
vocabulary AS (SELECT DISTINCT unnest(words) AS word FROM split WHERE position = 0 AND len(words) <= 3
  AND note_id IN (SELECT note_id FROM latest WHERE known)),
sentence_words AS (SELECT DISTINCT note_id, position, unnest(words) AS word FROM split WHERE len(words) > 3)
SELECT note_id, position, count(*) AS words, count(*) FILTER (WHERE v.word IS NULL) AS new_words,
       CASE WHEN count(*) FILTER (WHERE v.word IS NULL) = 1 THEN min(s.word) FILTER (WHERE v.word IS NULL) END AS new_word
FROM sentence_words s LEFT JOIN vocabulary v ON v.word = s.word GROUP BY note_id, position
"""
