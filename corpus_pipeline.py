"""From raw documents to training ids: language, exact and near copies, source mix, pieces.

Each stage takes (spark, docs, folder) and works on all documents that the stage before it
kept; its result is written and read again before the next stage. All stages but the last
return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recallkit.llm import language_id, segmentation, source_mix
from recallkit.llm.exact_copies import drop_exact_copies
from recallkit.llm.jobs import MIX, MIX_SEED, mixing_tree, tokenizer_file
from recallkit.llm.near_copies import drop_near_copies
from recallkit.session import new_run_dir


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language; set the language of the others.

    Null and empty texts, and those without a letter, have none. If no document has a ``lang``
    to learn from, none can be recognised and all are dropped.
    """
    model = language_id.train_language_id(docs.where(~language_id.held_out(docs["doc_id"])))
    return language_id.keep_known_languages(docs, model)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose texts differ in white space alone: the longest, then the smallest id.

    Null texts count as empty. A row that repeats both id and text goes as a copy; a null id counts as 0.
    """
    return drop_exact_copies(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of each group whose fingerprints of 4-word shingles are linked by at most 4 differing bits.

    Texts without words form one group. Documents without an id are told apart by their text,
    and stay only if no near copy has an id.
    """
    return drop_near_copies(docs, shingle_words=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Choose nine tenths of all words by the target weights.

    None is repeated, as copies were just removed, so the tenth that goes is taken from
    sources that hold more than their weight. A null language or source is a branch of its own,
    and documents that share an id, or have none, are taken together.
    """
    plan = source_mix.plan_mix(docs, mixing_tree(docs), MIX, budget_share=0.9, max_epochs=1, seed=MIX_SEED)
    return source_mix.mix_sources(docs, plan)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The piece ids of every remaining document, with the next best segmentations.

    A null or empty text has no ids.
    """
    encoded = segmentation.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), n_best=3)
    return encoded.select("doc.doc_id", "doc.lang", "doc.source", "ids", "score", "others")


STAGES = [
    ("language ID", identify_languages),
    ("exact dedup", remove_exact_copies),
    ("SimHash near-dedup", remove_near_copies),
    ("source mix", mix_to_weights),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = new_run_dir(spark, f"corpus-stage-{number}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
