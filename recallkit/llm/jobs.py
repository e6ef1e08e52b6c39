"""Corpus jobs: each reads a folder of tables and returns its operator's result for all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm import exact_copies as exact
from recallkit.llm import hard_negatives, language_id, near_copies, quality_rules, repeated_spans, segmentation, similar_sets, source_mix, token_counts, token_store, web_archive, whitening
from recallkit.session import new_run_dir

#: Where sources come from; a source that is not listed is curated.
DOMAINS = {"src0": "crawl"}
#: The mix by domain, then language; sources of one language weigh the same.
MIX = {("crawl",): 0.4, ("curated",): 0.6} | {
    (domain, lang): weight for domain in ("crawl", "curated") for lang, weight in {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}.items()
}
MIX_SEED = 20240501


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from the folder that TOKENIZER_DIR names unless one is given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words left after passages of 50 or more words known from earlier ones are removed."""
    return repeated_spans.remove_repeated_spans(_documents(spark, folder), span=50).drop("kept_text")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's measurements, rule failures and verdict under the web policy."""
    ledger = quality_rules.quality_ledger(_documents(spark, folder))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base-1")).alias("base_failed"), quality_rules.passes("web-1").alias("kept"), "failed",
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents into compressed frames and describe the ids that are read back."""
    store = new_run_dir(spark, "token-ids")
    token_store.write_token_store(_documents(spark, folder), store, tokenizer_file("word_bpe_49k.json").decode(), end_id=1)
    return token_store.read_token_store(spark, store, token_store.ids_crc32).withColumnRenamed("summary", "ids_crc32")


def mixing_tree(docs: DataFrame) -> list:
    """Domain, language and source of a document."""
    domain = F.lit("curated")
    for source, name in DOMAINS.items():
        domain = F.when(docs["source"] == source, name).otherwise(domain)
    return [domain, docs["lang"], docs["source"]]


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix as large as the corpus, with up to four epochs of a source."""
    docs = _documents(spark, folder)
    plan = source_mix.plan_mix(docs, mixing_tree(docs), MIX, budget_share=1.0, max_epochs=4, seed=MIX_SEED)
    return plan.select("doc_id", F.col("level_0").alias("domain"), F.col("level_1").alias("lang"), F.col("level_2").alias("source"), "n_words", "copies")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records and describe the records that are read back."""
    archive = new_run_dir(spark, "web-archive")
    web_archive.write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive, captured_at="2024-05-01T00:00:00Z")
    records = web_archive.read_archive(spark, archive)
    return records.select(F.col("record_key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a model trained on the documents that are not held out."""
    docs = _documents(spark, folder)
    model = language_id.train_language_id(docs.where(~language_id.held_out(docs["doc_id"])))
    found = language_id.identify_language(docs, model)
    return found.select("doc_id", language_id.held_out(found["doc_id"]).alias("held_out"), "lang_pred", "score")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of SentencePiece tokens of every document."""
    return token_counts.count_tokens(_documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The three best segmentations of every document, and whether decoding gives back its text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = _documents(spark, folder).select("doc_id", "text")
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    encoded = segmentation.encode_pieces(docs, model, n_best=3)
    encoded = encoded.select("doc.doc_id", "doc.text_hash", "ids", "score", "others")
    decoded = segmentation.decode_pieces(encoded, model)
    return decoded.select("doc_id", "ids", F.size("ids").alias("n_ids"), "score", "others", (F.xxhash64("decoded") == F.col("text_hash")).alias("restored"))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of equal texts of every document, and the one that stays."""
    return exact.exact_copies(_documents(spark, folder))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and its group of near copies."""
    found = near_copies.near_copies(_documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group by links of four fifths of their word pairs."""
    return similar_sets.similar_documents(_documents(spark, folder), shingle_words=2, percent=80)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 components of greatest variance, in steps of 1/64.

    ``deviation`` is null where it is beyond a long.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = rows.where(whitening.is_usable(rows["embedding"]))
    steps = F.transform("embedding", lambda c: F.floor(64 * c.cast("double")) + 1_000_000)
    found = whitening.whiten(rows.select("vec_id", steps.alias("vector")), components=16)
    return found.withColumn("deviation", F.expr("try_cast(deviation as long)"))


def hard_negatives_of_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in steps of 1/256.

    Every seventh row is moved on to the next of the ten labels first, so that some rows lie
    among those of another label, as mislabelled rows do.
    """
    rows = spark.read.parquet(f"{folder}/embeddings.parquet")
    rows = rows.where(whitening.is_usable(rows["embedding"]))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = rows.select("vec_id", label.alias("label"), F.transform("embedding", lambda c: F.floor(256 * c.cast("double"))).alias("vector"))
    return hard_negatives.mine_hard_negatives(rows, rows["vec_id"] % 100 == 0)
