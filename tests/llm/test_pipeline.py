import random

import corpus_pipeline
from tests.llm.corpora import corpus, frame, sentence, tokenizer


def test_every_stage_takes_effect(spark, tmp_path):
    tokenizer("piece_bpe_32k.model")
    rng = random.Random(8)
    texts = [sentence(rng, 120) for _ in range(40)]
    rows = [(i, t, "en", "s1", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0].replace(" ", "\n"), "en", "s1", 1), (101, texts[1] + " end", None, "s1", 1), (102, "12 34", "en", "s1", 5), (103, None, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    left = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) < set(range(40)) and len(left) >= 35  # the mix takes nine tenths of the words
    assert all(r["ids"] and r["lang"] == "en" for r in left.values())


def test_odd_documents(spark, tmp_path):
    tokenizer("piece_bpe_32k.model")
    rows = corpus(seed=3)
    rows += [(5, rows[5][1]), (None, sentence(random.Random(1), 90)), (None, sentence(random.Random(2), 90))]  # a repeated row, and rows without an id
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        found = stage(spark, docs, str(tmp_path))
        assert name == corpus_pipeline.STAGES[-1][0] or found.columns == docs.columns
        found.write.parquet(f"{tmp_path}/{number}")
        before, docs = docs.count(), spark.read.parquet(f"{tmp_path}/{number}")
        assert 0 < docs.count() <= before
    assert docs.count() == docs.dropDuplicates(["ids"]).count()


def test_no_documents(spark, tmp_path):
    tokenizer("piece_bpe_32k.model")
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
