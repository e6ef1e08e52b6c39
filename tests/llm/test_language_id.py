import random

from recallkit.llm.language_id import identify_language, keep_known_languages, train_language_id
from tests.llm.corpora import SCHEMA, frame

ENDINGS = {"en": ["thing", "ough", "with", "ness"], "de": ["ung", "keit", "sch", "über"], "fr": ["eaux", "tion", "ère", "que"], "es": ["ción", "ado", "ñas", "illo"]}


def documents(spark, seed, size=400):
    rng = random.Random(seed)
    rows = []
    for i in range(size):
        lang = rng.choice(list(ENDINGS))
        text = " ".join("".join(rng.choices(ENDINGS[lang] + ["ta", "re"], k=3)) for _ in range(rng.randint(3, 60)))
        rows.append((i, text, lang, "s", None, "a", "b", "c", "d", "e", "f"))
    return spark.createDataFrame(rows, SCHEMA)


def test_unseen_texts_are_recognised(spark):
    model = train_language_id(documents(spark, 1), per_language=60)
    assert set(model.languages) == set(ENDINGS) and len(model.families) == 2
    test = documents(spark, 2)
    found = identify_language(test, model).join(test.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.97 * len(found)
    assert all(0 <= r["score"] <= 1 for r in found)


def test_texts_without_letters_are_undetermined_and_dropped(spark):
    model = train_language_id(documents(spark, 1), per_language=20)
    docs = frame(spark, [(1, None), (2, ""), (3, "12 %% 7"), (4, "der übung keit"), (4, "der übung keit"), (5, "a"), (6, "漢"), (7, "sch " * 100_000)], lang=None)
    found = sorted((r["doc_id"], r["lang_pred"] == "und", r["score"] == 0) for r in identify_language(docs, model).collect())
    assert found == [(1, True, True), (2, True, True), (3, True, True), *[(i, False, False) for i in (4, 4, 5, 6, 7)]]
    left = keep_known_languages(docs, model)
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == [4, 4, 5, 6, 7]
    assert {r["lang"] for r in left.where("doc_id in (4, 7)").collect()} == {"de"}


def test_without_labels_no_language_is_known(spark):
    model = train_language_id(frame(spark, [(1, "a b"), (2, None)], lang=None))
    assert {r["lang_pred"] for r in identify_language(frame(spark, [(1, "a b")]), model).collect()} == {"und"}
    one = train_language_id(frame(spark, [(1, "a b"), (2, None)], lang="en"))
    assert identify_language(frame(spark, [(1, "a b")]), one).first()["lang_pred"] == "en"
    assert identify_language(frame(spark, []), one).count() == 0
