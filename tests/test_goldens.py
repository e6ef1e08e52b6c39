"""Hand-derived cases for units, cleaning, the cascade, the report and incremental loads."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from recallkit.functions import text as T
from recallkit.functions import units as U
from recallkit.operators import language as L
from recallkit.operators import report as R
from recallkit.schemas import CARD_VERSIONS, RAW_CARDS
from recallkit.sources.warehouse import Warehouse
from recallkit.plans import daily_load
from recallkit.operators import marks as mk
from recallkit.operators.normalize import transform_cards

CLEANING = [
    ("<b>Ciao</b>!", "ciao"), ("L'acqua", "l'acqua"), ("guarda-chuva", "guarda-chuva"),
    ("- Olá -", "- olá -"), ("Żółć [sound:z.mp3]", "żółć "), ("casa (f.)", "casa "),
    ("a&NBSP;b", "a b"), ("a\nb", "a b"), ("uno<br>due", "unodue"), ("a!b", "a!b"),
    ("a!!b", "ab"), ("3.14", "."), ("a (b (c) d) e", "a  d e"), ("a &amp; b", "a amp b"),
    ("snake_case2", "snake_case"), ("x² ½", "x² ½"), ("café", "cafe"), ("a(b\rc)d", "ad"),
    ("(a[b)c]d", "ad"), ("123", ""),
]


def test_cleaning(spark):
    df = spark.createDataFrame(CLEANING, "raw string, expected string")
    got = df.select("expected", T.clean_text("raw").alias("cleaned")).collect()
    assert [r.cleaned for r in got] == [r.expected for r in got]


def test_word_count_and_usable(spark):
    rows = [("", 0, False), (" a ", 1, False), ("ab", 1, True), ("\ta  b c ", 3, True)]
    df = spark.createDataFrame(rows, "t string, n int, u boolean")
    got = df.select("n", "u", T.word_count("t").alias("wc"), T.is_usable("t").alias("ok")).collect()
    assert all(r.n == r.wc and r.u == r.ok for r in got)


def test_split_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a\x1f",), ("",), ("a",)], "f string")
    got = [r[0] for r in df.select(T.split_fields("f")).collect()]
    assert got == [["a", ""], [""], ["a"]]


def test_units(spark):
    df = spark.createDataFrame([(-600, 2001, 1700000000123, 1234), (0, 1000, 0, 60000),
                                (1, 3, 0, 0), (24856, -1, 0, 0)], "ivl long, l int, ms long, t long")
    got = df.select(U.interval_seconds("ivl").alias("s"), U.reps_left("l").alias("r"),
                    U.review_timestamp("ms").alias("ts"), U.answer_seconds("t").alias("a")).collect()
    assert [r.s for r in got] == [600, 0, 86400, 2147558400]
    assert [r.r for r in got] == [1, 0, 3, 999]
    assert got[0].ts == dt.datetime(2023, 11, 14, 22, 13, 20, 123000)
    assert got[0].a == Decimal("1.234") and got[1].a == Decimal("60.000")


class LookupDetectors:
    """Stub detectors that look up the stripped cleaned text in fixed tables."""

    PRIMARY = {"ciao": "it", "casa": "it", "vado a casa": "it", "io vado a casa": "it", "olá": "pt"}
    FALLBACK = {"kot": "pl"}

    def __init__(self, spark):
        rows = [(k, v, None) for k, v in self.PRIMARY.items()] + [(k, None, v) for k, v in self.FALLBACK.items()]
        self.table = spark.createDataFrame(rows, "key string, p string, f string")

    def label(self, texts, text_col):
        keyed = texts.select(text_col).distinct().withColumn("key", T.strip_whitespace(text_col))
        joined = keyed.join(self.table, "key", "left")
        return joined.select(text_col, F.coalesce("p", F.lit("en")).alias("primary"),
                             F.coalesce("f", F.lit("en")).alias("fallback"))


CASCADE = [
    (None, "NULL", "NULL"),
    (["ciao"], "NULL", "NULL"),
    (["ciao", "hello"], "it", "ciao"),
    (["hello", "ciao"], "NULL", "NULL"),
    (["hello", "ciao", ""], "it", "ciao"),
    (["hello", "hello", "ciao", "x"], "NULL", "NULL"),
    (["kot", "hello"], "pl", "kot"),
    (["kot", "olá", ""], "pt", "olá"),
    (["io vado a casa", "ciao", ""], "it", "NULL"),
    (["vado a casa", ""], "it", "vado a casa"),
    (["[sound:a.mp3]", "<b>Ciao</b>!", ""], "it", "ciao"),
    (["Casa (f.)", ""], "it", "casa "),
]


def test_cascade(spark):
    rows = [(i, None if f is None else "\x1f".join(f)) for i, (f, _, _) in enumerate(CASCADE)]
    notes = spark.createDataFrame(rows, "note_id long, flds string")
    got = {r.note_id: (r.language, r.word) for r in L.detect_cascade(notes, LookupDetectors(spark)).collect()}
    assert got == {i: (lang, word) for i, (_, lang, word) in enumerate(CASCADE)}


def _fixture_staging(spark):
    reviews = spark.createDataFrame(
        [(1700000000000, 10, 1), (1700000059999, 11, 3), (1700000179999, 10, 4), (1700086579999, 10, 2),
         (1700000300000, 20, 3), (1700000400000, 30, 2), (1700000500000, 77, 2)],
        "id long, card_id long, ease short",
    ).select("id", "card_id", "ease", F.lit(0).cast("long").alias("ivl"),
             F.lit(0).cast("decimal(19,3)").alias("time"), F.lit(1).cast("short").alias("type"),
             U.review_timestamp("id").alias("review_date"))
    cards = spark.createDataFrame([(10, 100), (11, 100), (20, 200), (30, 999)], "id long, note_id long")
    notes = spark.createDataFrame([(100, "w1", "it"), (200, "w2", "pt")], "id long, word string, language string")
    return R.stage_reviews(reviews, R.card_note_dimension(cards, notes))


def test_report_fixture(spark):
    staged = _fixture_staging(spark)
    assert staged.count() == 7
    rows = {r.review_id: r for r in R.review_report(staged).collect()}
    expected = {
        1700000000000: (100, 4, 1, 0.0, 1, -9, 0, 1),
        1700000059999: (100, 4, 2, 1 / 3, 1, 2, 2, 1),
        1700000179999: (100, 4, 3, 2 / 3, 3, 1, 3, 1),
        1700086579999: (100, 4, 4, 1.0, 1441, -2, 1, 1),
        1700000300000: (200, 1, 1, 0.0, 1, -7, 0, 3),
    }
    got = {
        k: (r.note_id, r.total_note_reviews, r.review_rank_for_note,
            round(r.review_rank_for_note_percentile, 12), r.minutes_since_last_review,
            r.ease_difference_from_last, r.ease_difference_from_first, r.first_ease)
        for k, r in rows.items()
    }
    assert got == {k: (*v[:3], round(v[3], 12), *v[4:]) for k, v in expected.items()}


def _card_rows(spark, rows, day):
    exported = dt.datetime.combine(day, dt.time(3, 0), tzinfo=dt.timezone.utc)
    full = [(i, 1, 1, 0, m, 0, 0, 0, 0, 0, 0, reps, 0, 0, exported) for i, m, reps in rows]
    return spark.createDataFrame(full, CARD_VERSIONS)


def test_incremental_card_runs(spark, tmp_path):
    """Successive daily runs over cards, written as (id, mod, reps); the mark starts at 0."""
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.init_tables()
    wh.write_marks(mk.seed_marks(spark.createDataFrame([], "table_name string, last_processed long")))
    day = dt.date(2024, 1, 1)

    def run(rows):
        source = _card_rows(spark, rows, day) if rows else spark.createDataFrame([], CARD_VERSIONS)
        out = daily_load.run_version_load(wh, source, "cards", "raw_cards", transform_cards)
        mark = daily_load.start_mark(wh.read_marks(), "cards")
        return sorted((r.id, r.modif_date, r.reps) for r in out.collect()), mark

    assert run([]) == ([], 0)
    assert run([(1, 100, 1), (2, 200, 1)]) == ([(1, 100, 1), (2, 200, 1)], 200)
    assert run([(1, 100, 1), (2, 200, 1)]) == ([(1, 100, 1), (2, 200, 1)], 200)
    assert run([(1, 300, 2), (2, 200, 9), (3, 150, 1)]) == ([(1, 300, 2), (2, 200, 1)], 300)
    assert run([(1, 400, None)]) == ([(1, 400, None), (2, 200, 1)], 400)
    reset = wh.read_marks().select("table_name", F.lit(0).cast("long").alias("last_processed"))
    wh.write_marks(reset)
    assert run([(1, 400, None)]) == ([(1, 400, None), (2, 200, 1)], 400)
    assert wh.read("raw_cards").schema == RAW_CARDS
