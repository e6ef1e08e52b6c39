"""The collection-file source reads id ranges on executors and applies the cursor."""

from __future__ import annotations

import sqlite3

from recallkit.sources.sqlite_collection import scan_sqlite_collection


def _collection(path):
    # A made-up collection file with the three tables the load reads.
    con = sqlite3.connect(path)
    con.execute("CREATE TABLE revlog (id INTEGER PRIMARY KEY, cid INTEGER, usn INTEGER, ease INTEGER,"
                " ivl INTEGER, lastIvl INTEGER, factor INTEGER, time INTEGER, type INTEGER)")
    con.execute('CREATE TABLE cards (id INTEGER PRIMARY KEY, nid INTEGER, mod INTEGER, type INTEGER,'
                ' due INTEGER, ivl INTEGER, factor INTEGER, reps INTEGER, lapses INTEGER, "left" INTEGER)')
    con.execute("CREATE TABLE notes (id INTEGER PRIMARY KEY, mod INTEGER, flds TEXT)")
    con.executemany("INSERT INTO revlog VALUES (?,?,?,?,?,?,?,?,?)",
                    [(1700000000000 + i * 1000, 10 + i % 3, -1, 1 + i % 4, i - 5, None, 2500, 900, i % 3)
                     for i in range(50)])
    con.executemany("INSERT INTO cards VALUES (?,?,?,?,?,?,?,?,?,?)",
                    [(i, 100 + i, 1000 + i, 2, None, -60, 2500, i, 0, 1001) for i in range(20)])
    con.executemany("INSERT INTO notes VALUES (?,?,?)",
                    [(100 + i, 1000 + i, f"casa{i}\x1fhouse\x1f") for i in range(20)] + [(200, 5, None)])
    con.commit()
    con.close()


def test_reads_all_rows_in_ranges(spark, tmp_path):
    path = str(tmp_path / "collection.db")
    _collection(path)
    reviews = scan_sqlite_collection(spark, path, "revlog", partitions=4)
    assert reviews.rdd.getNumPartitions() == 4
    rows = reviews.collect()
    assert len(rows) == 50 and reviews.columns == ["id", "cid", "ease", "ivl", "lastIvl", "time", "type"]
    assert sum(r.lastIvl is None for r in rows) == 50


def test_cursor_option(spark, tmp_path):
    path = str(tmp_path / "collection.db")
    _collection(path)
    newer = scan_sqlite_collection(spark, path, "revlog", since=1700000000000 + 39_000)
    assert sorted(r.id for r in newer.collect()) == [1700000000000 + i * 1000 for i in range(40, 50)]
    cards = scan_sqlite_collection(spark, path, "cards", since=1015)
    assert sorted(r.id for r in cards.collect()) == [16, 17, 18, 19]
    notes = scan_sqlite_collection(spark, path, "notes")
    assert notes.count() == 21 and notes.where("flds IS NULL").count() == 1
