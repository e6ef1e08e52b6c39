import base64
import hashlib
import uuid

import pytest

from recallkit.llm.web_archive import read_archive, write_archive


def archived(spark, tmp_path, pages, **options):
    folder = f"{tmp_path}/{uuid.uuid4().hex}"
    data = spark.createDataFrame([(*p, "x", "y") for p in pages], "page_id long, url string, html string, address string, payload string")
    write_archive(data, folder, captured_at="2024-01-01T00:00:00Z", **options)
    return folder, {r["record_key"]: r for r in read_archive(spark, folder).collect()}


PAGES = [(3, "http://a", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "http://b\r\nX: y", None), (7, "http://c", ""), (9, "http://d", "z" * 100_000)]


def test_records_are_complete_and_point_to_the_first_copy(spark, tmp_path):
    _, records = archived(spark, tmp_path, PAGES)
    first = {"<p>é</p>": 1, "": 2, "z" * 100_000: 9}
    for page, _, html in PAGES:
        body, r = (html or "").encode(), records[page]
        assert r["payload_bytes"] == len(body) and bytes(r["payload"]) == body
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
        source = first[html or ""]
        assert (r["record_type"], r["refers_to"]) == (("response", None) if source == page else ("revisit", source))
        head, block = bytes(r["record"]).split(b"\r\n\r\n", 1)
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and b"X" not in fields
        assert len(block) == int(fields[b"Content-Length"]) + 4 and block.endswith(b"\r\n\r\n")
        assert block[:-4].endswith(b"\r\n\r\n" + (body if source == page else b""))


def test_small_payloads_are_never_revisits(spark, tmp_path):
    _, records = archived(spark, tmp_path, PAGES, min_revisit_bytes=5)
    assert (records[7]["record_type"], records[3]["record_type"]) == ("response", "revisit")


def test_payloads_are_stored_once_and_verified(spark, tmp_path):
    folder, _ = archived(spark, tmp_path, PAGES)
    payloads = spark.read.parquet(f"{folder}/payloads")
    assert payloads.count() == 3
    # A deliberately damaged archive, made up for this test.
    payloads.selectExpr("address", "cast('wrong' as binary) payload", "n_pages").write.parquet(f"{folder}-damaged/payloads")
    spark.read.parquet(f"{folder}/headers").write.parquet(f"{folder}-damaged/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{folder}-damaged").collect()


def test_no_pages(spark, tmp_path):
    assert archived(spark, tmp_path, [])[1] == {}
