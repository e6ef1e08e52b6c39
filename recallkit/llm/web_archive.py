"""A content-addressed web archive: WARC records whose payload bytes are stored once.

An archive is a folder with two Parquet tables. ``payloads`` holds each distinct payload
under its SHA-256 address. ``headers`` holds the exact header bytes of every record with
the address of its payload. Joining the two gives back the original records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.text import present

HEX_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_ID = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32: each 10 hexadecimal digits are 8 digits of base 32."""
    digest = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digest, 1 + 10 * k, 10), 16, 32), 8, "0") for k in range(4)]
    return F.translate(F.upper(F.concat(*parts)), HEX_DIGITS, BASE32_DIGITS)


def _lines(*fields: tuple[str, Column]) -> Column:
    return F.concat(*[F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")) for name, value in fields], F.lit("\r\n"))


def write_archive(
    pages: DataFrame, folder: str, captured_at: str, min_revisit_bytes: int = 0,
    key: str = "page_id", url: str = "url", html: str = "html",
) -> None:
    """Write one WARC record per page to a new archive folder.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, that with the
    smallest id becomes a response record and the others revisit it; smaller payloads are
    responses always. A null payload is empty. A page without an address gets its record id
    as target, and line breaks in an address are percent-encoded. Rows that repeat an id
    repeat its record.
    """
    body = present(pages[html])
    rows = pages.select(
        pages[key].alias("page"), pages[url].alias("url"), F.sha2(body, 256).alias("address"),
        F.octet_length(body).cast("long").alias("n_bytes"), base32_sha1(body).alias("sha1"),
    )
    # Grouping by the content itself keeps texts apart even if their digests were to collide,
    # and sends one copy per task however many pages share a payload.
    stored = pages.select(F.sha2(body, 256).alias("address"), body.alias("content")).groupBy("address", "content").agg(F.count("*").alias("n_pages"))
    stored.select("address", F.col("content").cast("binary").alias("payload"), "n_pages").write.parquet(f"{folder}/payloads")

    first = rows.groupBy("address").agg(F.min("page").alias("first"))
    rows = rows.join(first, "address").withColumn(
        "revisit", (F.col("page") != F.col("first")) & (F.col("n_bytes") >= min_revisit_bytes)
    )
    record_id = F.concat(F.lit(f"<{RECORD_ID}"), F.col("page").cast("string"), F.lit(">"))
    refers_to = F.concat(F.lit(f"WARC-Refers-To: <{RECORD_ID}"), F.col("first").cast("string"), F.lit(">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"))
    target = F.replace(F.replace(F.coalesce("url", F.substring(record_id, F.lit(2), F.length(record_id) - 2)), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _lines(("Content-Type", F.lit("text/html; charset=utf-8")), ("Content-Length", F.col("n_bytes"))))
    rows = rows.withColumn("record_id", F.coalesce(record_id, F.lit(f"<{RECORD_ID}unknown>"))).withColumn("http", http)
    warc = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response"), F.lit("\r\n"),
        F.when(F.col("revisit"), refers_to).otherwise(""),
        _lines(
            ("WARC-Record-ID", F.col("record_id")), ("WARC-Target-URI", F.coalesce(target, F.lit("about:blank"))), ("WARC-Date", F.lit(captured_at)),
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
            ("Content-Type", F.lit("application/http; msgtype=response")),
            ("Content-Length", F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("n_bytes"))),
        ),
    )
    rows.select(F.col("page").alias("record_key"), F.concat(warc, "http").cast("binary").alias("header"), "address").write.parquet(f"{folder}/headers")


def _field(name: str, value: str) -> Column:
    found = F.regexp_extract(F.col("header").cast("string"), rf"\r\n{name}: {value}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The original records of an archive, each payload verified against its address.

    Returns record_key, record_type, refers_to (the revisited record's key), payload_bytes,
    payload_digest (SHA-1, base32), payload and record, the record's bytes as in a WARC
    file. A payload that no longer matches its address raises an error.
    """
    payloads = spark.read.parquet(f"{folder}/payloads")
    intact = F.when(F.sha2("payload", 256) == F.col("address"), F.octet_length("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), "address")).cast("int")
    )
    payloads = payloads.select("address", "payload", intact.cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{folder}/headers").join(payloads, "address")
    kind = _field("WARC-Type", "([a-z]+)")
    return records.select(
        "record_key", "payload_bytes", "payload_digest", kind.alias("record_type"),
        _field("WARC-Refers-To", f"<{RECORD_ID}(-?[0-9]+)>").cast("long").alias("refers_to"), "payload",
        F.concat("header", F.when(kind == "response", F.col("payload")).otherwise(F.lit(b"")), F.lit(b"\r\n\r\n")).alias("record"),
    )
