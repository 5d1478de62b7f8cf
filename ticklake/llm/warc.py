"""Content-addressed web archive: WARC record headers in one table, each distinct payload once in another."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklake.llm.staging import staged

_BASE32HEX, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: "


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as WARC headers write it: each 5 bytes give 8 letters."""
    digits = F.sha1(payload)
    return F.concat(*[F.translate(F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0"), _BASE32HEX, _BASE32) for i in range(4)])


def write_archive(pages: DataFrame, path: str, date: str, least_bytes: int = 0) -> None:
    """Archive one WARC record per page under ``path``, as the tables ``headers`` and ``payloads``.

    A payload is the page's html in UTF-8 (null: empty). Of pages with equal
    payloads of ``least_bytes`` or more, that with the largest ``page_id`` is a
    response and the others revisit it; smaller ones are all responses. A
    payload is stored once under its SHA-256. ``date`` is the capture time for
    the headers. Rows that repeat an id and a payload give equal records; a
    null id is written as ``null`` and is a response only where all ids of its
    payload are null. Line breaks in a url are percent-encoded.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    found = staged(pages.select("page_id", "url", F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("length"),
                                sha1_base32(payload).alias("sha1")), "warc-digests")
    firsts = staged(found.groupBy("digest").agg(F.max("page_id").alias("first_id")), "warc-responses")
    known = found.join(firsts, "digest")
    revisit = (F.col("length") >= least_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    uri = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("null")), F.lit(">"))
    http = F.concat(F.lit(_HTTP), F.col("length").cast("string"), F.lit("\r\n\r\n"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), uri(F.col("page_id")), F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("sha1"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: "),
                                 uri(F.col("first_id")))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        (F.length(http) + F.when(revisit, 0).otherwise(F.col("length"))).cast("string"), F.lit("\r\n\r\n"), http)
    known.select("digest", header.alias("header")).write.parquet(f"{path}/headers")
    (pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload"))
     .dropDuplicates(["digest"]).write.parquet(f"{path}/payloads"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Records of an archive: ``header``, and the full ``payload`` with its ``length`` and ``sha1``, also for revisits.

    Every payload is checked against the digest it is stored under; a damaged
    or missing one fails the read.
    """
    intact = F.sha2("payload", 256) == F.col("digest")
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads").select(
        "digest", F.when(intact, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("payload"))
    stored = stored.select("digest", "payload", F.octet_length("payload").cast("long").alias("length"), sha1_base32(F.col("payload")).alias("sha1"))
    headers = spark.read.schema("digest string, header string").parquet(f"{path}/headers").withColumnRenamed("digest", "named")
    return headers.join(stored, F.col("named") == F.col("digest"), "left").select(
        "header", "payload", F.coalesce("length", F.raise_error(F.concat(F.lit("missing payload "), "named")).cast("long")).alias("length"), "sha1")


def warc_records(archive: DataFrame) -> DataFrame:
    """The original record of each archived page, as ``record`` bytes: its header, then a response's payload."""
    body = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return archive.select(F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))


def archived_pages(archive: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` as the archived headers and payloads tell them."""
    def page(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: <urn:page:(-?\d+)>", 1).try_cast("long")

    kind = F.regexp_extract("header", r"\r\nWARC-Type: (\w+)", 1)
    return archive.select(page("WARC-Record-ID").alias("page_id"), F.col("length").alias("payload_bytes"),
                          F.col("sha1").alias("payload_digest"), kind.alias("record_type"), page("WARC-Refers-To").alias("refers_to"))
