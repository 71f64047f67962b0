"""Web archives (WARC 1.1): writing fetched pages and assembling captures from the records.

A page becomes a request, a response or revisit, and a metadata record.  The
request and the metadata name the response in WARC-Concurrent-To; reading joins
the three by it into one nested row per capture.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwatch.llm.storage import sized

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, type string, concurrent_to string, refers_to string, uri string, payload_digest string, payload_bytes long, payload binary, page_id long"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a text or bytes in upper-case base32, as archives write digests."""
    digest = F.sha1(payload)
    # Ten hexadecimal digits are eight of base 32.
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Write a gzip-compressed archive file per partition of ``pages`` (page_id, url, html) to the new folder ``path``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the
    smallest page_id keeps its payload; the others are revisit records that
    refer to it.  A null html is an empty payload and a null url an empty
    address.  Rows that repeat both page_id and html keep their payload alike.
    Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), base32_sha1(html).alias("digest"))
    repeated = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest")
    repeated = repeated.agg(F.min("page_id").alias("first_id"), F.count("*").alias("pages")).where("pages > 1").select("digest", "first_id")
    pages = pages.join(sized(repeated, "repeated-payloads"), "digest", "left")

    own, first = _record_id("response", "page_id"), _record_id("response", "first_id")
    revisit = F.coalesce(F.col("page_id") != F.col("first_id"), F.lit(False))
    uri = ("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.octet_length("html").cast("string"), F.lit("\r\n\r\n"))
    digest = ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest"))
    response = F.when(revisit, _record("revisit", own, "application/http; msgtype=response", http, uri, digest, ("WARC-Profile", F.lit(PROFILE)), ("WARC-Refers-To", first)))
    response = response.otherwise(_record("response", own, "application/http; msgtype=response", F.concat(http, "html"), uri, digest))
    request = _record("request", _record_id("request", "page_id"), "application/http; msgtype=request", F.lit("GET / HTTP/1.1\r\n\r\n"), uri, ("WARC-Concurrent-To", own))
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    metadata = _record("metadata", _record_id("metadata", "page_id"), "application/warc-fields", fields, uri, ("WARC-Concurrent-To", own))
    # The writer ends each row with the line feed that the last record still lacks.
    rows = pages.select(F.concat(request, F.lit("\n"), response, F.lit("\n"), metadata))
    rows.write.option("lineSep", "\n").option("compression", "gzip").text(path)


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """One row per capture in the archive files under ``path``.

    capture_id, page_id, request (record_id, uri), response (record_id, type,
    uri, payload_digest, payload_bytes, payload, refers_to), metadata
    (record_id) and refers_to_page (the page whose payload a revisit repeats).
    A revisit has the digest and length of the payload it refers to and no
    payload.  Requests and metadata without a response form captures without
    one; a record that is stored twice joins once.  An empty folder gives no rows.
    """
    lines = spark.read.schema("value string").option("lineSep", "\n").text(path)
    records = lines.select(F.col("value").cast("binary").alias("line")).mapInArrow(_parse, RECORD)
    answers = records.where("type in ('response', 'revisit')").select(
        F.col("record_id").alias("capture_id"), F.struct("record_id", "type", "uri", "payload_digest", "payload_bytes", "payload", "refers_to").alias("response")
    )
    # What was recorded with a response is gathered in one pass over the archives; a record that names none is on its own.
    is_request, is_metadata = F.col("type") == "request", F.col("type") == "metadata"
    others = records.where(is_request | is_metadata).groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id")).agg(
        F.first(F.when(is_request, F.struct("record_id", "uri")), ignorenulls=True).alias("request"),
        F.first(F.when(is_metadata, F.struct("record_id")), ignorenulls=True).alias("metadata"),
        F.first(F.when(is_metadata, F.col("page_id")), ignorenulls=True).alias("page_id"),
    )
    captures = answers.join(others, "capture_id", "full")
    pages = others.select(F.col("capture_id").alias("first"), F.col("page_id").alias("refers_to_page"))
    return captures.join(pages, F.col("response.refers_to") == F.col("first"), "left").drop("first")


def _record_id(kind: str, page: str) -> Column:
    """A record's address, derived from its kind, page and payload."""
    digits = F.md5(F.concat_ws("/", F.lit(kind), F.col(page).cast("string"), F.col("digest")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _record(kind: str, record_id: Column, content: str, block: Column, *fields: tuple[str, Column]) -> Column:
    """A record without its very last line feed."""
    fields = (
        ("WARC-Record-ID", record_id),
        ("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        *fields,
        ("Content-Type", F.lit(content)),
        ("Content-Length", F.octet_length(block).cast("string")),
    )
    lines = [part for name, value in fields for part in (F.lit(f"{name}: "), value, F.lit("\r\n"))]
    return F.concat(F.lit(f"WARC/1.1\r\nWARC-Type: {kind}\r\n"), *lines, F.lit("\r\n"), block, F.lit("\r\n\r"))


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from the lines of whole archive files; a record may span batches."""
    names = [part.split()[0] for part in RECORD.split(", ")]
    types = [pa.string()] * 6 + [pa.int64(), pa.binary(), pa.int64()]
    rest, needed = bytearray(), 0
    for batch in batches:
        for line in batch["line"].to_pylist():
            rest += line
            rest += b"\n"
        if len(rest) < needed:
            continue
        at, rows = 0, []
        while (end := rest.find(b"\r\n\r\n", at)) >= 0:
            fields = _fields(bytes(rest[at:end]))
            start, length = end + 4, int(fields.get("content-length", 0))
            if len(rest) < (needed := start + length + 4):
                needed -= at
                break
            rows.append(_row(fields, bytes(rest[start : start + length])))
            at, needed = start + length + 4, 0
        del rest[:at]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    kind, payload, size, page = fields.get("warc-type"), None, None, None
    digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    if kind in ("response", "revisit"):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        if kind == "revisit":
            size, payload = int(_fields(head).get("content-length", 0)), None
        else:
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    elif kind == "metadata":
        page = _fields(b"\r\n" + block).get("page-id")
    names = ("warc-record-id", "warc-type", "warc-concurrent-to", "warc-refers-to", "warc-target-uri")
    return (*(fields.get(n) for n in names), digest, size, payload, int(page) if page else None)
