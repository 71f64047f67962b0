from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

from tagwatch.llm import web_archive

#: Made-up pages, some of which imitate the archive format.
PAGES = [
    (3, "http://a.example/1", "<p>same</p>"),
    (1, "http://a.example/2", "<p>same</p>"),
    (2, None, "<p>same</p>"),
    (4, "http://a.example/ü x\r\ny", "line\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"),
    (5, "http://b.example", None),
    (6, "http://b.example", ""),
    (7, "", "é日\U0001f600\x00\n\r" * 50_000),
]


def pages(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], "page_id long, url string, html string, digest string, first_id int")


def test_round_trip(spark, tmp_path):
    path = str(tmp_path / "archive")
    web_archive.write_archives(pages(spark, PAGES).repartition(3), path)
    found = {r.page_id: r for r in web_archive.read_captures(spark, path).collect()}
    assert len(found) == len(PAGES)
    first = {"<p>same</p>": 1, "": 5}
    for page_id, _, html in PAGES:
        payload, row = (html or "").encode(), found[page_id]
        kept = first.get(html or "", page_id)
        assert row.response.payload_bytes == len(payload)
        assert row.response.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.response.type, row.refers_to_page) == (("response", None) if kept == page_id else ("revisit", kept))
        assert row.response.payload == (payload if kept == page_id else None)
        assert row.request.record_id and row.metadata.record_id


def test_small_payloads_are_always_stored(spark, tmp_path):
    path = str(tmp_path / "archive")
    web_archive.write_archives(pages(spark, PAGES), path, min_revisit_bytes=100)
    assert {r.response.type for r in web_archive.read_captures(spark, path).collect()} == {"response"}


def test_records_without_partners_are_kept(spark, tmp_path):
    def record(kind: str, number: int, *fields: str) -> str:
        return "\r\n".join(["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{number}>", *fields, "Content-Length: 0", "", "", "", ""])

    text = record("warcinfo", 0) + record("request", 1, "WARC-Concurrent-To: <9>") + record("response", 2)
    (Path(tmp_path) / "one.warc.gz").write_bytes(gzip.compress(text.encode()))
    found = {r.capture_id: r for r in web_archive.read_captures(spark, str(tmp_path)).collect()}
    assert set(found) == {"<9>", "<2>"} and found["<9>"].response is None and found["<2>"].request is None


def test_empty_table_and_repeated_row(spark, tmp_path):
    web_archive.write_archives(pages(spark, []), str(tmp_path / "none"))
    assert web_archive.read_captures(spark, str(tmp_path / "none")).count() == 0
    web_archive.write_archives(pages(spark, PAGES[:1] * 2), str(tmp_path / "twice"))
    assert [r.page_id for r in web_archive.read_captures(spark, str(tmp_path / "twice")).collect()] == [3, 3]
