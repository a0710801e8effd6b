"""Archives of made-up pages, written, rewritten and read back."""

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from rentlens.llm import warc
from rentlens.sources.storage import fresh_dir

LONG = "<p>made-up page</p>" * 100
# A page that quotes an archive, as a trap for readers that look for record starts.
QUOTING = "before\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.after" * 20


def archived(spark, rows, **options):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string, size string").repartition(3)
    streams, folder = fresh_dir(spark, "streams"), fresh_dir(spark, "archives")
    warc.write_archives(warc.page_records(pages), streams)
    index = warc.normalise(spark, streams, folder, **options)
    records = warc.read_records(index)
    return index, records.withColumns({c: warc.page_of(c) for c in ("record_id", "refers_to")}).collect()


@pytest.mark.parametrize("archive_bytes", [1, warc.ARCHIVE_BYTES])
def test_pages_come_back_as_responses_and_revisits(spark, archive_bytes):
    texts = {1: LONG, 2: LONG, 5: LONG, 3: "short", 4: "short", 6: None, 7: "", 8: QUOTING, 9: QUOTING + "é😀", 10: "\r\n\r\n", 11: "x" * 3_000_000}
    rows = [(i, f"http://example.org/{i}\r\nX: y", t, "d", "s") for i, t in texts.items()]
    _, found = archived(spark, rows, archive_bytes=archive_bytes)
    assert len(found) == len(rows)
    for row in found:
        payload = (texts[int(row.record_id)] or "").encode()
        copy = row.record_id in ("1", "2")
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "5") if copy else ("response", None))


def test_every_index_entry_is_a_gzip_member_with_one_record(spark):
    index, _ = archived(spark, [(i, None, f"{LONG}{i % 4}", None, None) for i in range(12)])
    assert index.count() == 12
    for row in index.collect():
        with open(row.archive.removeprefix("file:"), "rb") as file:
            file.seek(row.offset)
            record = gzip.decompress(file.read(row.length)).decode()
        assert record.startswith("WARC/1.0\r\n") and record.endswith("\r\n\r\n")
        assert f"WARC-Record-ID: {row.record_id}\r\n" in record and record.count("WARC-Type") == 1
        header, _, block = record.removesuffix("\r\n\r\n").partition("\r\n\r\n")
        assert f"Content-Length: {len(block.encode())}" in header


def test_rows_without_id_and_repeated_rows(spark):
    _, found = archived(spark, [(None, None, LONG, None, None), (3, "u", LONG, None, None), (3, "u", LONG, None, None)])
    assert sorted((r.record_id or "", r.record_type, r.refers_to) for r in found) == [("", "revisit", "3"), ("3", "response", None), ("3", "response", None)]
    _, found = archived(spark, [(None, None, LONG, None, None)] * 2)
    assert [(r.record_id, r.record_type) for r in found] == [(None, "response")] * 2


def test_no_pages(spark):
    index, found = archived(spark, [])
    assert found == [] and index.count() == 0


def test_foreign_archives_of_one_stream(spark, tmp_path):
    record = "WARC/1.1\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:x:{}>\r\nContent-Length: {}\r\n\r\n{}\r\n\r\n"
    bodies = ["software: test", "HTTP/1.1 200 OK\r\n\r\nbody", ""]
    text = "".join(record.format(t, i, len(b), b) for i, (t, b) in enumerate(zip(["warcinfo", "response", "metadata"], bodies)))
    (tmp_path / "crawl.warc.gz").write_bytes(gzip.compress(text.encode()))
    index = warc.normalise(spark, str(tmp_path / "crawl.warc.gz"), fresh_dir(spark, "archives"))
    assert [r.record_type for r in index.orderBy("offset").collect()] == ["warcinfo", "response", "metadata"]
    response = warc.read_records(index).where(F.col("record_type") == "response").first()
    assert response.payload_digest == hashlib.sha1(b"body").hexdigest()
