"""Archives: what is written comes back, through the index and by byte range."""

import gzip
import hashlib

from leadmill.llm import warc
from leadmill.session import scratch_path


def test_round_trip(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 200
    # Made-up pages: an empty one, one that looks like a record, and shared payloads.
    pages = [(1, "http://a/", long), (2, None, long), (7, "http://b/\r\nX: y", long), (3, "", None), (4, "u", "short"), (5, "u", "short"),
             (6, "u", "\n\r\n"), (8, "u", "z" * 1000), (9, "u", "z" * 999), (10, "u", "z" * 999), (11, "u", "q" * 3_000_000)]
    folder = scratch_path(spark, "test-archives")
    archives = warc.write(spark.createDataFrame([(*p, 0, "x") for p in pages], "page_id long, url string, html string, bytes int, record string"), folder)
    listed = warc.index(archives)
    assert listed.count() == len(pages) == warc.index(warc.archives_in(spark, folder)).count()
    found = {int(r.record_id[10:-1]): r for r in warc.read(listed).collect()}
    assert sorted(found) == sorted(p[0] for p in pages)
    for page_id, url, html in pages:
        r, body = found[page_id], (html or "").encode()
        shared = html == long and page_id != 7
        assert r.record_type == ("revisit" if shared else "response")
        assert r.refers_to == ("<urn:page:7>" if shared else None)
        assert r.payload == (None if shared else body) and r.payload_bytes == len(body)
        assert r.digest == "sha1:" + hashlib.sha1(body).hexdigest()
        assert r.url == (url if url is None else url.replace("\r", "%0D").replace("\n", "%0A"))
    some = warc.read(listed.where("record_id in ('<urn:page:4>', '<urn:page:11>')")).collect()
    assert sorted(len(r.payload) for r in some) == [5, 3_000_000]


def test_empty_table(spark):
    folder = scratch_path(spark, "test-archives")
    archives = warc.write(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert warc.read(warc.index(archives)).collect() == []


def test_repeated_rows_and_null_ids(spark):
    long = "same " * 300
    pages = spark.createDataFrame([(5, "u", long), (5, "u", long), (1, "v", long), (None, "w", long), (None, None, None)], "page_id long, url string, html string")
    found = warc.read(warc.index(warc.write(pages, scratch_path(spark, "test-archives")))).collect()
    assert sorted((r.record_id, r.record_type, r.payload_bytes) for r in found) == [
        ("<urn:page:1>", "revisit", 1500), ("<urn:page:5>", "response", 1500), ("<urn:page:5>", "response", 1500),
        ("<urn:page:>", "response", 0), ("<urn:page:>", "revisit", 1500)]


def test_archives_of_other_software(spark, tmp_path):
    # Made-up records: the lengths end them, whatever they contain.
    records = [f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <{i}>\r\nContent-Length: {19 + n}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n".encode()
               + bytes([65 + i]) * n + b"\r\n\r\n" for i, n in enumerate([0, 7, 3_000_000, 1])]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "zipped.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    found = warc.read(warc.index(warc.archives_in(spark, str(tmp_path)))).collect()
    assert sorted((r.record_id, r.payload_bytes, r.payload[:1]) for r in found) == sorted(
        [("<0>", 0, b""), ("<1>", 7, b"B"), ("<2>", 3_000_000, b"C"), ("<3>", 1, b"D")] * 2)


def test_neighbouring_ranges_are_read_at_once():
    far = warc.GAP_BYTES + 1
    assert list(warc.coalesced(iter([(0, 10), (14, 5), (19 + far, 1), (20 + far, warc.READ_BYTES)]))) == [
        (0, 19, 2), (19 + far, 1, 1), (20 + far, warc.READ_BYTES, 1)]
