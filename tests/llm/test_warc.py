import gzip
import hashlib
import io

import pytest

from playmart.llm.warc import read_records, read_warc, write_warc

LONG = "<p>é" * 400
PAGES = [
    (1, "http://a.example/\r\nX: y", LONG), (2, "http://b.example/", LONG), (3, None, LONG), (4, "http://c.example/", "short"),
    (5, "http://d.example/", "short"), (6, "http://e.example/", None), (7, "http://f.example/", "WARC/1.1\r\n\r\n" * 200),
    (None, "http://g.example/", LONG), (4, "http://c.example/", "short"),
]


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_pages_are_read_back(spark, tmp_path, compression):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as n", "2 as payload")
    write_warc(pages, str(tmp_path / "a"), compression=compression)
    rows = read_warc(spark, str(tmp_path / "a")).collect()
    assert len(rows) == len(PAGES)
    by_id = {r.record_id: r for r in rows}
    for key, url, html in PAGES:
        row = by_id[None if key is None else f"urn:page:{key}"]
        payload = (html or "").encode()
        assert (row.payload_length, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if html == LONG and key != 3:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("revisit", "urn:page:3", b"")
        else:
            assert (row.record_type, row.refers_to, bytes(row.payload)) == ("response", None, payload)
    assert by_id["urn:page:1"].target_uri == "http://a.example/%0D%0AX:%20y"


def test_filters_on_headers_reach_the_reader(spark, tmp_path):
    write_warc(spark.createDataFrame(PAGES, "page_id long, url string, html string"), str(tmp_path / "a"))
    records = read_warc(spark, str(tmp_path / "a"), "record_id string, record_type string, payload binary")
    found = records.where("record_type = 'response' and record_id in ('urn:page:4', 'urn:page:6', 'urn:page:1')")
    assert sorted(r.record_id for r in found.collect()) == ["urn:page:4", "urn:page:4", "urn:page:6"]
    assert "Filter (" not in found._jdf.queryExecution().executedPlan().toString()


def test_unwanted_payloads_are_skipped_unread():
    class Watched(io.BytesIO):
        taken = 0

        def read(self, *size):
            data = super().read(*size)
            self.taken += len(data)
            return data

    record = b"WARC/1.0\r\nWARC-Type: %s\r\nContent-Length: 5000\r\n\r\n" + b"x" * 5000 + b"\r\n\r\n"
    file = Watched(record.replace(b"%s", b"metadata") + record.replace(b"%s", b"resource"))
    found = list(read_records(file, ["record_type", "payload"], lambda r: r["record_type"] == "resource"))
    assert [(r["record_type"], len(r["payload"])) for r in found] == [("resource", 5000)] and file.taken == 5000


def test_archives_of_others_and_empty_folders(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    (tmp_path / "CC.warc.gz").write_bytes(gzip.compress(record) + gzip.compress(record))
    (tmp_path / "notes.txt").write_text("not an archive")
    assert [bytes(r.payload) for r in read_warc(spark, str(tmp_path)).collect()] == [b"abcd"] * 2
    write_warc(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "b"))
    assert read_warc(spark, str(tmp_path / "b")).count() == 0
