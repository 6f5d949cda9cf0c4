"""WARC archives written, indexed and read back."""

from __future__ import annotations

import hashlib

import pytest

from outagewise.llm.captures import CaptureIndex, read_records, url_key, write_archives

# Made-up pages: shared payloads, odd URLs and many captures of one URL.
PAGES = [
    (1, "https://www.example.org/a?b=1#c", "long page " * 200),
    (5, "http://example.org/b", "long page " * 200),
    (3, None, "long page " * 200),
    (4, "no scheme", None),
    (-7, "http://É.example/ü\nx", "short"),
    (8, "http://other.example/", "short"),
    (9, "HTTP://Other.Example/", "\r\n\r\nWARC/1.1\r\n" * 100),
    *[(100 + i, "http://busy.example/", f"page {i}") for i in range(40)],
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives"))
    pages = spark.createDataFrame([*PAGES, (None, "x", "y")], "page_id long, url string, html string")
    return pages, folder, CaptureIndex(write_archives(pages.repartition(3), folder), block_captures=7)


def test_every_page_is_found_and_read_back(archive):
    pages, folder, index = archive
    records = {r.page_id: r for r in read_records(index.locate(pages.union(pages)), folder).collect()}
    assert len(records) == len(PAGES) and len(index.directory) > 5
    for page_id, _, html in PAGES:
        payload, r = (html or "").encode(), records[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        refers_to = 5 if page_id in (1, 3) else None
        assert (r.record_type, r.refers_to) == ("revisit" if refers_to else "response", refers_to)
        assert r.payload == (None if refers_to else payload)


def test_unknown_captures_give_no_row(spark, archive):
    _, _, index = archive
    wanted = spark.createDataFrame([("http://a.example/", 1), ("http://busy.example/", 99), (None, 4)], "url string, page_id long")
    assert index.locate(wanted).count() == 0


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = CaptureIndex(write_archives(pages, str(tmp_path)))
    assert read_records(index.locate(pages), str(tmp_path)).count() == 0


def test_url_keys_put_a_site_together():
    assert url_key("https://www.Example.org/a?b://c") == "org,example,www)/a?b://c"
    assert (url_key(None), url_key("plain")) == ("", "plain")
