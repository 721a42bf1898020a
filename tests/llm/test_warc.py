"""Archives written and read back, over pages made up for the test."""

import base64
import hashlib

from floorcast.llm import warc
from floorcast.session import new_work_dir

ROWS = [(i, f"https://www.site{i % 7}.example.org/p/{i % 50}?q={i}", f"<p>{i % 90}</p>") for i in range(1500)]
ROWS += [(2000 + i, "http://one.example.com/same", f"<b>{i}</b>") for i in range(900)]  # one URL over many blocks
ROWS += [(4000, None, "x"), (4001, "not a url\r\nX: y", None), (4002, "http://A.example.com:80", ""),
         (4003, "http://big.example.com/", "é\r\n\r\n" * 50000), (4004, "mailto:x@example.com", "WARC/1.1\r\n\r\n")]
SCHEMA = "page_id long, url string, html string, sha1 string"


def test_round_trip(spark):
    pages = spark.createDataFrame([(*r, "other") for r in ROWS], SCHEMA)
    folder = new_work_dir(spark, "t")
    archives = warc.write_archives(pages, folder)
    assert archives.count() > 1
    keys = pages.select(warc.url_key("url").alias("url_key")).distinct()
    got = {r.page_id: r for r in warc.find_captures(archives, folder, keys).collect()}
    newest = {}
    for i, _, html in ROWS:
        newest[html or ""] = max(i, newest.get(html or "", 0))
    assert len(got) == len(ROWS)
    for i, _, html in ROWS:
        data, r = (html or "").encode(), got[i]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        stays = newest[html or ""] == i
        assert (r.record_type, r.refers_to) == (("response", None) if stays else ("revisit", newest[html or ""]))
        assert r.payload == (data if stays else None)


def test_lookup_of_some_keys(spark):
    pages = spark.createDataFrame([(*r, None) for r in ROWS], SCHEMA)
    folder = new_work_dir(spark, "t")
    archives = warc.write_archives(pages, folder, revisit_from=1 << 20)
    keys = spark.createDataFrame([("com,example,one)/same",), ("org,example,site3,www)/p/3?q=3",), ("zz)/",)], "url_key string")
    got = warc.find_captures(archives, folder, keys).collect()
    assert sorted(r.page_id for r in got) == [3, *range(2000, 2900)]
    assert {r.record_type for r in got} == {"response"}


def test_empty_table(spark):
    pages = spark.createDataFrame([], SCHEMA)
    folder = new_work_dir(spark, "t")
    archives = warc.write_archives(pages, folder)
    assert warc.find_captures(archives, folder, pages.select(warc.url_key("url").alias("url_key"))).count() == 0


def test_pages_without_an_id(spark):
    rows = [(None, "http://a.example.org/", "same", None), (7, "http://b.example.org/", "same", None),
            ((1 << 60) + 1, "http://c.example.org/", "own", None), (None, "http://c.example.org/", "alone", None)]
    pages = spark.createDataFrame(rows, SCHEMA)
    folder = new_work_dir(spark, "t")
    archives = warc.write_archives(pages, folder)
    got = warc.find_captures(archives, folder, pages.select(warc.url_key("url").alias("url_key")).distinct()).collect()
    assert {(r.page_id, r.record_type, r.refers_to, bytes(r.payload or b"")) for r in got} == {
        (None, "revisit", 7, b""), (7, "response", None, b"same"), ((1 << 60) + 1, "response", None, b"own"),
        (None, "response", None, b"alone")}
