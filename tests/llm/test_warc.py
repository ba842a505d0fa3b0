"""Archives and their index: exact round trips, revisits and look-ups."""

from __future__ import annotations

import gzip
import hashlib

from pyarrow.fs import FileSystem
from pyspark.sql import functions as F

from riskflow.llm.warc import archive_pages, archived_pages, find_captures, read_captures, url_key, write_archives, write_index

SCHEMA = "page_id long, url string, html string, key string"


def plain(rows):
    kept = {}
    for i, _, html, _ in rows:
        kept[html or ""] = max(kept.get(html or "", -1), -1 if i is None else i)
    out = []
    for i, _, html, _ in rows:
        data = (html or "").encode()
        to = kept[html or ""]
        revisit = len(data) >= 1000 and to >= 0 and (i is None or i < to)
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", to if revisit else None))
    return sorted(out, key=str)


def test_pages_come_back_as_written(spark):
    long, edge = "é\r\n\r\nWARC/1.1\r\n" * 100, "x" * 1000
    rows = [(i, f"http://h{i % 7}.example.com/{i}", [long, edge, f"own {i}", edge[:-1], ""][i % 5], "k") for i in range(200)]
    rows += [(500, None, None, None), (501, "no scheme", long, None), (502, "http://a b.example/\n\t?q=ü#f", "new", None)]
    rows += [(None, "http://x.example/", edge, None), (199, rows[199][1], rows[199][2], "k"), (503, "", long, None), (503, "", long, None)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(6)
    assert sorted(map(tuple, archived_pages(spark, pages).collect()), key=str) == plain(rows)
    assert archived_pages(spark, pages.limit(0)).count() == 0


def test_look_ups_find_exactly_the_captures_of_a_url(spark):
    rows = [(i, f"http://www.Site{i % 50}.org/p?x={i % 3}", "z" * i, None) for i in range(600)]
    rows += [(1000 + i, "https://hot.example/", str(i), None) for i in range(300)]
    pages = spark.createDataFrame(rows, SCHEMA)
    index = write_index(write_archives(pages, archive_bytes=5000), block_entries=7)  # many small files and blocks
    for url, same in (("https://hot.example/", 300), ("https://www.site4.org/p?x=1", 4), ("http://www.site4.org/p", 0), ("http://zzz/", 0), (None, 0)):
        found = find_captures(index, spark.createDataFrame([(url,), (url,)], "url string"))
        records = read_captures(found).collect()
        assert len(records) == same
        payloads = {i: html for i, _, html, _ in rows}
        assert all(bytes(r.payload).decode() == payloads[int(r.id)] for r in records)


def test_archives_are_plain_warc_files(spark):
    captures, _ = archive_pages(spark.createDataFrame([(1, "http://a.example/", "<p>hi</p>", None)], SCHEMA))
    files, path = FileSystem.from_uri(captures.first().file)
    text = gzip.decompress(files.open_input_file(path).read()).decode()
    info, page = text.split("WARC/1.1\r\n")[1:]
    assert "WARC-Type: warcinfo" in info and "WARC-Target-URI: http://a.example/" in page and page.endswith("<p>hi</p>\r\n\r\n")


def test_keys_put_sites_together(spark):
    urls = ["HTTP://www.Example.com:80/A?b#c", "https://example.com", "plain", None]
    keys = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "url string").select(url_key(F.col("url"))).collect()]
    assert keys == ["com,example,www:80)/A?b#c", "com,example)", "plain", ""]
