"""WARC archives of web pages with a two-level capture index.

Tasks write pages as gzip-compressed WARC records, each readable on its own. A page whose
payload equals that of another gets a revisit record that names the other instead of a second
copy. The index lists all captures by url, hosts reversed so that a site's pages stand
together: entries are sorted and written in compressed blocks, and every index file ends
with a sparse directory of its blocks' first keys. A look-up searches the directory, reads one
block, searches that, and then reads only the records' own bytes from the archives.

Archives and index lie in the session's shared folder, on any file system that pyarrow opens.
A file counts only once the task that wrote it has reported it, so tasks can be repeated.
"""

from __future__ import annotations

import datetime as dt
import gzip
import json
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.llm.url_filter import url_host
from riskflow.session import materialize, run_dir, shuffle_partitions

LEAST_REVISITED = 1000  # bytes; shorter payloads are stored again
ARCHIVE_BYTES = 1 << 30
BLOCK_ENTRIES = 3000
READ_AT_ONCE = 8 << 20
_TAIL = 8  # bytes that give the directory's length
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "<urn:page:{}>"
CAPTURE = "key string, file string, offset long, length long"
RECORD = "id string, type string, url string, digest string, refers_to string, payload_bytes long, payload binary"


def url_key(url: Column) -> Column:
    """``com,example,www:80)/path?query``: the url without scheme, its host reversed. White space is
    escaped. Urls without ``://`` stand for themselves, null for an empty key."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    name, port = (F.regexp_extract(url_host(url), r"(?s)^(.*?)(:[0-9]*)?$", k) for k in (1, 2))
    reversed_host = F.array_join(F.reverse(F.split(name, r"\.")), ",")
    key = F.when(url.contains("://"), F.concat(reversed_host, port, F.lit(")"), rest)).otherwise(F.coalesce(url, F.lit("")))
    for character, escaped in ((" ", "%20"), ("\t", "%09"), ("\n", "%0A"), ("\r", "%0D")):
        key = F.replace(key, F.lit(character), F.lit(escaped))
    return key


# ---- records ---------------------------------------------------------------------------


def _record(headers: dict[str, str], block: bytes) -> bytes:
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def page_record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """A page's record: the whole response, or a revisit with the response's header only."""
    headers = {"WARC-Type": "revisit" if refers_to is not None else "response", "WARC-Record-ID": _ID.format(page_id), "WARC-Date": date}
    if url is not None:
        headers["WARC-Target-URI"] = url.replace("\r", "%0D").replace("\n", "%0A")
    headers["WARC-Payload-Digest"] = f"sha1:{digest}"
    if refers_to is not None:
        headers |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": _ID.format(refers_to)}
    headers["Content-Type"] = "application/http;msgtype=response"
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    return _record(headers, head if refers_to is not None else head + payload)


def _headers(data: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in data.decode().split("\r\n")[1:])


def read_record(data: bytes) -> dict:
    """The fields of ``RECORD`` from an uncompressed record; a revisit has no payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    headers = _headers(head)
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    own = lambda name: headers[name][len(_ID) - 3 : -1] if name in headers else None
    revisit = headers["WARC-Type"] == "revisit"
    return {
        "id": own("WARC-Record-ID") or None, "type": headers["WARC-Type"], "url": headers.get("WARC-Target-URI"),
        "digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"), "refers_to": own("WARC-Refers-To"),
        "payload_bytes": int(_headers(http)["Content-Length"]), "payload": None if revisit else payload,
    }


# ---- writing ---------------------------------------------------------------------------


def _create(folder: str, ending: str):
    """A new file of this task's own in ``folder``: its path and an open stream."""
    files, path = FileSystem.from_uri(folder)
    files.create_dir(path)
    name = f"{uuid.uuid4().hex}{ending}"
    return f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)


def _archiver(folder: str, date: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        try:
            for batch in batches:
                entries = []
                for key, *page in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        path, out = _create(folder, ".warc.gz")
                        about = {"WARC-Type": "warcinfo", "WARC-Record-ID": f"<{uuid.uuid4().urn}>", "WARC-Date": date, "Content-Type": "application/warc-fields"}
                        out.write(gzip.compress(_record(about, b"format: WARC File Format 1.1\r\n")))
                    data, offset = gzip.compress(page_record(*page, date), 5), out.tell()
                    out.write(data)
                    entries.append({"key": key, "file": path, "offset": offset, "length": len(data)})
                    if offset + len(data) >= archive_bytes:
                        out.close()
                        out = None
                yield pa.RecordBatch.from_pylist(entries, _ENTRIES)
        finally:
            if out:
                out.close()

    return write


_ENTRIES = pa.schema([("key", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())])


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one record per row to new WARC files and return the stored captures (``CAPTURE``).

    Of pages with equal payloads of ``LEAST_REVISITED`` bytes or more, the one with the greatest id
    is kept in full, and so are repeated rows with that id; the others become revisits of it.
    Pages without an id are never referred to. Null payloads are empty; other columns are ignored.
    """
    payload = F.coalesce(F.col(payload_col), F.lit("")).cast("binary")
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    long = F.octet_length("payload") >= LEAST_REVISITED
    repeated = own.filter(long).groupBy("digest").agg(F.max("id").alias("kept"), F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    # Stored, so that Spark knows its size: if it is small, pages aren't shuffled. If not, the join's
    # large partitions are split at run time, however frequent one payload is.
    typed = own.join(materialize(repeated, "repeated-payloads"), "digest", "left")
    refers_to = F.when(F.col("kept").isNotNull() & (F.col("id").isNull() | (F.col("id") < F.col("kept"))), F.col("kept").cast("string"))
    records = typed.select(
        url_key(F.col("url")).alias("key"), F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"), "url", "payload", "digest", refers_to.alias("refers_to"))
    folder = run_dir(pages.sparkSession, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return materialize(records.mapInArrow(_archiver(folder, date, archive_bytes), CAPTURE), "captures")


def _indexer(folder: str, block_entries: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines: list[str] = []
        directory: list[tuple[str, int, int]] = []  # each block's first key, offset and length
        out = path = last = None

        def close_block() -> None:
            data, offset = gzip.compress("\n".join(lines).encode(), 5), out.tell()
            out.write(data)
            directory.append((lines[0].split(" ", 1)[0], offset, len(data)))
            lines.clear()

        for batch in batches:
            for key, *where in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None:
                    path, out = _create(folder, ".cdx.gz")
                lines.append(" ".join((key, *map(str, where))))
                last = key
                if len(lines) == block_entries:
                    close_block()
        if out is None:
            return
        if lines:
            close_block()
        tail = gzip.compress(json.dumps(directory).encode())
        out.write(tail + len(tail).to_bytes(_TAIL, "little"))
        out.close()
        yield pa.RecordBatch.from_pylist([{"file": path, "first": directory[0][0], "last": last}])

    return write


def write_index(captures: DataFrame, block_entries: int = BLOCK_ENTRIES) -> DataFrame:
    """Sort captures by key into index files; ``(file, first, last)`` of each, as stored.

    Captures of one key are sorted by place too, so a frequent url may span several files.
    """
    order = ["key", "file", "offset"]
    placed = captures.select("key", "offset", "length", "file").repartitionByRange(*order).sortWithinPartitions(*order)
    folder = run_dir(captures.sparkSession, "capture-index")
    return materialize(placed.mapInArrow(_indexer(folder, block_entries), "file string, first string, last string"), "index-files")


# ---- reading ---------------------------------------------------------------------------


class _IndexFile:
    """One index file: its directory, and the block read last."""

    def __init__(self, path: str):
        files, own = FileSystem.from_uri(path)
        self.file = files.open_input_file(own)
        end = self.file.size() - _TAIL
        size = int.from_bytes(self.file.read_at(_TAIL, end), "little")
        self.directory = json.loads(gzip.decompress(self.file.read_at(size, end - size)))
        self.first = [key.encode() for key, _, _ in self.directory]  # in bytes, as Spark sorts
        self.at = None

    def block(self, k: int) -> tuple[list[bytes], list[list[bytes]]]:
        if self.at != k:
            _, offset, length = self.directory[k]
            self.entries = [line.split(b" ", 3) for line in gzip.decompress(self.file.read_at(length, offset)).split(b"\n")]
            self.keys, self.at = [entry[0] for entry in self.entries], k
        return self.keys, self.entries

    def find(self, key: bytes) -> Iterator[list[bytes]]:
        """``[key, offset, length, file]`` of every capture with this key."""
        for k in range(max(0, bisect_left(self.first, key) - 1), bisect_right(self.first, key)):
            keys, entries = self.block(k)
            yield from entries[bisect_left(keys, key) : bisect_right(keys, key)]


def _router(files: Sequence[tuple[str, str, str]]):
    names, first, last = [f for f, _, _ in files], [a.encode() for _, a, _ in files], [b.encode() for _, _, b in files]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key in batch.column(0).to_pylist():
                k = key.encode()
                rows += [{"index": name, "key": key} for name in names[bisect_left(last, k) : bisect_right(first, k)]]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("index", pa.string()), ("key", pa.string())]))

    return route


def _look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = index = None
    entries: list[dict] = []
    for batch in batches:
        for own, key in zip(*(c.to_pylist() for c in batch.columns)):
            if own != name:
                name, index = own, _IndexFile(own)
            for _, offset, length, file in index.find(key.encode()):
                entries.append({"key": key, "file": file.decode(), "offset": int(offset), "length": int(length)})
                if len(entries) == BLOCK_ENTRIES:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRIES)
                    entries = []
    yield pa.RecordBatch.from_pylist(entries, _ENTRIES)


def find_captures(index: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """The captures (``CAPTURE``) of every distinct url in ``urls``, from an index of ``write_index``.

    Only one row per index file passes Spark's driver; each task searches files of its own.
    """
    files = [tuple(r) for r in index.orderBy("first", "last").collect()]
    wanted = urls.select(url_key(F.col(url_col)).alias("key")).distinct()
    routed = wanted.mapInArrow(_router(files), "index string, key string")
    return routed.repartition("index").sortWithinPartitions("index", "key").mapInArrow(_look_up, CAPTURE)


_RECORDS = pa.schema([
    ("id", pa.string()), ("type", pa.string()), ("url", pa.string()), ("digest", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload", pa.binary())])


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    name = file = None
    for batch in batches:
        places = list(zip(*(c.to_pylist() for c in batch.columns)))
        begin = 0
        while begin < len(places):
            # Records that follow each other in a file are read together.
            path, start, length = places[begin]
            end, stop = begin + 1, start + length
            while end < len(places) and places[end][:2] == (path, stop) and stop - start < READ_AT_ONCE:
                stop += places[end][2]
                end += 1
            if path != name:
                files, own = FileSystem.from_uri(path)
                name, file = path, files.open_input_file(own)
            data = file.read_at(stop - start, start)
            rows = [read_record(gzip.decompress(data[at - start : at - start + size])) for _, at, size in places[begin:end]]
            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
            begin = end


def read_captures(captures: DataFrame) -> DataFrame:
    """The records (``RECORD``) of the given captures, read from the archives by range."""
    near = F.floor(F.col("offset") / (8 * READ_AT_ONCE))
    # A fixed number of tasks, as Spark can't tell from the small captures how much they read.
    tasks = shuffle_partitions(captures.sparkSession)
    placed = captures.select("file", "offset", "length").repartition(tasks, "file", near).sortWithinPartitions("file", "offset")
    return placed.mapInArrow(_fetch, RECORD)


def archive_pages(pages: DataFrame, **columns) -> tuple[DataFrame, DataFrame]:
    """Write pages to WARC files and index them: their captures, and the index's files."""
    captures = write_archives(pages, **columns)
    return captures, write_index(captures)


def archived_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive pages, then look all their urls up and read them back:
    ``(page_id, payload_bytes, payload_digest, record_type, refers_to)``, size and digest taken
    from the payload itself where the record holds it."""
    _, index = archive_pages(pages)
    records = read_captures(find_captures(index, pages))
    return records.select(
        F.col("id").cast("long").alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "digest").alias("payload_digest"), F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))
