"""Exact repeats across documents, found with suffix arrays.

A byte is a repeat if it lies in a string of ``length`` bytes that also starts in a document
with a smaller id. Holding all suffixes of a corpus in order would move far more data
than the corpus has, so the work is dealt out by content:

1. Every window of ``length`` bytes gets a key, the least hash of the byte grams inside it.
   Neighbouring windows mostly share a key, and equal windows always do.
2. Keys are counted across documents, packed into arrays. Only windows whose key occurs in
   two documents go on, with the text they span.
3. Each task takes whole keys, puts the suffixes that can begin a maximal repeat in order, and
   scans their common-prefix lengths with a stack. Each interval of that tree whose
   members differ in the byte before them is a maximal repeat with all its occurrences. All
   occurrences outside the first document are removed.

Whole copies of a text are settled before by their digest and don't enter these steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.session import shuffle_partitions

GRAM = 24  # long enough that different passages rarely share one
MOST_WINDOWS = 64  # in one record, so that very periodic texts don't make long ones
BATCH_BYTES = 1 << 21
PARTS = 16  # in which a task searches a bucket's records, one after the other
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number."""
    out = text.astype(np.uint64)
    for size in (1, 2, 4):
        out = out[:-size] | out[size:] << np.uint64(8 * size)
    return out


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(29)) * _MIX[1]
    return x ^ x >> np.uint64(32)


def window_keys(text: np.ndarray, length: int) -> np.ndarray:
    """Each window's key: the least hash of the grams in it. Needs ``length`` bytes at least."""
    word = _words(text)
    gram = _mix(word[:-16] * _MIX[0] ^ _mix(word[8:-8] * _MIX[2] ^ _mix(word[16:])))
    width, wanted = 1, length - GRAM + 1
    while 2 * width <= wanted:
        gram = np.minimum(gram[:-width], gram[width:])
        width *= 2
    return np.minimum(gram[: len(gram) - (wanted - width)], gram[wanted - width :])


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and one past the last window of each stretch with one key, cut if very long."""
    change = np.flatnonzero(keys[1:] != keys[:-1]) + 1
    start, end = np.concatenate(([0], change)), np.concatenate((change, [len(keys)]))
    pieces = -(-(end - start) // MOST_WINDOWS)
    if (pieces > 1).any():
        k = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start, end = np.repeat(start, pieces) + k * MOST_WINDOWS, np.repeat(end, pieces)
        end = np.minimum(end, start + MOST_WINDOWS)
    return start, end


def _ints(values: np.ndarray, kind: str) -> bytes:
    return np.ascontiguousarray(values, kind).tobytes()


def _pack_ids(ids: np.ndarray) -> bytes:
    """Each id's distance from the one before, lowest bytes first: ids that lie close together
    leave long runs of zeros, which take next to no room in a shuffle."""
    steps = np.diff(ids, prepend=np.int64(0)).astype("<i8")
    return steps.view("u1").reshape(-1, 8).T.tobytes()


def _unpack_ids(data: bytes | np.ndarray) -> np.ndarray:
    steps = np.frombuffer(data, "u1").reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<i8").ravel())


def _grouped(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches of equal values begin, and their lengths."""
    begin = np.flatnonzero(np.concatenate(([True], ids[1:] != ids[:-1]))) if len(ids) else np.zeros(0, np.int64)
    return begin, np.diff(np.append(begin, len(ids)))


_KEYS = "bucket int, ids binary, counts binary, keys binary"


def _collect_keys(length: int, buckets: int):
    """Per bucket and batch of texts: the documents, how many keys each has, and the keys."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, keys, size = [], [], 0

        def give() -> pa.RecordBatch:
            key, doc = np.concatenate(keys), np.repeat(np.array(ids), [len(x) for x in keys])
            bucket = (key % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            rows = []
            for begin, count in zip(*_grouped(bucket[order])):
                own = order[begin : begin + count]
                first, each = _grouped(doc[own])
                rows.append((int(bucket[own[0]]), _pack_ids(doc[own][first]), _ints(each, "<u4"), _ints(key[own] >> np.uint64(32), "<u4")))
            return pa.RecordBatch.from_pydict(dict(zip(("bucket", "ids", "counts", "keys"), zip(*rows))), _schema(_KEYS))

        for batch in batches:
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = np.frombuffer(data.as_buffer(), np.uint8)
                if len(text) >= length:
                    ids.append(doc_id)
                    keys.append(np.unique(window_keys(text, length)))
                    size += len(text)
                if size >= 16 * BATCH_BYTES:
                    yield give()
                    ids, keys, size = [], [], 0
        if ids:
            yield give()

    return collect


def _schema(ddl: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in ddl.split(", "))])


def _shared_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From all keys of some buckets: per document those that another one has too."""
    found: dict[int, list[tuple]] = {}
    for batch in batches:
        for bucket, ids, counts, keys in zip(*(column.to_pylist() for column in batch.columns)):
            found.setdefault(bucket, []).append((_unpack_ids(ids), np.frombuffer(counts, "<u4"), np.frombuffer(keys, "<u4")))
    for bucket in sorted(found):
        ids, counts, keys = map(np.concatenate, zip(*found.pop(bucket)))
        ordered = np.sort(keys)
        shared = np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])
        doc, key = np.repeat(ids, counts)[shared], keys[shared]
        rows = [(bucket, int(doc[a]), _ints(key[a : a + n], "<u4")) for a, n in zip(*_grouped(doc))]
        for at in range(0, len(rows), 50_000):
            yield pa.RecordBatch.from_pydict(dict(zip(("bucket", "doc_id", "keys"), zip(*rows[at : at + 50_000]))), _schema("bucket int, doc_id long, keys binary"))


_RECORDS = "bucket int, counts binary, ids binary, starts binary, sizes binary, text binary"


def _unpack(data: bytes, size: int, kind: str) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, decompressed_size=size, codec="zstd"), kind)


def _collect_records(length: int, buckets: int):
    """Per bucket and batch: every stretch of windows with a shared key, with its document, place
    and text, sorted by the part it belongs to, and how many belong to each part.

    Neighbouring stretches overlap, so together they can be several times as long as the
    documents. All but the counts are therefore compressed more closely than a shuffle does.
    """
    pack = lambda data: pa.compress(data, codec="zstd", asbytes=True)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[tuple]] = {}
        size = 0

        def give() -> pa.RecordBatch:
            rows = []
            for bucket, own in found.items():
                part, ids, starts, sizes, text = zip(*sorted(own, key=itemgetter(0)))
                rows.append((bucket, _ints(np.bincount(part, minlength=PARTS), "<u4"), *map(pack, (_pack_ids(np.array(ids)), _ints(np.array(starts), "<i8"), _ints(np.array(sizes), "<u4"), b"".join(text)))))
            found.clear()
            return pa.RecordBatch.from_pydict(dict(zip(("bucket", "counts", "ids", "starts", "sizes", "text"), zip(*rows))), _schema(_RECORDS))

        for batch in batches:
            for doc_id, data, shared in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                data = data.as_py()
                keys = window_keys(np.frombuffer(data, np.uint8), length)
                start, end = _runs(keys)
                key = keys[start]
                wanted = np.concatenate([np.frombuffer(x["keys"], "<u4").astype(np.uint64) << np.uint64(32) | np.uint64(x["bucket"]) for x in shared])
                chosen = np.isin(key >> np.uint64(32) << np.uint64(32) | key % np.uint64(buckets), wanted)
                bucket, part = key[chosen] % np.uint64(buckets), key[chosen] // np.uint64(buckets) % np.uint64(PARTS)
                for a, b, place, k in zip(*(x.tolist() for x in (start[chosen], end[chosen], bucket, part))):
                    text = data[a : b + length - 1]
                    found.setdefault(place, []).append((k, doc_id, a, len(text), text))
                    size += len(text)
                if size >= 4 * BATCH_BYTES:
                    yield give()
                    size = 0
        if found:
            yield give()

    return collect


def _split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[np.ndarray, ...]]]:
    """The records of each bucket and part: documents, places, sizes and text."""
    buckets: dict[int, list[tuple]] = {}
    for batch in batches:
        for bucket, counts, ids, starts, sizes, text in zip(*(column.to_pylist() for column in batch.columns)):
            record = np.concatenate(([0], np.cumsum(np.frombuffer(counts, "<u4"), dtype=np.int64)))
            n = int(record[-1])
            sizes = _unpack(sizes, 4 * n, "<u4").astype(np.int64)
            byte = np.concatenate(([0], np.cumsum(sizes)))[record]
            buckets.setdefault(bucket, []).append((record, byte, _unpack_ids(_unpack(ids, 8 * n, "u1")), _unpack(starts, 8 * n, "<i8"), sizes, _unpack(text, int(sizes.sum()), "u1")))
    for bucket in sorted(buckets):
        blobs = buckets.pop(bucket)
        for k in range(PARTS):
            own = [(*(x[record[k] : record[k + 1]] for x in (ids, starts, sizes)), text[byte[k] : byte[k + 1]]) for record, byte, ids, starts, sizes, text in blobs]
            if any(len(x[0]) for x in own):
                yield own


def common_prefix_intervals(prefix: list[int], least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``(length, first, last)`` of a suffix array whose members share ``length`` bytes,
    ``least`` or more, and no interval around them that many. ``prefix[i]`` is the common
    prefix of suffixes i - 1 and i."""
    stack: list[tuple[int, int]] = []
    for i, shared in enumerate([*prefix[1:], 0], 1):
        first = i - 1
        while stack and stack[-1][0] > shared:
            length, first = stack.pop()
            yield length, first, i - 1
        if shared >= least and (not stack or stack[-1][0] < shared):
            stack.append((shared, first))


def repeats_to_remove(doc: np.ndarray, start: np.ndarray, size: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats of ``length`` bytes or more among records, as spans ``(doc, start, end)`` of every
    occurrence outside the smallest document.

    Record r has ``size[r]`` bytes of ``text`` and lies at ``start[r]`` of document ``doc[r]``. Records
    equal to one of a smaller document are repeats as a whole; only the others are searched.
    """
    end, data = np.cumsum(size), text.tobytes()
    smallest: dict[bytes, int] = {}
    copied = np.zeros(len(doc), bool)
    for r in np.argsort(doc, kind="stable").tolist():
        copied[r] = smallest.setdefault(data[end[r] - size[r] : end[r]], doc[r]) < doc[r]
    found = maximal_repeats(doc[~copied], start[~copied], size[~copied], text[np.repeat(~copied, size)], length)
    whole = doc[copied], start[copied], start[copied] + size[copied]
    return tuple(np.concatenate(pair) for pair in zip(whole, found))


def maximal_repeats(doc: np.ndarray, start: np.ndarray, size: np.ndarray, text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for records without copies, by their suffix array and its intervals."""
    begin = np.cumsum(size) - size
    windows = size - length + 1
    record = np.repeat(np.arange(len(size)), windows)
    inside = np.arange(len(record)) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begin[record] + inside
    word = _words(text)
    same = word[at]
    for step in (*range(8, length - 7, 8), length - 8):
        same = _mix(same * _MIX[0] ^ word[at + step])
    # A class of equal windows whose members all follow the same byte belongs to a longer repeat
    # that begins further left, so its suffixes can't begin a maximal one.
    order = np.argsort(same)
    first, _ = _grouped(same[order])
    before = np.where(inside == 0, -1, text[np.maximum(at - 1, 0)].astype(np.int64))[order]
    owner = doc[record[order]]
    most = lambda x: np.maximum.reduceat(x, first)
    least = lambda x: np.minimum.reduceat(x, first)
    begins = (most(owner) != least(owner)) & ((least(before) < 0) | (most(before) != least(before)))
    suffix = order[np.repeat(begins, np.diff(np.append(first, len(order))))]
    none = np.zeros(0, np.int64)
    if not len(suffix):
        return none, none, none

    # The suffix array: texts up to their record's end, in order, and neighbours' common prefixes.
    room = size[record[suffix]] - inside[suffix]
    width = length + MOST_WINDOWS - 1
    column = np.arange(width)
    rows = np.where(column < room[:, None], text[np.minimum(at[suffix][:, None] + column, len(text) - 1)], 0).astype(np.uint8)
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    suffix, room, rows = suffix[order], room[order], rows[order]
    differ = rows[1:] != rows[:-1]
    prefix = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    prefix = np.minimum(prefix, np.minimum(room[1:], room[:-1]))

    owner, left = doc[record[suffix]], np.where(inside[suffix] == 0, -1 - np.arange(len(suffix)), text[np.maximum(at[suffix] - 1, 0)].astype(np.int64))
    covered = np.zeros(len(suffix), np.int64)
    for shared, a, b in common_prefix_intervals([0, *prefix.tolist()], length):
        if b == a + 1:
            if owner[a] != owner[b] and left[a] != left[b]:
                later = a if owner[a] > owner[b] else b
                covered[later] = max(covered[later], shared)
            continue
        own, byte = owner[a : b + 1], left[a : b + 1]
        if (byte != byte[0]).any():
            there = covered[a : b + 1]
            np.maximum(there, np.where(own > own.min(), shared, 0), out=there)
    hit = covered > 0
    found = start[record[suffix[hit]]] + inside[suffix[hit]]
    return owner[hit], found, found + covered[hit]


def _find_repeats(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for own in _split_records(batches):
            doc, start, end = repeats_to_remove(*map(np.concatenate, zip(*own)), length)
            order = np.lexsort((start, doc))
            doc, start, end = doc[order], start[order], end[order]
            rows = [(int(doc[a]), _ints(np.stack((start[a : a + n], end[a : a + n])), "<i8")) for a, n in zip(*_grouped(doc))]
            if rows:
                yield pa.RecordBatch.from_pydict(dict(zip(("doc_id", "spans"), zip(*rows))), _schema("doc_id long, spans binary"))

    return find


def merge_spans(parts: list[bytes] | None, size: int) -> list[tuple[int, int]]:
    """Packed starts and ends as maximal runs in order."""
    pairs = np.concatenate([np.frombuffer(x, "<i8").reshape(2, -1) for x in parts or []] or [np.zeros((2, 0), np.int64)], axis=1)
    merged: list[tuple[int, int]] = []
    for start, end in sorted(zip(*np.minimum(pairs, size).tolist())):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        elif end > start:
            merged.append((start, end))
    return merged


def remove_repeats(
    docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", with_kept: bool = True
) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept)`` for every row: ``kept`` is the text's
    UTF-8 bytes without repeats, joined (null unless ``with_kept``), ``n_spans`` the number of
    maximal removed runs.

    ``length`` is at least 32. Strings are judged on the texts as they came, and never
    cross documents. A null text counts as empty. Rows without an id, and repeats inside one
    document or between rows of one id, keep all their bytes.
    """
    buckets = shuffle_partitions(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    named = texts.filter("doc_id IS NOT NULL")
    # The three passes over the texts all join on doc_id and share one shuffle of them.
    firsts = named.groupBy(F.sha2("data", 256).alias("digest")).agg(F.min("doc_id").alias("doc_id")).select("doc_id").distinct()
    keys = named.join(firsts.hint("merge"), "doc_id", "left_semi").mapInArrow(_collect_keys(length, buckets), _KEYS)
    shared = keys.repartition(buckets, "bucket").mapInArrow(_shared_keys, "bucket int, doc_id long, keys binary")
    shared = shared.groupBy("doc_id").agg(F.collect_list(F.struct("bucket", "keys")).alias("shared"))
    records = named.join(shared.hint("merge"), "doc_id").select("doc_id", "data", "shared").mapInArrow(_collect_records(length, buckets), _RECORDS)
    spans = records.repartition(buckets, "bucket").mapInArrow(_find_repeats(length), "doc_id long, spans binary")
    spans = spans.groupBy("doc_id").agg(F.collect_list("spans").alias("spans"))
    known = firsts.withColumn("first", F.lit(True)).join(spans, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, data, first, spans in zip(*(column.to_pylist() for column in batch.columns)):
                copied = not first and doc_id is not None and len(data) >= length
                removed = [(0, len(data))] if copied else merge_spans(spans, len(data))
                edges = [0, *(x for span in removed for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc_id, len(data), len(data) - len(kept), len(removed), hashlib.sha256(kept).hexdigest(), kept if with_kept else None))
            names = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(list(zip(*rows)) or [[]] * 6, kinds)], names)

    marked = named.join(known.hint("merge"), "doc_id", "left").select("doc_id", "data", "first", "spans")
    nameless = texts.filter("doc_id IS NULL").select("doc_id", "data", F.lit(None).cast("boolean").alias("first"), F.lit(None).cast("array<binary>").alias("spans"))
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    # United only now, as a union below would keep the last join from sharing the shuffle.
    return marked.mapInArrow(cut, schema).union(nameless.mapInArrow(cut, schema))
