"""Repeat removal against a plain look-up of every string."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa

from riskflow.llm.repeats import _collect_keys, _collect_records, _split_records, common_prefix_intervals, remove_repeats, window_keys


def plain_removal(docs: list[tuple[int, bytes]], length: int) -> dict[int, tuple]:
    first: dict[bytes, int] = {}
    for doc_id, text in sorted(docs):
        for i in range(len(text) - length + 1):
            first.setdefault(text[i : i + length], doc_id)
    out = {}
    for doc_id, text in docs:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if first[text[i : i + length]] < doc_id:
                gone[i : i + length] = [True] * length
        kept = bytes(c for c, x in zip(text, gone) if not x)
        runs = sum(x and not y for x, y in zip(gone, [False, *gone]))
        out[doc_id] = (len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest(), kept)
    return out


def test_removal_equals_a_plain_one(spark):
    rng = random.Random(4)
    docs = []
    for letters in ("ab", "a", "abcdefgh \nñ"):
        text = lambda n: "".join(rng.choice(letters) for _ in range(n))
        shared = [text(n) for n in (30, 49, 50, 60, 150)]
        for _ in range(25):
            parts = [rng.choice([text(rng.randint(0, 80)), rng.choice(shared), rng.choice(shared)[3:]]) for _ in range(rng.randint(0, 5))]
            docs.append((rng.randrange(10**6), "".join(parts)))
    docs += [(7, docs[3][1]), (10**7, docs[3][1])]  # whole copies
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    got = {r[0]: tuple(r[1:5]) + (bytes(r[5]),) for r in remove_repeats(frame).collect()}
    assert got == plain_removal([(i, t.encode()) for i, t in docs], 50)


def test_odd_rows(spark):
    long = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, None), (2, long), (2, long), (None, long), (3, long), (4, "short")], "doc_id long, text string")
    rows = sorted(((r.doc_id or 0, r.n_removed) for r in remove_repeats(docs).collect()))
    assert rows == [(0, 0), (1, 0), (2, 0), (2, 0), (3, len(long)), (4, 0)]
    assert remove_repeats(docs.limit(0)).count() == 0


def test_intervals_hold_every_common_prefix():
    suffixes = sorted(["abab", "ab", "aba", "b", "bab", "abc"])
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    prefix = [0, *(common(a, b) for a, b in zip(suffixes, suffixes[1:]))]
    found = set(common_prefix_intervals(prefix, 1))
    expected = set()
    for a in range(len(suffixes)):
        for b in range(a + 1, len(suffixes)):
            n = min(prefix[a + 1 : b + 1])
            if n and (a == 0 or prefix[a] < n) and (b + 1 == len(suffixes) or prefix[b + 1] < n):
                expected.add((n, a, b))
    assert found == expected


def test_records_take_less_room_than_their_text():
    rng = random.Random(8)
    words = ["".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(2, 9))) for _ in range(500)]
    first, most = (1 << 63) - 200, 100  # ids at the end of their range
    texts = [" ".join(rng.choices(words, k=300)).encode() for _ in range(most)]
    docs = pa.table({"doc_id": pa.array(range(first, first + most), pa.int64()), "data": texts}).to_batches()
    keys = [row for batch in _collect_keys(50, 40)(iter(docs)) for row in batch.to_pylist()]
    assert sum(len(pa.compress(row["ids"], "lz4", asbytes=True)) for row in keys) < 3 * most * 40

    shared = [[{"bucket": b, "keys": (own[own % np.uint64(2) == b] >> np.uint64(32)).astype("<u4").tobytes()} for b in (0, 1)]
              for own in (window_keys(np.frombuffer(text, np.uint8), 50) for text in texts)]
    records = list(_collect_records(50, 2)(pa.Table.from_batches(docs).append_column("shared", pa.array(shared)).to_batches()))
    found = [record for own in _split_records(iter(records)) for ids, starts, sizes, text in own
             for record in zip(ids.tolist(), starts.tolist(), np.split(text, np.cumsum(sizes)[:-1]))]
    assert {doc_id for doc_id, _, _ in found} == set(range(first, first + most))
    assert all(texts[doc_id - first][start : start + len(text)] == text.tobytes() for doc_id, start, text in found)
    assert sum(batch.nbytes for batch in records) < 0.65 * sum(len(text) for _, _, text in found)
