"""Packing: ids equal the tokenizer's, pieces lie gapless, and first fit matches a plain search."""

from __future__ import annotations

import os
import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskflow.llm.packing import TokenIds, first_fit_decreasing, pack_documents


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_ids_equal_the_tokenizers(tokenizer_json):
    rng, tokenizer, ids = random.Random(5), Tokenizer.from_str(tokenizer_json), TokenIds(tokenizer_json, most=50)
    parts = ["a", "É", "ß", "İ", "Σ", "é", " ", "\n", "\xa0", "\x85", "\x1c", "1", "½", "'S", "<|endoftext|>", "<|", "漢", "\xad", "\x00", "é", "the"]
    for _ in range(1500):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert list(array("I", ids.encode(text))) == tokenizer.encode(text, add_special_tokens=False).ids, ascii(text)


def test_first_fit_matches_a_plain_search():
    rng = np.random.default_rng(6)
    for n in (0, 1, 2, 7, 200):
        sizes = rng.integers(1, 11, n)
        free, expected = [], [None] * n
        for i in np.argsort(-sizes, kind="stable"):
            k = next((k for k, room in enumerate(free) if room >= sizes[i]), len(free))
            free += [10] * (k == len(free))
            expected[i] = (k, 10 - free[k])
            free[k] -= sizes[i]
        assert list(zip(*first_fit_decreasing(sizes, 10))) == expected


def test_every_id_lies_in_one_piece_and_sequences_have_no_gaps(spark, tokenizer_json):
    texts = [None, "", "word " * 5000, "a b", "a b", "x"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(5, "x", 0), (None, "y", 0)], "doc_id long, text string, offset int")
    rows = pack_documents(docs, tokenizer_json, sequence=100, group_documents=3).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for doc_id, text in enumerate(texts[:5]):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start)
        assert [r.start for r in own] == list(range(0, len(ids), 100)) and {r.doc_tokens for r in own} == {len(ids)}
        assert [i for r in own for i in r.ids] == ids.tolist() and all(len(r.ids) == r.length for r in own)
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert sum(r.doc_id == 5 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 1
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in by_sequence.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 100
    assert pack_documents(docs.limit(0), tokenizer_json).count() == 0
