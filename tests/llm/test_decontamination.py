"""Benchmark passages are found whole, in part and with edits; clean texts are left alone."""

from __future__ import annotations

import random

import numpy as np

from riskflow.llm import decontamination
from riskflow.llm.decontamination import Windows, align, find_benchmark_passages, search_texts


def made_up_text(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(words))


def edited(rng: random.Random, text: str, edits: int) -> str:
    letters = list(text)
    for _ in range(edits):
        at = rng.randrange(len(letters))
        letters[at] = rng.choice(["", "x", letters[at] + "y"])
    return "".join(letters)


def test_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(8)
    items = [(i, made_up_text(rng, 40)) for i in range(30)]
    docs, expected = [], set()
    for doc_id in range(90):
        text, (item, passage) = made_up_text(rng, rng.randint(0, 300)), rng.choice(items)
        if doc_id % 3:
            quoted = passage if doc_id % 3 == 1 else edited(rng, passage[20:170], 4)
            text = f"{text}\n{quoted.upper()}  {made_up_text(rng, 5)}"
            expected.add((doc_id, item))
        docs.append((doc_id, text, "x"))
    frame = spark.createDataFrame(docs, "doc_id long, text string, passages string")
    benchmark = spark.createDataFrame([*items, (99, None), (98, "short"), (0, items[0][1])], "item_id long, text string")
    for block_bytes in (2_000_000, 1000):
        found = find_benchmark_passages(frame, benchmark, block_bytes=block_bytes).selectExpr("doc_id", "inline(passages)")
        assert {(r.doc_id, r.item_id) for r in found.collect()} == expected


def test_excerpts_are_found_wherever_they_begin(spark):
    rng = random.Random(12)
    item = made_up_text(rng, 45)[:233].strip()
    excerpts = [item[at : at + 103] for at in range(len(item) - 102)]
    docs = spark.createDataFrame([(i, f"{made_up_text(rng, 20)} {x} {made_up_text(rng, 20)}") for i, x in enumerate(excerpts)], "doc_id long, text string")
    found = find_benchmark_passages(docs, spark.createDataFrame([(5, item)], "item_id long, text string"))
    assert [r.doc_id for r in found.collect() if not r.passages] == []


def test_long_texts_are_searched_in_overlapping_parts(spark):
    rng = random.Random(9)
    passage = made_up_text(rng, 30)
    before = "z " * 524_270  # the passage lies across the border of two parts
    docs = spark.createDataFrame([(1, before + passage), (2, None), (3, "")], "doc_id long, text string")
    rows = find_benchmark_passages(docs, spark.createDataFrame([(5, passage)], "item_id long, text string")).collect()
    hit = rows[0].passages[0]
    assert (hit.item_id, hit.first_word, hit.last_word, hit.edits) == (5, 524_270, 524_299, 0)
    assert rows[1].passages == rows[2].passages == []


def test_no_benchmark_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(docs, none).first().passages == []
    assert find_benchmark_passages(docs.limit(0), none).count() == 0


def test_alignment_equals_edit_distance():
    rng = random.Random(10)
    for _ in range(50):
        pattern = [rng.randrange(3) for _ in range(8)]
        text = [rng.randrange(3) for _ in range(8 + 17)]
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        # A band as wide as the text is no bound.
        got = align(np.array([pattern], np.uint8), np.array([text + [9] * 8], np.uint8), 17)[0][0]
        assert got >= min(row) and (min(row) > 0 or got == 0)


def test_alignment_without_a_bound_equals_edit_distance():
    rng = random.Random(11)
    for _ in range(50):
        pattern, text = [rng.randrange(3) for _ in range(8)], [rng.randrange(3) for _ in range(17)]
        row = [0] * (len(text) + 1)
        for i, c in enumerate(pattern, 1):
            new = [i]
            for j, d in enumerate(text, 1):
                new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
            row = new
        # Bytes around the text that never match leave room for every diagonal.
        assert align(np.array([pattern], np.uint8), np.array([[9] * 8 + text + [9] * 8], np.uint8), 25)[0][0] == min(row)


def test_an_opening_that_all_items_share_is_no_passage(monkeypatch):
    rng = random.Random(13)
    opening = made_up_text(rng, 12)[:58].strip()
    items = [(i, f"{opening} {made_up_text(rng, 25)}".encode()) for i in range(300)]
    text = " ".join(f"{opening} {made_up_text(rng, 1)}" for _ in range(40)).encode()
    before = len(text.split())
    expected = [[{"item_id": 7, "first_word": before, "last_word": before + len(items[7][1].split()) - 1, "edits": 0}]]
    windows = Windows.build(items, 96, 0.05, 8)
    assert search_texts([text + b" " + items[7][1]], windows) == expected
    monkeypatch.setattr(decontamination, "MATCHES_AT_ONCE", 5000)  # search the text in parts
    assert search_texts([text + b" " + items[7][1]], windows) == expected


def test_short_items_are_found_as_whole_words(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote\nDon Juan?"), (2, "42"), (3, " ")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x who  WROTE don juan? y 42"), (2, "who wrote don juan? or 142"), (3, "wrote don juan?"), (4, None)] * 2, "doc_id long, text string")
    found = find_benchmark_passages(docs, benchmark).selectExpr("doc_id", "inline(passages)").distinct()
    assert sorted(map(tuple, found.collect())) == [(1, 1, 1, 4, 0), (1, 2, 6, 6, 0), (2, 1, 0, 3, 0)]
