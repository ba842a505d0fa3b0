"""SimHash groups against all pairs, and fingerprints against a plain vote."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from riskflow.llm.components import connected_components
from riskflow.llm.simhash import fingerprint, fingerprint_links, link_sorted_cells, simhash_groups


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), 42) for i in range(len(words) - n + 1)] if words else []
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def roots_of_all_pairs(values: list[int], most: int) -> dict[int, int]:
    root = {v: v for v in values}
    for a in values:
        for b in values:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= most and root[a] != root[b]:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


def test_fingerprints_equal_a_plain_vote():
    rng = random.Random(1)
    for n in (0, 1, 3, 4, 5, 40):
        text = " \n".join(rng.choice(["A", "b", "É", "long-word" * 5]) for _ in range(n))
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(50)]
    rows = []
    for i in range(120):
        own = [rng.choice(words) for _ in range(rng.choice([0, 2, 60, 200]))]
        for copy in range(rng.choice([1, 1, 3])):
            changed = own[:]
            if copy and own:
                changed[rng.randrange(len(own))] = "new"
            rows.append((len(rows) + 5, " ".join(changed) or None, 1))
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(docs).collect()}
    roots = roots_of_all_pairs(sorted({f for f, _ in got.values()}), 4)
    for doc_id, (value, component) in got.items():
        assert component == min(d for d, (v, _) in got.items() if roots[v] == roots[value])
    assert simhash_groups(docs.limit(0)).count() == 0


def test_repeated_rows_and_null_ids(spark):
    docs = spark.createDataFrame([(3, "a b c d"), (3, "a b c d"), (None, "a b c d"), (None, "zz")], "doc_id long, text string")
    rows = [(r.doc_id, r.component_id) for r in simhash_groups(docs).collect()]
    assert sorted(rows, key=str) == sorted([(3, 3), (3, 3), (None, 3), (None, None)], key=str)


def test_large_cells_connect_the_same_fingerprints():
    rng = random.Random(3)
    x = np.array(sorted({0x0F0F0F0F ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(40)) ^ (1 << rng.randrange(40)) for _ in range(300)}), np.int64)
    a, b = link_sorted_cells(np.zeros(len(x), np.int64), x, 4)
    assert len(a) < len(x) and (np.bitwise_count(a ^ b) <= 4).all()
    expected = roots_of_all_pairs(x.tolist(), 4)
    root = {v: v for v in x.tolist()}
    for p, q in zip(a.tolist(), b.tolist()):
        old, new = max(root[p], root[q]), min(root[p], root[q])
        root = {k: new if r == old else r for k, r in root.items()}
    assert root == expected


def test_links_of_no_fingerprints(spark):
    assert fingerprint_links(spark.createDataFrame([], "fingerprint long")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}
