"""Near duplicates by SimHash.

A text's fingerprint is a 64-bit majority vote over the hashes of its word shingles. To
find fingerprints that differ in few bits, each is embedded as the bit counts of its 32
two-bit segments: the Manhattan distance of two embeddings never exceeds the number of
differing bits. The segments form ``max_bits`` + ``cell_groups`` groups, so near
fingerprints agree in the bit counts of at least ``cell_groups`` groups and share a cell
of at least one of the grids spanned by that many groups. Inside a cell the real bit
distance decides. Equal fingerprints count once throughout, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.llm.components import connected_components
from riskflow.llm.tables import cut_lineage

SEGMENTS = 32
LARGE_CELL = 64
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(data: bytes, shingle_words: int = 4) -> int:
    """The SimHash of a UTF-8 text, signed.

    A-Z are lower-cased and words are runs without ASCII white space. Repeated shingles
    vote each time; a text with fewer words is one shingle, one without words gives 0.
    """
    words = data.lower().split()
    if not words:
        return 0
    text, size = b" ".join(words), min(shingle_words, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = len(words) - size + 1
    votes = np.zeros(64, np.int64)
    for at in range(0, n, SHINGLES_AT_ONCE):
        there = slice(at, min(n, at + SHINGLES_AT_ONCE))
        spans = zip(starts[there].tolist(), ends[size - 1 :][there].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(text[a:b], 42) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * votes > n, bitorder="little")
    return int(bits.view("<i8")[0])


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint", shingle_words: int = 4) -> DataFrame:
    """Add each text's fingerprint as a long. A null text counts as empty: 0."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    return docs.withColumn(name, F.pandas_udf(compute, "long").asNondeterministic()(data))


def _cells(fingerprint: Column, max_bits: int, cell_groups: int) -> Column:
    """The cells of a fingerprint, one for each choice of ``cell_groups`` segment groups."""
    low, high, ones = fingerprint, F.shiftrightunsigned(fingerprint, 1), F.lit(0x5555555555555555)
    # Each segment's two bits become the count of its set bits: 0, 1 or 2.
    one, both = low.bitwiseXOR(high).bitwiseAND(ones), low.bitwiseAND(high).bitwiseAND(ones)
    counts = one.bitwiseOR(F.shiftleft(both, 1))
    groups = np.array_split(np.arange(SEGMENTS), max_bits + cell_groups)
    cells = []
    for k, chosen in enumerate(combinations(groups, cell_groups)):
        mask = sum(3 << (2 * int(s)) for s in np.concatenate(chosen))
        signed = mask - (1 << 64) if mask >> 63 else mask
        cells.append(F.xxhash64(F.lit(k), counts.bitwiseAND(F.lit(signed))))
    return F.array(*cells)


def _link_cell(x: np.ndarray, max_bits: int) -> tuple[list, list]:
    """Links that connect a cell's fingerprints exactly as all its near pairs would.

    Each fingerprint reached is compared only with those not reached yet, so a dense
    group costs little and gives one link for each member but the first.
    """
    a, b, rest = [], [], x
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            found = rest[near]
            a.append(np.full(len(found), at))
            b.append(found)
            reached.extend(found)
            rest = rest[~near]
    return a, b


def link_sorted_cells(cell: np.ndarray, x: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links inside the cells of arrays sorted by cell."""
    x = x.view(np.uint64)  # bits of signed numbers would be counted in their absolute value
    edges = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
    sizes = np.diff(edges)
    a, b = [], []
    for k in np.flatnonzero(sizes > LARGE_CELL):
        more = _link_cell(x[edges[k] : edges[k + 1]], max_bits)
        a += more[0]
        b += more[1]
    small = np.repeat(sizes <= LARGE_CELL, sizes)
    left = np.repeat(edges[1:], sizes) - np.arange(len(x)) - 1  # rows that follow in the cell
    at = np.flatnonzero(small & (left > 0))
    for lag in range(1, LARGE_CELL):
        at = at[left[at] >= lag]
        if not len(at):
            break
        near = at[np.bitwise_count(x[at] ^ x[at + lag]) <= max_bits]
        a.append(x[near])
        b.append(x[near + lag])
    none = [np.zeros(0, np.uint64)]
    return np.concatenate(a or none).view(np.int64), np.concatenate(b or none).view(np.int64)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = 4, cell_groups: int = 3) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that connect every two within
    ``max_bits`` differing bits, directly or through others that are linked that way.

    More ``cell_groups`` make smaller cells for larger corpora, but more of them.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, x = np.zeros(0, np.int64), np.zeros(0, np.int64)
        give = lambda a, b: pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        for batch in batches:
            cell = np.concatenate((cell, batch.column(0).to_numpy()))
            x = np.concatenate((x, batch.column(1).to_numpy()))
            whole = int(np.searchsorted(cell, cell[-1])) if len(cell) else 0  # the last cell may go on
            if whole:
                yield give(*link_sorted_cells(cell[:whole], x[:whole], max_bits))
                cell, x = cell[whole:], x[whole:]
        if len(x):
            yield give(*link_sorted_cells(cell, x, max_bits))

    placed = fingerprints.select(F.explode(_cells(F.col("fingerprint"), max_bits, cell_groups)).alias("cell"), "fingerprint")
    return placed.repartition("cell").sortWithinPartitions("cell").mapInArrow(link, "a long, b long").distinct()


def simhash_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row: the fingerprint as a long and the
    smallest id reachable over texts whose fingerprints differ in ``max_bits`` bits at most.

    Texts without words have fingerprint 0 and link like others. Null ids are never the
    smallest; a component that has no other gets null. Repeated rows stay repeated.
    """
    one = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    prints = cut_lineage(with_fingerprint(one, shingle_words=shingle_words).select("doc_id", "fingerprint"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(fingerprint_links(first.select("fingerprint"), max_bits))
    rooted = first.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
