"""Packing documents into training sequences with little padding.

Documents are tokenized once, in place, and leave as pieces with their token ids: a long
document becomes full sequences and a rest. Pieces are then packed by first-fit decreasing
in random groups, each on its own, so groups run in parallel and have a bounded size. A tournament tree over the open sequences'
free space finds the first that fits in logarithmic time.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskflow.llm.tables import id_and_bytes

# Runs without white space; the four separators in the class are text to the tokenizer.
WORDS = re.compile(r"(?:\S|[\x1c-\x1f])+")
# The tokenizer's split pattern for lower-case Latin-1: letters, single numerals, other signs.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^\sa-z0-9ªµºß-öø-ÿ²³¹¼-¾]+")
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids array<int>"


class TokenIds(dict):
    """Encodes texts as token ids, in little-endian unsigned 32-bit bytes.

    The tokenizer splits a text by a pattern before it merges characters, so the ids of the parts
    met so far are kept, and only new parts go through the tokenizer's merges. That
    serves texts whose characters its normalization leaves alone but for the case; the
    words of other texts are looked at one by one, and take the tokenizer's full path if need be.
    """

    def __init__(self, tokenizer_json: str, most: int = 400_000):
        from tokenizers import Tokenizer

        self.most, self.tokenizer = most, Tokenizer.from_str(tokenizer_json)
        self.merge = self.tokenizer.model.tokenize
        self.split = PARTS.findall
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        spare = iter(range(0x100, 0x200))  # byte-level models write other bytes as these characters
        self.letters = [chr(b) if b in printable else chr(next(spare)) for b in range(256)]

    def __missing__(self, part: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        letters = part if part.isascii() and part.isprintable() else "".join([self.letters[b] for b in part.encode()])
        ids = array("I", [token.id for token in self.merge(letters)]).tobytes()
        if len(part) <= 64:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _is_plain(text):
            return b"".join(map(self.__getitem__, self.split(text.lower())))
        return b"".join([self.encode(word) if _is_plain(word) else self._encode_fully(word) for word in WORDS.findall(text)])

    def _encode_fully(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()


def _is_plain(text: str) -> bool:
    """Only Latin-1 characters, no special tokens, and no control characters that pattern
    languages disagree about."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return "<|" not in text and not any(c in text for c in "\x1c\x1d\x1e\x1f\x85")


def cut_documents(docs: DataFrame, tokenizer_json: str, sequence: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """One row per piece of ``sequence`` ids at most, in order, with its ids and their checksum;
    ``end_id`` closes a document."""
    end = np.array([end_id], "<u4").tobytes()
    names = [c.split()[0] for c in PIECE.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(tokenizer_json)
        for batch in batches:
            rows, found = [], []
            for doc_id, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = data.as_py().decode("utf-8", "replace")
                ids = tokens.encode(text) + end
                total = len(ids) // 4
                found.append(ids)
                for start in range(0, total, sequence):
                    piece = ids[4 * start : 4 * (start + sequence)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = [pa.array(c, pa.int64()) for c in list(zip(*rows)) or [[]] * (len(names) - 1)]
            edges = np.concatenate(([0], np.cumsum(columns[2].to_numpy(), dtype=np.int64))).astype(np.int32)
            pieces = pa.ListArray.from_arrays(edges, np.frombuffer(b"".join(found), "<i4"))
            yield pa.RecordBatch.from_arrays([*columns, pieces], names)

    return id_and_bytes(docs, id_col, text_col).mapInArrow(cut, PIECE)


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset of each item, when the longest go first and each goes to the
    first bin with enough room.

    The tree's leaves are the bins' free space and each inner node holds the larger of its
    two children, so the way down to the first bin that fits is found by looking left first.
    """
    width = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * width)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for item in np.argsort(-lengths, kind="stable").tolist():
        size, node = int(lengths[item]), 1
        while node < width:
            node = 2 * node if free[2 * node] >= size else 2 * node + 1
        bins[item], offsets[item] = node - width, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_documents(
    docs: DataFrame, tokenizer_json: str, sequence: int = 2048, end_id: int = 1,
    group_documents: int = 5000, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every piece of every document with its token ids and its place: ``doc_id, start, length,
    ids_crc32, doc_tokens, ids, sequence_id, offset``. A sequence is its pieces' ``ids`` by ``offset``.

    ``tokenizer_json`` is the text of a tokenizer file, which travels with the function. A
    null or empty text is one piece holding only ``end_id``. The pieces of about
    ``group_documents`` documents, fewer if texts are long, are packed together, drawn by a hash of id,
    start and checksum; repeated rows are packed each time. Sequence ids are unique but not dense. No documents give no pieces.
    """
    # Ids travel with the pieces, so long texts count by the sequences they may fill.
    rows, size = docs.agg(F.count(F.lit(1)), F.sum(F.octet_length(text_col))).first()
    groups = max(1, -(-max(rows, (size or 0) // (4 * sequence)) // group_documents))
    pieces = cut_documents(docs, tokenizer_json, sequence, end_id, id_col, text_col)
    group = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "start", "ids_crc32"), F.lit(groups))

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["doc_id", "start", "ids_crc32"], ignore_index=True)
        bins, offsets = first_fit_decreasing(rows.length.to_numpy(), sequence)
        return rows.drop(columns="_group").assign(sequence_id=(key[0] << 32) + bins, offset=offsets)

    schema = PIECE + ", sequence_id long, offset long"
    return pieces.withColumn("_group", group).groupBy("_group").applyInPandas(pack, schema)
