"""Benchmark decontamination: passages of benchmark items in documents, edits allowed.

Items are searched by overlapping windows that begin every few bytes. A window with k edits
still shares a known number of its character q-grams with the text, all on nearby
diagonals (text position minus item position). So the q-grams of a text that occur in an
item are counted in two overlapping bands of diagonals, whole stretches at once where the same
items share them. In bands that reach the bound they are counted again for each window, and a
banded alignment decides on the windows that reach it too. No window within the edit budget
is missed, so neither is any passage that is longer than a window by the distance between
two, wherever it begins. Items too short for that are matched exactly, as whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 12  # bytes; long enough to be rare by chance
FILTER_BITS = 20
TEXT_AT_ONCE = 1 << 20
MATCHES_AT_ONCE = 1 << 22
BANDS_AT_ONCE = 1 << 16
ALIGNED_AT_ONCE = 1 << 13
_HIT = pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64())])


def normalize(data: bytes) -> bytes:
    """A-Z lower-cased, words joined by single spaces."""
    return b" ".join(data.lower().split())


def grams(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the q-gram that starts at each byte, as far as it is whole."""
    out = text.astype(np.uint64)
    for size in (1, 2, 4):
        out = out[:-size] | out[size:] << np.uint64(8 * size)
    return out[: 8 - GRAM] * np.uint64(0x9E3779B97F4A7C15) ^ out[GRAM - 8 :] * np.uint64(0xC2B2AE3D27D4EB4F)


def _slot(gram: np.ndarray) -> np.ndarray:
    return gram >> np.uint64(64 - FILTER_BITS)


@dataclass
class Windows:
    """The windows of benchmark items: per item its id, first byte in ``text``, last window's
    start, and its windows' length and edit budget; the sorted distinct q-grams with the
    (item, place) pairs where each occurs; and the q-gram that follows it at every one of these
    and occurs nowhere else, if there is one (else -1)."""

    item: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    last: np.ndarray
    length: np.ndarray
    budget: np.ndarray
    step: int
    gram: np.ndarray
    first: np.ndarray
    owner: np.ndarray
    place: np.ndarray
    follower: np.ndarray
    met: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, bytes]], size: int, edit_share: float, step: int) -> Windows:
        texts = [np.frombuffer(data, np.uint8) for _, data in items]
        sizes = np.array([len(x) for x in texts], np.int64)
        lengths = np.minimum(sizes, size)
        found = [grams(x) for x in texts]
        gram = np.concatenate([*found, np.zeros(0, np.uint64)])
        owner = np.repeat(np.arange(len(texts)), [len(x) for x in found])
        place = np.concatenate([*(np.arange(len(x)) for x in found), np.zeros(0, np.int64)]).astype(np.int64)
        order = np.argsort(gram, kind="stable")
        distinct, first = np.unique(gram[order], return_index=True)
        number = np.searchsorted(distinct, gram)
        after = np.where(np.append(owner[1:] == owner[:-1], np.zeros(min(1, len(owner)), bool)), np.append(number[1:], number[:1]), -1)[order]
        times = np.diff(np.append(first, len(gram)))
        follower = np.minimum.reduceat(after, first) if len(first) else after
        follower = np.where((follower == np.maximum.reduceat(after, first)) & (times[follower] == times), follower, -1) if len(first) else after
        met = np.zeros(1 << FILTER_BITS, bool)
        met[_slot(distinct)] = True
        # At most as many edits as leave one shared q-gram for certain.
        budget = np.minimum((edit_share * lengths).astype(np.int64), lengths // GRAM - 1)
        return cls(
            np.array([item_id for item_id, _ in items], np.int64), np.concatenate([*texts, np.zeros(0, np.uint8)]), np.cumsum(sizes) - sizes,
            sizes - lengths, lengths, budget, step, distinct, np.append(first, len(gram)), owner[order], place[order], follower, met)

    def runs(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where stretches of the text begin that occur in the items, all their q-grams in the same ones;
        the first q-gram of each, and how many there are."""
        none = np.zeros(0, np.int64)
        if len(text) < GRAM or not len(self.gram):
            return none, none, none
        gram = grams(text)
        at = np.flatnonzero(self.met[_slot(gram)])
        k = np.minimum(np.searchsorted(self.gram, gram[at]), len(self.gram) - 1)
        same = self.gram[k] == gram[at]
        at, k = at[same], k[same]
        first = np.flatnonzero(np.append(np.ones(min(1, len(at)), bool), (at[1:] != at[:-1] + 1) | (self.follower[k[:-1]] != k[1:])))
        return at[first], k[first], np.diff(np.append(first, len(at)))

    def candidates(self, size: int, at: np.ndarray, k: np.ndarray, run: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """From the runs of a text of ``size`` bytes: windows, as item and start, and the text positions
        at which bands that reach the q-gram bound begin."""
        if not len(at):
            return
        times = self.first[k + 1] - self.first[k]
        entry = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(self.first[k], times)
        item, place, run = self.owner[entry], self.place[entry], np.repeat(run, times)
        width, least = np.maximum(self.budget, 1), self.length + 1 - GRAM * (self.budget + 1)
        longest = int((self.last + self.length).max())
        bands = size + longest + 2
        band = item * bands + (np.repeat(at, times) - place + longest) // width[item] + 1  # never negative
        # A band holds its own diagonals and the next ones: any two neighbours overlap.
        band, place, run = np.concatenate((band, band - 1)), np.concatenate((place, place)), np.concatenate((run, run))
        order = np.argsort(band, kind="stable")
        band, place, run = band[order], place[order], run[order]
        first = np.flatnonzero(np.append(True, band[1:] != band[:-1]))
        each = np.diff(np.append(first, len(band)))
        enough = np.add.reduceat(run, first) >= least[band[first] // bands]
        first, each = first[enough], each[enough]
        for some in range(0, len(first), BANDS_AT_ONCE):
            own, runs = band[first[some : some + BANDS_AT_ONCE]], each[some : some + BANDS_AT_ONCE]
            rank = np.repeat(np.arange(len(own)), runs)
            member = np.arange(len(rank)) - np.repeat(np.cumsum(runs) - runs, runs) + np.repeat(first[some : some + BANDS_AT_ONCE], runs)
            begin = np.sort(rank * longest + place[member])
            end = np.sort(rank * longest + place[member] + run[member])
            # The windows of each item with such a band, and the q-grams that each has there.
            item = own // bands
            windows = -(-self.last[item] // self.step) + 1
            rank = np.repeat(np.arange(len(own)), windows)
            start = np.minimum((np.arange(len(rank)) - np.repeat(np.cumsum(windows) - windows, windows)) * self.step, self.last[item[rank]])
            item, low = item[rank], rank * longest + start
            enough = _covered(begin, end, low + self.length[item] - GRAM + 1) - _covered(begin, end, low) >= least[item]
            item, start, rank = item[enough], start[enough], rank[enough]
            yield item, start, (own[rank] % bands - 1) * width[item] - longest + start


def _covered(begin: np.ndarray, end: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How much of the stretches from ``begin`` to ``end``, each sorted, lies before each x."""

    def before(edge: np.ndarray) -> np.ndarray:
        n = np.searchsorted(edge, x)
        return n * x - np.concatenate(([0], np.cumsum(edge)))[n]

    return before(begin) - before(end)


def align(patterns: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the fewest edits between a pattern and a part of its text that begins among
    the first ``width`` diagonals and stays on them; and the diagonal where that part ends."""
    patterns, texts = np.ascontiguousarray(patterns.T), np.ascontiguousarray(texts.T)
    length = len(patterns)
    cost = np.zeros((width + 1, patterns.shape[1]), np.min_scalar_type(length + 2 * width))
    cost[-1] = length  # beyond the band
    for row in range(length):
        now = cost[:-1] + (texts[row : row + width] != patterns[row])
        np.minimum(now, cost[1:] + 1, out=now)
        reach = 1
        while reach < width:  # bytes that only the text has lead to later diagonals
            now[reach:] = np.minimum(now[reach:], now[:-reach] + reach)
            reach *= 2
        cost[:-1] = now
    return cost[:-1].min(axis=0).astype(np.int64), cost[:-1].argmin(axis=0)


def find_passages(text: bytes, windows: Windows) -> list[tuple[int, int, int, int]]:
    """``(item_id, start, end, edits)`` of every window found in a normalized text."""
    at, k, run = windows.runs(np.frombuffer(text, np.uint8))
    overlap = 2 * int(windows.length.max(initial=0))
    if (windows.first[k + 1] - windows.first[k]).sum() > MATCHES_AT_ONCE and len(text) > 4 * overlap:
        # A text full of phrases that many items share is searched in overlapping halves. Each
        # gives the hits around which it is whole.
        half = len(text) // 2
        border = 2 * half + overlap
        hits = [hit for hit in find_passages(text[: half + overlap], windows) if hit[1] + hit[2] < border]
        later = [(item, start + half, end + half, edits) for item, start, end, edits in find_passages(text[half:], windows)]
        return hits + [hit for hit in later if hit[1] + hit[2] >= border]
    return [hit for found in windows.candidates(len(text), at, k, run) for hit in _verify(text, windows, *found)]


def _verify(text: bytes, windows: Windows, item: np.ndarray, offset: np.ndarray, start: np.ndarray) -> list[tuple[int, int, int, int]]:
    """The candidates whose alignment keeps the edit budget."""
    hits = []
    for length in np.unique(windows.length[item]):  # nearly all windows have one length
        chosen = np.flatnonzero(windows.length[item] == length)
        budget = int(windows.budget[item[chosen[0]]])
        reach = max(budget, 1)
        width = 4 * reach + 1  # two bands, and the edits' drift to either side
        room = int(length) + width  # a band may begin so far before the text
        padded = np.frombuffer(bytes(room) + text + bytes(2 * room), np.uint8)
        sliding = np.lib.stride_tricks.sliding_window_view
        for at in range(0, len(chosen), ALIGNED_AT_ONCE):
            same = chosen[at : at + ALIGNED_AT_ONCE]
            begin = start[same] - reach
            texts = sliding(padded, length + width)[begin + room]
            patterns = sliding(windows.text, length)[windows.begin[item[same]] + offset[same]]
            edits, end = align(patterns, texts, width)
            stop = np.minimum(len(text), begin + end + length)
            near = edits <= budget
            hits += zip(windows.item[item[same]][near].tolist(), np.maximum(0, stop - length)[near].tolist(), stop[near].tolist(), edits[near].tolist())
    return hits


def search_texts(texts: list[bytes], windows: Windows) -> list[list[dict]]:
    """For each text one entry per item found: first and last word (counted from 0) of all its
    windows together, and the fewest edits. Short texts are searched together, long ones in
    overlapping parts, so memory doesn't grow with a text."""
    longest = 2 * int(windows.length.max(initial=0))
    found: list[dict[int, list[int]]] = [{} for _ in texts]
    parts: list[tuple[int, int, bytes]] = []

    def search() -> None:
        joined = b"\0".join(part for _, _, part in parts)
        begins = np.cumsum([0, *(len(part) + 1 for _, _, part in parts)])
        for item, start, end, edits in find_passages(joined, windows):
            k = int(np.searchsorted(begins, (start + end) // 2, "right")) - 1
            row, words_before, part = parts[k]
            first = words_before + part.count(b" ", 0, max(0, start - int(begins[k])))
            last = words_before + part.count(b" ", 0, max(0, end - int(begins[k]) - 1))
            old = found[row].get(item, [first, last, edits])
            found[row][item] = [min(old[0], first), max(old[1], last), min(old[2], edits)]
        parts.clear()

    waiting = 0
    for row, data in enumerate(texts):
        text = normalize(data)
        for start in range(0, max(1, len(text) - longest), TEXT_AT_ONCE):
            part = text[start : start + TEXT_AT_ONCE + longest]
            parts.append((row, text.count(b" ", 0, start), part))
            waiting += len(part)
            if waiting >= TEXT_AT_ONCE:
                search()
                waiting = 0
    if parts:
        search()
    return [[{"item_id": i, "first_word": a, "last_word": b, "edits": e} for i, (a, b, e) in sorted(x.items())] for x in found]


def _searcher(windows: Windows):
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(search_texts(texts.to_pylist(), windows), pa.list_(_HIT))

    return search


def search_short_items(texts: list[bytes], items: list[tuple[int, bytes]]) -> list[list[dict]]:
    """For each text one entry per item that occurs in it as a sequence of whole words: the first and
    last word of all its occurrences together."""
    starting: dict[bytes, list[tuple[int, list[bytes]]]] = {}
    for item_id, item in items:
        words = item.split(b" ")
        starting.setdefault(words[0], []).append((item_id, words))
    found = []
    for text in texts:
        words, hits = text.lower().split(), {}
        for at, word in enumerate(words):
            for item_id, own in starting.get(word, ()):
                if words[at : at + len(own)] == own:
                    hits[item_id] = (hits.get(item_id, (at,))[0], at + len(own) - 1)
        found.append([{"item_id": i, "first_word": first, "last_word": last, "edits": 0} for i, (first, last) in sorted(hits.items())])
    return found


def _short_searcher(items: list[tuple[int, bytes]]):
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(search_short_items(texts.to_pylist(), items), pa.list_(_HIT))

    return search


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, most: int) -> Iterator[list[tuple[int, bytes]]]:
    """Normalized items with at least one word, in blocks of about ``most`` bytes."""
    block, size = [], 0
    rows = benchmark.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")).dropna().distinct()
    for item_id, data in rows.toLocalIterator():
        text = normalize(bytes(data))
        if text:
            block.append((item_id, text))
            size += len(text)
        if size >= most:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, name: str = "passages", window: int = 96, step: int = 8, edit_share: float = 0.05,
    short_item: int = 32, block_bytes: int = 2_000_000, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Add an array column ``name`` with ``item_id, first_word, last_word, edits`` of every benchmark
    item of which a document holds at least one window. Windows of ``window`` bytes begin every
    ``step`` bytes, so a quoted part of ``window + step - 1`` bytes always holds one.

    Case and white space don't matter. ``edit_share`` of a window's bytes may differ. Items
    shorter than ``short_item`` bytes are found only unchanged and as whole words; a benchmark
    with single common words as items would therefore match nearly every document. Null texts
    and texts without words, on either side, match nothing. The benchmark is sent to the
    tasks in blocks of ``block_bytes``, all searched in one pass over the documents. All rows
    and other columns stay; an existing column called ``name`` is replaced.
    """
    data = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    schema = "array<struct<item_id: long, first_word: long, last_word: long, edits: long>>"
    found = []
    for block in _blocks(benchmark, item_id_col, item_text_col, block_bytes):
        long, short = ([x for x in block if (len(x[1]) < short_item) == is_short] for is_short in (False, True))
        searches = [_searcher(Windows.build(long, window, edit_share, step))] if long else []
        searches += [_short_searcher(short)] if short else []
        found += [F.arrow_udf(search, schema).asNondeterministic()(data) for search in searches]
    return docs.withColumn(name, F.concat(*found) if found else F.array().cast(schema))
