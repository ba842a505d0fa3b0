"""Quality rules: fixed limits on document statistics, then boosted trees.

One pass over each whole text counts words, symbols, repeated lines and repeated
three-word windows. Two fixed limits reject very short and very repetitive documents.
The rest are judged by gradient-boosted trees over ratios of the same counts, trained
on labelled documents. The trees are flattened into arrays, so a batch is scored with
a few numpy lookups per tree level. Chosen ratios can only lower a score as they rise
(monotonic constraints), so a document never gains by holding more symbols or repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COUNTS = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
    "n_lines", "n_upper", "n_digits", "n_marks", "n_stops",
)
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Ratio -> direction in which it may move the score: -1 only down, 0 either way.
RATIOS = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "dup_line_share": -1,
    "repeat_word_share": -1,
    "words_per_line": 0,
    "upper_share": -1,
    "digit_share": 0,
    "marks_per_word": -1,
    "stops_per_word": 0,
}


def count_repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ h[2:] * np.uint64(0x165667B19E3779F9)
    ordered = np.sort(windows)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    found = np.isin(windows, repeated)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(found)] |= found
    return int(covered.sum())


def count_text(data: bytes) -> tuple[int, ...]:
    """The ``COUNTS`` of one text. Words are runs without ASCII white space."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    without = lambda chars: len(data) - len(data.translate(None, chars))
    return (
        len(words),
        len(data.translate(None, WHITE_SPACE + CONTINUATION_BYTES)),
        without(SYMBOLS),
        len(lines) - len(set(lines)),
        count_repeated_words(words),
        len(lines),
        without(UPPER),
        without(DIGITS),
        without(b"!?"),
        without(b"."),
    )


def count_texts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([count_text(x) for x in texts], columns=COUNTS, dtype="int64")


def ratios(counts: pd.DataFrame) -> np.ndarray:
    """The ``RATIOS`` of each row of counts, as one matrix."""
    words = np.maximum(counts.n_words.to_numpy(float), 1)
    lines = np.maximum(counts.n_lines.to_numpy(float), 1)
    chars = np.maximum(counts.word_chars.to_numpy(float), 1)
    return np.column_stack([
        np.log1p(counts.n_words), chars / words, counts.n_symbols / words,
        counts.n_dup_lines / lines, counts.n_repeat_words / words, words / lines,
        counts.n_upper / chars, counts.n_digits / chars, counts.n_marks / words, counts.n_stops / words,
    ])


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth, flattened: per tree, the inner nodes' features
    and thresholds in level order, and the leaves' values from left to right."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds that a row is good."""
        rows, total = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.feature.shape[1] if len(self.feature) else 0
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), int)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return total


def fit_boosted_trees(
    x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 64, l2: float = 1.0, least_weight: float = 2.0,
) -> BoostedTrees:
    """Fit logistic gradient boosting on binned features.

    ``directions[f]`` is -1 or 1 where feature f may only lower or raise the score, else
    0. A split that breaks its direction is not taken, and the two sides' leaf values
    are kept on their own side of the split's middle value further down. Without rows
    of both classes the model is a constant that keeps everything.
    """
    inner, leaves = 2**depth - 1, 2**depth
    good = y.mean() if len(y) else 1.0
    if good in (0.0, 1.0):
        return BoostedTrees(1.0, np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(c, column, "left") for c, column in zip(cuts, x.T)])
    base = float(np.log(good / (1 - good)))
    score, made = np.full(len(y), base), []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        gradient, weight = p - y, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(len(y), int)
        for at in range(inner):
            rows = np.flatnonzero(node == at)
            best, cut_bin = 1e-6, bins
            low[2 * at + 1 : 2 * at + 3], high[2 * at + 1 : 2 * at + 3] = low[at], high[at]
            bounds = None
            for f, way in enumerate(directions):
                if not len(cuts[f]) or not len(rows):
                    continue
                g = np.cumsum(np.bincount(binned[rows, f], gradient[rows], len(cuts[f]) + 1))
                h = np.cumsum(np.bincount(binned[rows, f], weight[rows], len(cuts[f]) + 1))
                gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
                left = np.clip(-gl / (hl + l2), low[at], high[at])
                right = np.clip(-gr / (hr + l2), low[at], high[at])
                whole = np.clip(-g[-1] / (h[-1] + l2), low[at], high[at])
                loss = lambda w, g, h: g * w + 0.5 * (h + l2) * w * w
                gain = loss(whole, g[-1], h[-1]) - loss(left, gl, hl) - loss(right, gr, hr)
                gain[(hl < least_weight) | (hr < least_weight) | (way * (right - left) < 0)] = 0
                if gain.max() > best:
                    k = int(gain.argmax())
                    best, cut_bin, bounds = gain[k], k, (way, (left[k] + right[k]) / 2)
                    feature[at], threshold[at] = f, cuts[f][k]
            if bounds and bounds[0]:
                way, middle = bounds
                below, above = (2 * at + 1, 2 * at + 2) if way > 0 else (2 * at + 2, 2 * at + 1)
                high[below], low[above] = middle, middle
            node[rows] = 2 * at + 1 + (binned[rows, feature[at]] > cut_bin if bounds else 0)
        leaf = node - inner
        g, h = np.bincount(leaf, gradient, leaves), np.bincount(leaf, weight, leaves)
        value = rate * np.clip(-g / (h + l2), low[inner:], high[inner:])
        score += value[leaf]
        made.append((feature, threshold, value))
    return BoostedTrees(base, *(np.array(part) for part in zip(*made)))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", **training,
) -> BoostedTrees:
    """Train on labelled documents: 1 good, 0 bad.

    At most ``sample_rows`` labels are used, picked by a hash of their ids, so the
    driver holds a fixed amount whatever the corpus size. Labels without a value, or
    without a document, are left out.
    """
    picked = (
        labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).cast("int").alias("label"))
        .dropna().distinct().orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows)
    )
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("data"))
    sample = texts.join(F.broadcast(picked), "doc_id").select(_counts_udf()(_bytes("data")).alias("c"), "label").select("c.*", "label").toPandas()
    return fit_boosted_trees(ratios(sample), (sample.label > 0).to_numpy(float), list(RATIOS.values()), **training)


def _bytes(text_col: str) -> Column:
    return F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))


def _counts_udf():
    schema = ", ".join(f"{c} long" for c in COUNTS)
    return F.pandas_udf(count_texts, schema).asNondeterministic()


def judge_quality(
    docs: DataFrame, model: BoostedTrees, text_col: str = "text", name: str = "quality",
    least_words: int = 50, most_repeated_percent: int = 50, least_odds: float = 0.0,
) -> DataFrame:
    """Add a struct column ``name`` with every count, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated_percent`` of the words in repeated three-word windows. ``kept`` is
    false for those, else whether the model's log-odds reach ``least_odds``. A null text
    counts as empty and fails. All rows and other columns stay as they are; an existing
    column called ``name`` is replaced.
    """
    schema = ", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, kept boolean"

    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = count_texts(texts)
            good = model.score(ratios(out)) >= least_odds
            out["base_failed"] = (out.n_words < least_words) | (100 * out.n_repeat_words > most_repeated_percent * out.n_words)
            out["kept"] = good & ~out.base_failed
            yield out

    # Nondeterministic, so that a filter on the verdict does not run the pass a second time.
    return docs.withColumn(name, F.pandas_udf(judge, schema).asNondeterministic()(_bytes(text_col)))
