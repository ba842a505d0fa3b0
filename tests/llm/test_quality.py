"""Quality rules: counts against a plain count, held-out accuracy, constraints, odd rows."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskflow.llm.quality import COUNTS, RATIOS, count_text, fit_boosted_trees, fit_quality_model, judge_quality

TEXTS = st.lists(st.sampled_from(["a", "bc", "d#", "é", " ", "\n", "\t", "\x0b", "\xa0", "|"]), max_size=40).map("".join)


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


@settings(max_examples=300, deadline=None)
@given(TEXTS)
def test_counts_equal_a_plain_count(text):
    assert count_text(text.encode())[:5] == plain_counts(text)


def test_held_out_accuracy_and_monotonic_scores():
    rng = np.random.default_rng(7)
    x = rng.uniform(0, 1, (4000, 3))
    y = (x[:, 0] + 0.3 * x[:, 1] + rng.normal(0, 0.05, 4000) < 0.7).astype(float)
    model = fit_boosted_trees(x[:2000], y[:2000], [-1, 0, 0])
    assert ((model.score(x[2000:]) > 0) == y[2000:]).mean() > 0.93
    steps = np.linspace(-1, 2, 200)
    for others in rng.uniform(0, 1, (20, 2)):
        scores = model.score(np.column_stack([steps, np.tile(others, (200, 1))]))
        assert (np.diff(scores) <= 1e-12).all()


def test_one_class_or_no_rows_give_a_model_that_keeps_everything():
    none = np.zeros((0, len(RATIOS)))
    assert fit_boosted_trees(none, np.zeros(0), [0] * len(RATIOS)).score(np.ones((2, len(RATIOS)))).min() > 0
    assert (fit_boosted_trees(np.ones((5, 1)), np.zeros(5), [0]).score(np.ones((2, 1))) > 0).all()


def test_model_tells_good_documents_from_bad_ones(spark, odd_dir):
    docs, labels = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("documents", "labels"))
    labels = labels.dropna()
    model = fit_quality_model(docs, labels.filter("doc_id % 2 = 0"))
    judged = judge_quality(docs, model, name="verdict").join(labels.filter("doc_id % 2 = 1"), "doc_id").filter("NOT verdict.base_failed")
    rows = judged.select("verdict.kept", "quality").collect()
    assert np.mean([kept == (good == 1) for kept, good in rows]) > 0.9


def test_odd_rows(spark):
    # "quality" clashes with the new column and is replaced.
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "x"), (2, "word " * 60, "x"), (2, "word " * 60, "x")], "doc_id long, text string, quality string")
    model = fit_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    rows = judge_quality(docs, model).select("doc_id", "quality.*").collect()
    assert len(rows) == 4 and all(r.base_failed and not r.kept for r in rows)
    assert judge_quality(docs.limit(0), model).collect() == []
    assert set(COUNTS) < set(rows[0].asDict())
