"""The pipeline's stages on the sample tables, after a failure, and on rows without ids or with repeated ids."""

from __future__ import annotations

import pytest

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates
from riskflow.sources.tables import TableStore


def test_one_document_of_each_near_duplicate_group_stays(spark):
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [
        (None, text("a")), (None, text("a")), (None, text("b")), (None, text("c")),  # three texts without an id
        (1, text("d")), (1, text("e")), (1, text("e")),  # two texts under one id
        (2, text("c")), (3, text("d")), (4, text("f")),
    ]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = [(r.doc_id, r.text[0]) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, "a"), (None, "b"), (2, "c"), (1, "d"), (1, "e"), (4, "f")], key=str)
    assert drop_near_duplicates(spark, docs.limit(0), "").count() == 0


def test_a_failed_run_goes_on_and_every_stage_does_its_part(spark, sample_dir, tmp_path, monkeypatch):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:3], (stages[3][0], lambda *_: 1 / 0), stages[4]])
    with pytest.raises(ZeroDivisionError):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    # The complete stages are read, not run again.
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*((name, None) for name, _ in stages[:3]), *stages[3:]])
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).toPandas()
    store = TableStore(spark, root=str(tmp_path))
    before = spark.read.parquet(f"{sample_dir}/documents.parquet").select(*corpus_pipeline.COLUMNS).toPandas().set_index("doc_id")
    items = [" ".join(r.text.lower().split()) for r in spark.read.parquet(f"{sample_dir}/benchmark.parquet").collect()]
    for name, _ in stages[:4]:
        after = store.read(name.replace(" ", "_")).toPandas().set_index("doc_id")
        assert list(after.columns) == list(before.columns) and set(after.index) <= set(before.index)
        if name == "quality rules":
            assert after["text"].str.split().str.len().min() >= 50
        if name == "near duplicates":
            assert not after["text"].duplicated().any()
        if name == "benchmark decontamination":
            assert not any(item in " ".join(text.lower().split()) for text in after["text"] for item in items)
        if name == "personal data":
            assert len(after) == len(before) and not after["text"].str.contains(r"\w@\w+\.\w").any() and (after["n_chars"] == after["text"].str.len()).all()
        before = after
    assert set(pieces["doc_id"]) == set(before.index)
    whole = pieces.groupby("doc_id").agg(length=("length", "sum"), tokens=("doc_tokens", "first"))
    assert (whole["length"] == whole["tokens"]).all()
    assert (pieces["ids"].map(len) == pieces["length"]).all()
