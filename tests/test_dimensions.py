"""Change hashes and type-2 history on rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskflow.functions.hashing import change_hash
from riskflow.operators.dimensions import scd2_apply, scd2_current, scd2_initial, scd2_replay

T1, T2, T3 = (dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (2, 9, 16))


def test_hash_sees_null_position_and_separators(spark):
    rows = [("a", None, "b"), ("a", "b", None), ("a|", "b", "c"), ("a", "|b", "c"), ("a", None, "b")]
    df = spark.createDataFrame(rows, "x string, y string, z string")
    hashes = [r[0] for r in df.select(change_hash(df, ["x", "y", "z"])).collect()]
    assert len(set(hashes[:4])) == 4 and hashes[0] == hashes[4]
    assert all(len(h) == 64 and h == h.lower() for h in hashes)


def _snapshot(spark, pairs):
    df = spark.createDataFrame(pairs, "k string, val string")
    return df.withColumn("row_hash", change_hash(df, ["val"]))


def _apply_all(spark):
    hist = scd2_initial(_snapshot(spark, [("A", "x"), ("B", "x"), ("C", "x")]), ["k"], T1)
    hist = scd2_apply(hist, _snapshot(spark, [("A", "x"), ("B", "y"), ("D", "x")]), ["k"], T2)
    return scd2_apply(hist, _snapshot(spark, [("B", "x")]), ["k"], T3)


def _as_rows(df):
    return sorted(
        (r["k"], r["val"], r["version"], r["effective_start"], r["effective_end"], r["is_current"]) for r in df.collect()
    )


def test_history_fixture(spark):
    t1, t2, t3 = (t.replace(tzinfo=None) for t in (T1, T2, T3))
    assert _as_rows(_apply_all(spark)) == [
        ("A", "x", 1, t1, None, True),
        ("B", "x", 1, t1, t2, False),
        ("B", "x", 3, t3, None, True),
        ("B", "y", 2, t2, t3, False),
        ("C", "x", 1, t1, None, True),
        ("D", "x", 1, t2, None, True),
    ]


def test_reapplying_a_snapshot_changes_nothing(spark):
    hist = _apply_all(spark)
    again = scd2_apply(hist, _snapshot(spark, [("B", "x")]), ["k"], T3)
    assert _as_rows(again) == _as_rows(hist)


def test_one_current_row_per_key(spark):
    current = scd2_current(_apply_all(spark))
    assert current.count() == current.select("k").distinct().count() == 4


def test_null_and_conflicting_keys_are_rejected(spark):
    snap = _snapshot(spark, [("A", "x"), (None, "x"), ("E", "x"), ("E", "y")])
    assert [r["k"] for r in scd2_initial(snap, ["k"], T1).collect()] == ["A"]


def test_key_with_only_closed_rows_reopens(spark):
    closed = scd2_initial(_snapshot(spark, [("A", "x")]), ["k"], T1).withColumns(
        {"is_current": F.lit(False), "effective_end": F.lit(T2).cast("timestamp")}
    )
    out = scd2_apply(closed, _snapshot(spark, [("A", "x")]), ["k"], T3)
    assert sorted((r["version"], r["is_current"]) for r in out.collect()) == [(1, False), (2, True)]


def test_replay_equals_applying_in_order(spark):
    loads = [(T1, [("A", "x"), ("B", "x"), ("C", "x")]), (T2, [("A", "x"), ("B", "y"), ("D", "x")]), (T3, [("B", "x")])]
    frames = [_snapshot(spark, pairs).withColumn("load_time", F.lit(t).cast("timestamp")) for t, pairs in loads]
    stacked = frames[0].unionByName(frames[1]).unionByName(frames[2])
    assert _as_rows(scd2_replay(stacked, ["k"], "load_time")) == _as_rows(_apply_all(spark))
