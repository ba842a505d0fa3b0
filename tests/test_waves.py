"""Jobs over arriving messages: batch sizes, restarts and late or repeated readings change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from riskflow.plans.telemetry import READINGS
from riskflow.sources.tables import TableStore
from riskflow.streaming.counts import current_alarm_counts, hourly_alarm_counts, update_alarm_counts
from riskflow.streaming.limits import FIELDS, LIMITS_TABLE, take_in

SCHEMA = "device_id string, timestamp long, PID string, value double, alarm_class int"
HOUR = 3_600_000


def rows(df):
    return sorted(map(repr, df.collect()))


def test_live_counts_after_restarts(spark, tmp_path):
    # Made-up readings: repeats, a late one, null devices, classes out of range, times that are missing or too large.
    parts = [
        [("a", 5, "S", 1.0, 3), ("a", 5, "S", 1.0, 3), ("b", HOUR, "S", None, 9), (None, 7, "S", 1.0, None)],
        [("a", 5, "S", 1.0, 3), ("a", 9, "S", 1.0, 4), ("a", None, "S", 1.0, 4), ("b", 3 * HOUR - 1, None, 2.0, 2)],
        [("b", HOUR + 1, "S", 5.0, 1), (None, 7, "S", 1.0, None), ("c", -1, "S", 0.0, -3), ("c", 1 << 62, "S", 0.0, 1)],
    ]
    source, store = str(tmp_path / "in"), TableStore(spark, root=str(tmp_path / "out"))
    for part in parts:
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        readings = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        update_alarm_counts(readings, store, "counts", str(tmp_path / "checkpoint"))
    got = current_alarm_counts(store, "counts")
    assert rows(got) == rows(hourly_alarm_counts(spark.createDataFrame(sum(parts, []), SCHEMA)))
    hour = (F.unix_seconds("hour_start") / 3600).cast("int")
    counts = {(r[0], r[1]): tuple(r[2:]) for r in got.select("device_id", hour, "readings", "high_alarms", "max_alarm_class").collect()}
    assert counts == {("a", 0): (2, 2, 4), ("b", 1): (2, 0, 1), ("b", 2): (1, 0, 2), (None, 0): (1, 0, 0), ("c", -1): (1, 0, 0)}


def test_an_interrupted_batch_is_taken_in_once(spark, tmp_path, monkeypatch):
    store = TableStore(spark, root=str(tmp_path))
    batches = [[("a", i, "S", float(i), 0) for i in range(5)], [("a", i, "S", float(i), 0) for i in range(3, 9)] + [(None,) * 5]]
    frame = lambda k: spark.createDataFrame(batches[k], SCHEMA)
    take_in(frame(0), 0, store)
    replace = TableStore.overwrite
    monkeypatch.setattr(TableStore, "overwrite", lambda self, df, name, *a: 1 / 0 if name == LIMITS_TABLE else replace(self, df, name, *a))
    with pytest.raises(ZeroDivisionError):
        take_in(frame(1), 1, store)
    monkeypatch.undo()
    for _ in range(2):
        take_in(frame(1), 1, store)
    limits = store.read(LIMITS_TABLE).first()
    assert (limits.n, limits.mean, limits.least, limits.most) == (9, 4.0, 0.0, 8.0) and limits.squares == pytest.approx(60)
    assert store.read("stream_distinct_readings").select(*FIELDS).count() == 10
