"""Reading operators on rows built here: splits, duplicates, outliers, bands and risk."""

from __future__ import annotations

from riskflow import domain
from riskflow.operators.readings import drop_exact_duplicates, flag_anomalies, flag_outliers, split_numeric_readings

READING = "device_id string, timestamp long, PID string, value double, alarm_class int"


def test_position_parts_are_independent(spark):
    rows = [("POSITION", v) for v in ["1,2,3", "1,2", "1,x,3", "1,2,3,4", "", None]] + [("RPM", "7"), ("RPM", "NaN")]
    df = spark.createDataFrame(rows, "PID string, value string")
    out = split_numeric_readings(df, "PID", "value", "POSITION", domain.POSITION_PARTS).collect()
    assert len(out) == 3 + 2 + 2 + 3 + 1
    assert sorted(r["PID"] for r in out if r["PID"] != "RPM") == sorted(
        ["POSITION_LAT", "POSITION_LON", "POSITION_ALT"] * 2 + ["POSITION_LAT", "POSITION_LON"] + ["POSITION_LAT", "POSITION_ALT"]
    )


def _readings(spark, values, pid="S"):
    return spark.createDataFrame([("d", i, pid, float(v), 0) for i, v in enumerate(values)], READING)


def test_outlier_needs_enough_rows(spark):
    flagged = flag_outliers(_readings(spark, [0] * 17 + [100])).collect()
    assert [r["VALUE_OUTLIER"] for r in flagged if r["value"] == 100] == [True]
    not_flagged = flag_outliers(_readings(spark, [0] * 16 + [100])).collect()
    assert not any(r["VALUE_OUTLIER"] for r in not_flagged)


def test_constant_and_single_signals_are_never_flagged(spark):
    df = _readings(spark, [0.1, 0.1, 0.1], "C").unionByName(_readings(spark, [5.0], "ONE"))
    assert [r["VALUE_OUTLIER"] for r in flag_outliers(df).collect()] == [False] * 4


def test_null_value_or_signal_gives_null_flag(spark):
    df = spark.createDataFrame([("d", 1, None, 1.0, 0), ("d", 2, "S", None, 0), ("d", 3, "S", 1.0, 0)], READING)
    assert sorted((r["timestamp"], r["VALUE_OUTLIER"]) for r in flag_outliers(df).collect()) == [(1, None), (2, None), (3, False)]


def test_duplicates_compare_nulls_equal(spark):
    rows = [("d", None, "S", 1.0, None)] * 3 + [("d", 1, "S", 1.0, 9), ("d", 1, "S", 1.0, 7)]
    assert drop_exact_duplicates(spark.createDataFrame(rows, READING)).count() == 3


def test_anomaly_three_valued_logic(spark):
    rows = [(False, 3), (False, None), (None, 1), (None, 4), (True, 0)]
    df = spark.createDataFrame(rows, "VALUE_OUTLIER boolean, alarm_class int")
    assert [r["is_anomaly"] for r in flag_anomalies(df).collect()] == [True, False, None, True, True]
