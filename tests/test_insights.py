"""Alarm cascades and hotspots against reference SQL, claim factors by their optimum's laws."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from riskflow.operators.alarms import alarm_followers, readings_by_cell
from riskflow.operators.odds import odds_by_level
from riskflow.plans import insights

from .compare import assert_same_rows, duckdb_over

MINUTE = 60_000


@pytest.mark.parametrize("job, sql", [
    (insights.alarm_cascades, insights.ALARM_CASCADES_SQL), (insights.anomaly_hotspots, insights.ANOMALY_HOTSPOTS_SQL)])
def test_jobs_equal_reference_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)


def test_alarms_are_followed_across_slots_but_not_at_once(spark):
    rows = [("a", 59 * MINUTE, "RPM"), ("a", 59 * MINUTE, "TEMP"), ("a", 119 * MINUTE, "TEMP"), ("a", 120 * MINUTE, "RPM"),
            ("a", 181 * MINUTE, "TEMP"), ("b", 1, "RPM"), ("b", 1, "RPM"), ("b", 2, "TEMP"), ("A", 3, "TEMP"), (None, 1, "RPM"), ("b", None, "TEMP")]
    alarms = spark.createDataFrame(rows, "device_id string, timestamp long, PID string")
    got = {(r.first_pid, r.next_pid): tuple(r)[2:] for r in alarm_followers(alarms).collect()}
    assert got == {
        ("RPM", "TEMP"): (4, 3, 0.75, (60 * MINUTE + 2) / 3, 2),
        ("TEMP", "RPM"): (5, 1, 0.2, 1.0 * MINUTE, 1),
    }
    assert alarm_followers(alarms.limit(0)).count() == 0


def test_readings_stay_at_the_last_fix_for_half_an_hour(spark):
    at = lambda t, lat, lon: [("a", t, "POSITION_LAT", lat, None), ("a", t, "POSITION_LON", lon, False)]
    rows = at(29 * MINUTE, 47.19, -8.51) + at(29 * MINUTE, 47.31, -8.49) + at(61 * MINUTE, 91.0, 8.0)
    rows += [("a", t * MINUTE, "RPM", 1.0, t == 59) for t in (28, 29, 59, 60)] + [("b", 30 * MINUTE, "RPM", 1.0, True), (None, 1, "RPM", 1.0, True)]
    readings = spark.createDataFrame(rows, "device_id string, timestamp long, PID string, value double, is_anomaly boolean")
    got = {(r.lat_cell, r.lon_cell): (r.readings, r.anomalies, r.devices) for r in readings_by_cell(readings).collect()}
    assert got == {(471, -86): (6, 1, 1), (None, None): (5, 1, 2)}


def test_readings_are_dealt_out_before_they_are_combined(spark):
    rows = [(f"d{i % 3}", i * MINUTE, pid, float(i % 50), i % 7 == 0) for i in range(100) for pid in ("POSITION_LAT", "POSITION_LON", "RPM")]
    readings = spark.createDataFrame(rows, "device_id string, timestamp long, PID string, value double, is_anomaly boolean")
    dealt = readings_by_cell(readings, readings_per_task=20)
    plan = dealt._jdf.queryExecution().executedPlan().toString()
    above, below = plan.split("REPARTITION_BY_NUM")
    assert "Aggregate" in above and "Aggregate" not in below  # no task combines a whole input split
    assert above.rstrip(", ").endswith(" 16)")
    assert sorted(dealt.collect()) == sorted(readings_by_cell(readings).collect())


def test_claim_factors_fit_best(spark, data_dir):
    rows = insights.claim_risk_factors(spark, data_dir).collect()
    base = [r for r in rows if r.factor == "base"]
    assert len(base) == 1 and base[0].level is None and base[0].expected_claims == pytest.approx(base[0].claims, rel=1e-4)
    for factor in insights.CLAIM_FACTORS:
        own = [r for r in rows if r.factor == factor]
        assert sum(r.policies for r in own) == base[0].policies and sum(r.claims for r in own) == base[0].claims
        assert math.prod(r.odds_ratio for r in own) == pytest.approx(1, rel=1e-3)
        assert all(r.claims - r.expected_claims == pytest.approx(math.log(r.odds_ratio), abs=2e-3) for r in own)


def test_claim_factors_need_both_outcomes(spark):
    rows = spark.createDataFrame([("x", 1), (None, 1)], "use string, flag int")
    assert odds_by_level(rows, F.col("flag") == 1, ["use"]).count() == 0
    assert {r.level for r in odds_by_level(rows.union(rows.withColumn("flag", F.lit(0))), F.col("flag") == 1, ["use"]).collect()} == {"x", None}


def test_claim_factors_in_a_session_with_job_tags(spark):
    rows = spark.createDataFrame([("x", 1), ("x", 1), ("x", 0), (None, 1), (None, 0), (None, 0)], "use string, flag int")
    spark.addTag("nightly")
    try:
        got = {(r.factor, r.level): r for r in odds_by_level(rows, F.col("flag") == 1, ["use"]).collect()}
    finally:
        spark.removeTag("nightly")
    assert {k: (r.policies, r.claims) for k, r in got.items()} == {("use", "x"): (3, 2), ("use", None): (3, 1), ("base", None): (6, 3)}
    assert all(r.claims - r.expected_claims == pytest.approx(math.log(r.odds_ratio), abs=1e-6) for r in got.values())
