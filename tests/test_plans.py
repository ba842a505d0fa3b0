"""Plan checks: no Python UDF on any job, one scan for the position split, and storage
round trips that depend on how Spark slices and writes."""

from __future__ import annotations

import uuid

import pytest
from riskflow.operators.keys import number_rows
from riskflow.plans import dimensions, generation, policies, telemetry

JOBS = [
    telemetry.device_risk_ranking,
    telemetry.reading_quality_counts,
    policies.policy_quality_counts,
    generation.historical_claims,
    generation.sample_signal_values,
    generation.classify_by_band,
    dimensions.policyholder_dim,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf(spark, sample_dir, job):
    plan = _plan(job(spark, sample_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_position_split_scans_once(spark, sample_dir):
    raw = spark.read.parquet(f"{sample_dir}/telemetry_raw.parquet")
    plan = _plan(telemetry.parse_readings(raw))
    assert plan.count("FileScan") == 1
    assert "Union" not in plan


def test_keys_are_distinct_without_exchange_reuse(spark):
    reuse = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        numbered = number_rows(spark.range(50_000).selectExpr("id % 977 AS a", "id % 13 AS b"), "n")
        assert sorted(r.n for r in numbered.select("n").collect()) == list(range(50_000))
    finally:
        spark.conf.set("spark.sql.exchange.reuse", reuse)
