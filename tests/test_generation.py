"""Claims and fleet generation: laws that hold whatever the random draws."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from riskflow.plans import generation

AS_OF = dt.date(2026, 3, 30)

# Four made-up policies for three people, already typed.
POLICIES = [
    (1, 101, 2, 4500.0, 1, 3200.0),
    (2, 102, 0, 0.0, 0, 0.0),
    (3, 103, 3, 12000.0, 1, 8000.0),
    (1, 104, 1, 900.0, 0, 0.0),
]
POLICY_SCHEMA = "ID long, POLICY_ID long, CLM_FREQ int, OLDCLAIM double, CLAIM_FLAG int, CLM_AMT double"


def test_reconcile_bound_on_sample_policies(spark, sample_dir):
    row = generation.reconcile_claim_totals(spark, sample_dir).first()
    policies = spark.read.parquet(f"{sample_dir}/policy_raw.parquet")
    max_freq = policies.agg(F.max("CLM_FREQ")).first()[0]
    assert row["policies"] > 0 and 0 <= row["max_abs_diff"] <= 0.005 * max_freq + 1e-9
