"""Jobs whose output has open parts (hashes, draws, processing times), checked by laws
and brute-force counterparts on the sample tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riskflow import domain
from riskflow.plans import dimensions, generation, policies


def test_change_hash_equal_exactly_when_tracked_values_equal(spark, odd_dir):
    silver = policies.silver_from_raw(spark.read.parquet(f"{odd_dir}/policy_raw.parquet"))
    hashed = dimensions.change_hash(spark, odd_dir)
    assert hashed.count() == silver.count()
    tuples = silver.select(*domain.POLICYHOLDER_TRACKED).distinct().count()
    with_hash = silver.select(F.to_json(F.struct(*domain.POLICYHOLDER_TRACKED)).alias("t")).distinct().count()
    assert hashed.select("row_hash").distinct().count() == tuples == with_hash


def test_dimension_snapshots_have_their_grain(spark, odd_dir):
    vehicles = dimensions.vehicle_dim(spark, odd_dir)
    raw = spark.read.parquet(f"{odd_dir}/policy_raw.parquet")
    assert vehicles.count() == vehicles.select("POLICY_ID").distinct().count() == raw.count()
    people = dimensions.policyholder_dim(spark, odd_dir)
    assert people.count() == people.select("ID").distinct().count() == raw.select("ID").distinct().count()


def test_initial_load_and_one_apply(spark, sample_dir):
    initial = dimensions.scd2_initial_load(spark, sample_dir)
    assert initial.where("version <> 1 OR NOT is_current OR effective_end IS NOT NULL").count() == 0
    assert initial.count() == initial.select("policy_ref").distinct().count()
    applied = dimensions.scd2_apply_snapshot(spark, sample_dir)
    assert applied.where("is_current").count() == applied.select("policy_ref").distinct().count()
    closed = applied.where("NOT is_current")
    assert closed.where(F.col("effective_end") != F.lit(dt.datetime(2026, 3, 9))).count() == 0


def test_sampled_values_stay_in_range(spark, sample_dir):
    values = generation.sample_signal_values(spark, sample_dir)
    profile = generation.signal_profile(spark, sample_dir)
    joined = values.join(profile, "PID")
    assert joined.where((F.col("value") < F.round("min_value", 3) - 0.0005) | (F.col("value") > F.round("max_value", 3) + 0.0005)).count() == 0
    assert values.count() == generation.device_signal_grid(spark, sample_dir).count()


def test_reading_times_spread_over_the_day(spark, sample_dir):
    times = generation.spread_reading_times(spark, sample_dir)
    as_of_ms = int(domain.DEFAULT_AS_OF.timestamp()) * 1000
    stats = times.agg(F.min("timestamp"), F.max("timestamp"), F.count(F.lit(1))).first()
    assert as_of_ms - 86_400_000 < stats[0] and stats[1] <= as_of_ms
    per_hour = times.groupBy(F.floor((F.lit(as_of_ms) - F.col("timestamp")) / 3_600_000).alias("h")).count().collect()
    assert len(per_hour) == 24
    assert all(abs(r["count"] / stats[2] - 1 / 24) <= 0.01 for r in per_hour)


def test_approximate_medians_on_real_columns(spark, odd_dir):
    from riskflow.operators.policies import null_outside_range, parse_currency

    typed = null_outside_range(parse_currency(spark.read.parquet(f"{odd_dir}/policy_raw.parquet"), domain.MONEY_COLUMNS), "CAR_AGE", lo=0)
    for row in policies.impute_median_approx(spark, odd_dir).collect():
        values = sorted(r[0] for r in typed.select(F.col(row["column_name"]).cast("double")).collect() if r[0] is not None)
        n = len(values)
        assert row["non_null_rows"] == n
        ranks = [i + 1 for i, v in enumerate(values) if v == row["fill_value"]]
        target = (n + 1) // 2
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


def _checksum(df):
    return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*df.columns) % 1_000_003)).first()


def test_fleet_jobs_agree_and_round_trip(spark, sample_dir):
    summary = generation.fleet_generation_summary(spark, sample_dir).first()
    signals = generation.signal_profile(spark, sample_dir).count()
    assert (summary["rows"], summary["devices"], summary["signals"]) == (500 * signals * 150, 500, signals)
    fleet = generation.synthesize_fleet(spark, sample_dir)
    exported = generation.export_fleet_parquet(spark, sample_dir)
    assert exported.columns == fleet.columns == ["device_id", "timestamp", "PID", "value", "alarm_class"]
    assert _checksum(exported) == _checksum(fleet)
    fact = generation.fact_telematics(spark, sample_dir)
    assert _checksum(fact.drop("event_date")) == _checksum(fleet)
    wrong_dates = fact.where(F.col("event_date") != F.to_date(F.timestamp_millis("timestamp")))
    assert wrong_dates.count() == 0


def test_claim_jobs_on_sample_policies(spark, sample_dir):
    raw = spark.read.parquet(f"{sample_dir}/policy_raw.parquet")
    expected_current = raw.where("CLAIM_FLAG = 1").count()
    expected_historical = raw.where("CLM_FREQ >= 1").agg(F.sum("CLM_FREQ")).first()[0]
    current = generation.current_claims(spark, sample_dir)
    historical = generation.historical_claims(spark, sample_dir)
    assert current.count() == expected_current and historical.count() == expected_historical
    as_of = domain.DEFAULT_AS_OF.date()
    assert current.where(F.col("claim_date").between(as_of - dt.timedelta(days=89), as_of)).count() == expected_current
    assert historical.where(F.col("claim_date").between(as_of - dt.timedelta(days=1824), as_of)).count() == expected_historical
    assert historical.where("claim_amount < 0").count() == 0
    events = generation.claim_events(spark, sample_dir)
    assert events.count() == expected_current + expected_historical == events.select("claim_id").distinct().count()
