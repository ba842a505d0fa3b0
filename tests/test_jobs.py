"""Whole jobs on the sample tables: history laws, reruns, storage round trips."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskflow.plans import dimensions
from riskflow.sources.tables import TableStore


def _history_laws(history, key):
    assert history.groupBy(key, "version").count().where("count > 1").count() == 0
    current = history.where("is_current")
    assert current.count() == history.select(key).distinct().count()
    assert current.where(F.col("effective_end").isNotNull()).count() == 0
    w = Window.partitionBy(key).orderBy("version")
    gaps = history.withColumn("next_start", F.lead("effective_start").over(w)).where(
        F.col("next_start").isNotNull() & (F.col("next_start") != F.col("effective_end"))
    )
    assert gaps.count() == 0


def test_vehicle_history_laws(spark, odd_dir):
    history = dimensions.vehicle_history(spark, odd_dir)
    _history_laws(history, "policy_ref")
    assert history.where("version > 1").count() > 0


def test_policyholder_history_laws(spark, odd_dir):
    history = dimensions.policyholder_history(spark, odd_dir)
    _history_laws(history, "ID")


def test_current_rows_cover_every_policy_ever_seen(spark, sample_dir):
    current = dimensions.current_dimension_rows(spark, sample_dir)
    extracts = spark.read.parquet(f"{sample_dir}/policy_extracts.parquet")
    assert current.count() == extracts.select("policy_ref").distinct().count()


def test_fact_claims_equal_claim_events(spark, sample_dir):
    from riskflow.plans import generation

    facts = dimensions.fact_claims(spark, sample_dir)
    claims = generation.claim_events(spark, sample_dir)
    cols = ["POLICY_ID", "ID", "claim_id", "claim_date", "claim_amount", "claim_type"]
    assert sorted(facts.select(cols).collect()) == sorted(claims.select(cols).collect())


def test_replace_a_table_by_a_transform_of_itself(spark, tmp_path):
    store = TableStore(spark, root=str(tmp_path))
    store.overwrite(spark.range(5), "t")
    store.overwrite(store.read("t").withColumn("id", F.col("id") * 2), "t")
    assert sorted(r[0] for r in store.read("t").collect()) == [0, 2, 4, 6, 8]


def _rows(df):
    return sorted(repr(tuple(r)) for r in df.collect())


def _load_by_load(spark, data_dir, snapshot_of, key, tmp_path):
    extracts = spark.read.parquet(f"{data_dir}/policy_extracts.parquet")
    store = TableStore(spark, root=str(tmp_path))
    return dimensions.apply_loads(extracts, dimensions.extract_dates(extracts), snapshot_of, [key], store, "history")


def test_vehicle_history_equals_load_by_load(spark, odd_dir, tmp_path):
    by_load = _load_by_load(spark, odd_dir, dimensions.vehicle_snapshot, "policy_ref", tmp_path)
    one_pass = dimensions.vehicle_history(spark, odd_dir)
    assert one_pass.columns == by_load.columns
    assert _rows(one_pass) == _rows(by_load)


def test_policyholder_history_equals_load_by_load(spark, odd_dir, tmp_path):
    by_load = _load_by_load(spark, odd_dir, dimensions.policyholder_snapshot, "ID", tmp_path)
    one_pass = dimensions.policyholder_history(spark, odd_dir)
    assert one_pass.columns == by_load.columns
    assert _rows(one_pass) == _rows(by_load)


@pytest.mark.parametrize("in_catalog", [False, True])
def test_failed_writes_change_nothing(spark, tmp_path, in_catalog):
    where = {"namespace": "riskflow_failing"} if in_catalog else {"root": str(tmp_path)}
    store = TableStore(spark, **where)
    # Made up for the test: one of several tasks fails while the others have written files.
    failing = spark.range(0, 40, 1, 4).select(F.when(F.col("id") == 35, F.raise_error(F.lit("disk lost")).cast("long")).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="disk lost"):
        store.overwrite(failing, "t")
    assert not store.exists("t")
    store.overwrite(spark.range(3), "t")
    with pytest.raises(Exception, match="disk lost"):
        store.overwrite(failing, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    assert store.overwrite(spark.range(9), "t").count() == 9
    assert store.append(spark.range(2), "t").count() == 11
