"""Gold layer: dimension snapshots, type-2 histories over dated extracts, and facts."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskflow import domain
from riskflow.functions.time import as_timestamp
from riskflow.operators.claims import claim_events as make_claim_events
from riskflow.operators.claims import claims_fact, find_orphans
from riskflow.operators.dimensions import (
    add_change_hash,
    policyholder_dim as make_policyholder_dim,
    scd2_replay,
    scd2_current,
    scd2_initial,
    vehicle_dim as make_vehicle_dim,
)
from riskflow.operators.policies import keep_lowest_per_key, parse_currency
from riskflow.plans import policies
from riskflow.plans.history import apply_load, read_history
from riskflow.plans.inputs import fresh_store, read_input
from riskflow.sources.tables import TableStore

POLICYHOLDER_TABLE = "dim_policyholder"
VEHICLE_TABLE = "dim_vehicle"
FACT_CLAIMS_TABLE = "fact_claims"


def _silver(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return policies.silver_from_raw(read_input(spark, data_dir, "policy_raw"), as_of)


# ---- snapshots of dated extracts -------------------------------------------------------


def clean_extract(load: DataFrame, as_of) -> DataFrame:
    """One extract cleaned as the silver layer does, with the frozen medians; identical
    repeated rows count once."""
    typed = parse_currency(load.dropDuplicates(), domain.MONEY_COLUMNS)
    return policies.clean_policies(typed, as_of, medians=domain.FIXED_MEDIANS)


def vehicle_snapshot(load: DataFrame, as_of) -> DataFrame:
    """One row per policy_ref: its person and the tracked vehicle columns, hashed."""
    clean = clean_extract(load, as_of)
    return add_change_hash(clean.select("policy_ref", "ID", *domain.VEHICLE_TRACKED), domain.VEHICLE_TRACKED)


def policyholder_snapshot(load: DataFrame, as_of) -> DataFrame:
    """One row per person, from the row with the lowest policy_ref, hashed."""
    clean = clean_extract(load, as_of)
    cols = ["ID", "BIRTH_DATE", "AGE", *domain.POLICYHOLDER_TRACKED]
    one = keep_lowest_per_key(clean.select(*cols, "policy_ref"), ["ID"], "policy_ref").select(*cols)
    return add_change_hash(one, domain.POLICYHOLDER_TRACKED)


def all_loads(extracts: DataFrame) -> DataFrame:
    """Every extract cleaned at once, each row with its own run date; identical repeated
    rows count once. Adds ``load_time``, the extract date at 00:00 UTC."""
    typed = parse_currency(extracts.dropDuplicates(), domain.MONEY_COLUMNS)
    clean = policies.clean_policies(typed, F.col("extract_date"), medians=domain.FIXED_MEDIANS)
    return clean.withColumn("load_time", F.timestamp_seconds(F.unix_date("extract_date").cast("long") * F.lit(86400)))


def _one_row_per_load(loads: DataFrame, key: str) -> DataFrame:
    # As a single load does: a null key, or a key held by two different rows, is rejected.
    counted = loads.where(F.col(key).isNotNull()).withColumn(
        "_rf_n", F.count(F.lit(1)).over(Window.partitionBy(key, "load_time"))
    )
    return counted.where(F.col("_rf_n") == F.lit(1)).drop("_rf_n")


def vehicle_loads(extracts: DataFrame) -> DataFrame:
    """One row per policy_ref and load with the tracked vehicle columns and their hash."""
    cols = ["policy_ref", "ID", *domain.VEHICLE_TRACKED]
    snap = add_change_hash(all_loads(extracts).select(*cols, "load_time"), domain.VEHICLE_TRACKED)
    return _one_row_per_load(snap, "policy_ref")


def policyholder_loads(extracts: DataFrame) -> DataFrame:
    """One row per person and load (from the lowest policy_ref) with the tracked
    attributes and their hash."""
    cols = ["ID", "BIRTH_DATE", "AGE", *domain.POLICYHOLDER_TRACKED]
    clean = all_loads(extracts).where(F.col("ID").isNotNull()).select(*cols, "policy_ref", "load_time")
    one = keep_lowest_per_key(clean, ["ID", "load_time"], "policy_ref").select(*cols, "load_time")
    return add_change_hash(one, domain.POLICYHOLDER_TRACKED)


def extract_dates(extracts: DataFrame) -> list[dt.date]:
    """The load dates of an extract table, ascending (one small distinct query)."""
    rows = extracts.select("extract_date").distinct().orderBy("extract_date").collect()
    return [r[0] for r in rows if r[0] is not None]


def load_time(day: dt.date) -> dt.datetime:
    """The run time of an extract: its date at 00:00 UTC."""
    return as_timestamp(day)


def apply_loads(
    extracts: DataFrame,
    dates: Sequence[dt.date],
    snapshot_of: Callable[[DataFrame, dt.datetime], DataFrame],
    keys: Sequence[str],
    store: TableStore,
    table: str,
) -> DataFrame:
    """Apply dated loads to a stored type-2 history, in date order, one write per load.

    Each load is filtered by its date (pushed down to the scan), turned into a snapshot
    and applied to the stored history.
    """
    for day in sorted(dates):
        as_of = load_time(day)
        snap = snapshot_of(extracts.where(F.col("extract_date") == F.lit(day)), as_of)
        apply_load(store, table, snap, keys, as_of)
    return read_history(store, table)


def _extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "policy_extracts")


# ---- jobs -----------------------------------------------------------------------------


def change_hash(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF) -> DataFrame:
    """The change hash of each cleaned policy's tracked person attributes."""
    hashed = add_change_hash(_silver(spark, data_dir, as_of), domain.POLICYHOLDER_TRACKED)
    return hashed.select("ID", "row_hash")


def policyholder_dim(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF) -> DataFrame:
    """The policyholder snapshot: one row per person."""
    return make_policyholder_dim(_silver(spark, data_dir, as_of), domain.POLICYHOLDER_TRACKED)


def vehicle_dim(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF) -> DataFrame:
    """The vehicle snapshot: one row per policy."""
    return make_vehicle_dim(_silver(spark, data_dir, as_of), domain.VEHICLE_TRACKED)


def scd2_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle history after its first load, the earliest extract."""
    extracts = _extracts(spark, data_dir)
    first = extract_dates(extracts)[:1]
    return apply_loads(extracts, first, vehicle_snapshot, ["policy_ref"], fresh_store(spark, "scd2-initial"), VEHICLE_TABLE)


def scd2_apply_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle history after the first two extracts."""
    extracts = _extracts(spark, data_dir)
    first_two = extract_dates(extracts)[:2]
    return apply_loads(extracts, first_two, vehicle_snapshot, ["policy_ref"], fresh_store(spark, "scd2-apply"), VEHICLE_TABLE)


def vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle history over every extract, applied in date order, stored as a table.

    Built from scratch, so all loads are applied in one pass (one window per policy over
    its loads); the rows equal applying the extracts one at a time with ``scd2_apply``,
    which is what later nightly loads do on the stored table.
    """
    history = vehicle_history_rows(_extracts(spark, data_dir))
    return fresh_store(spark, "vehicle-history").overwrite(history, VEHICLE_TABLE)


def policyholder_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The policyholder history over every extract, applied in date order in one pass,
    stored as a table."""
    history = scd2_replay(policyholder_loads(_extracts(spark, data_dir)), ["ID"], "load_time")
    return fresh_store(spark, "policyholder-history").overwrite(history, POLICYHOLDER_TABLE)


def vehicle_history_rows(extracts: DataFrame) -> DataFrame:
    """The vehicle history that applying these extracts in date order leaves (one pass)."""
    return scd2_replay(vehicle_loads(extracts), ["policy_ref"], "load_time")


def current_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current row of every policy in the vehicle history over every extract."""
    return scd2_current(vehicle_history_rows(_extracts(spark, data_dir)))


def fact_claims(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """Claim events keyed to current vehicle rows, stored as the claims fact."""
    silver = _silver(spark, data_dir, as_of)
    claims = make_claim_events(silver, as_of, seed)
    vehicles = scd2_current(scd2_initial(make_vehicle_dim(silver, domain.VEHICLE_TRACKED), ["POLICY_ID"], as_of))
    return fresh_store(spark, "fact-claims").overwrite(claims_fact(claims, vehicles), FACT_CLAIMS_TABLE)


def find_orphan_claims(spark: SparkSession, data_dir: str, seed: int = domain.SEED) -> DataFrame:
    """Claims of the latest extract whose policy has no current row in the history of the
    earlier extracts."""
    extracts = _extracts(spark, data_dir)
    dates = extract_dates(extracts)
    latest = dates[-1]
    as_of = load_time(latest)
    history = vehicle_history_rows(extracts.where(F.col("extract_date") < F.lit(latest)))
    latest_policies = clean_extract(extracts.where(F.col("extract_date") == F.lit(latest)), as_of)
    claims = make_claim_events(latest_policies.withColumn("POLICY_ID", F.col("policy_ref")), as_of, seed)
    orphans = find_orphans(claims, scd2_current(history), ["POLICY_ID", "ID"], ["policy_ref", "ID"])
    return orphans.select("POLICY_ID", "ID", "claim_id", "claim_type")


# ---- reference SQL (DuckDB) ------------------------------------------------------------

# Orphans: claims of the latest extract whose (policy_ref, ID) no earlier extract held.
FIND_ORPHAN_CLAIMS_SQL = """
WITH ex AS (SELECT DISTINCT * FROM policy_extracts),
latest AS (SELECT max(extract_date) AS d FROM ex),
last_rows AS (SELECT * FROM ex WHERE extract_date = (SELECT d FROM latest)),
earlier AS (SELECT DISTINCT policy_ref, ID FROM ex WHERE extract_date < (SELECT d FROM latest)),
claims AS (
    SELECT policy_ref AS POLICY_ID, ID, CAST(policy_ref AS VARCHAR) || '-' || CAST(slot AS VARCHAR) AS claim_id,
           'historical' AS claim_type
    FROM (SELECT policy_ref, ID, unnest(generate_series(1, CLM_FREQ)) AS slot FROM last_rows WHERE CLM_FREQ >= 1)
    UNION ALL
    SELECT policy_ref, ID, CAST(policy_ref AS VARCHAR) || '-current', 'current' FROM last_rows WHERE CLAIM_FLAG = 1
)
SELECT c.* FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM earlier e WHERE e.policy_ref = c.POLICY_ID AND e.ID = c.ID)"""
