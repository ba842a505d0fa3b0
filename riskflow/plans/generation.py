"""Generated tables: claim events from policies, and a synthetic fleet from readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import domain
from riskflow.operators.claims import (
    allocate_total,
    claim_events as make_claim_events,
    current_claims as make_current_claims,
    expand_by_count,
    historical_claims as make_historical_claims,
    reconcile_totals,
)
from riskflow.operators.fleet import entity_grid, sample_values, signal_catalog, spread_timestamps
from riskflow.operators.fleet import synthesize_fleet as make_fleet
from riskflow.operators.quality import combine_rows
from riskflow.operators.readings import add_event_date, exclude_flagged
from riskflow.operators.signals import class_bands, classify_by_band as classify, profile_values
from riskflow.plans import duckdb_text as sql
from riskflow.plans import policies, telemetry
from riskflow.plans.inputs import fresh_store, read_input
from riskflow.sources.tables import export_parquet
from riskflow.session import run_dir
from riskflow.streaming.messages import publish_messages

CLAIMS_TABLE = "claim_events"
FLEET_TABLE = "synthetic_telematics_fleet"
FACT_TELEMATICS_TABLE = "fact_telematics"


def _silver_policies(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return policies.silver_from_raw(read_input(spark, data_dir, "policy_raw"), as_of)


def _clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = telemetry.silver_from_raw(read_input(spark, data_dir, "telemetry_raw"))
    return exclude_flagged(silver, "VALUE_OUTLIER")


def fleet_from_readings(clean: DataFrame, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED, **kw) -> DataFrame:
    """The synthetic fleet of clean readings with the default size, prefix and span
    (each overridable by keyword)."""
    return make_fleet(
        clean,
        as_of,
        n_vehicles=kw.get("n_vehicles", domain.FLEET_VEHICLES),
        n_readings=kw.get("n_readings", domain.FLEET_READINGS),
        seed=seed,
        prefix=kw.get("prefix", domain.FLEET_PREFIX),
        span_ms=kw.get("span_ms", domain.FLEET_SPAN_MS),
    )


# ---- claims -------------------------------------------------------------------------


def claim_events(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """Historical and current claim events of the cleaned policies, stored as a table."""
    claims = make_claim_events(_silver_policies(spark, data_dir, as_of), as_of, seed)
    return fresh_store(spark, "claim-events").overwrite(claims, CLAIMS_TABLE)


def historical_claims(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """Each policy's past claim total spread over its past claim count."""
    return make_historical_claims(_silver_policies(spark, data_dir, as_of), as_of, seed)


def current_claims(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """One current claim per policy with a claim flag."""
    return make_current_claims(_silver_policies(spark, data_dir, as_of), as_of, seed)


def reconcile_claim_totals(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """How far historical claim amounts are from each policy's past claim total."""
    silver = _silver_policies(spark, data_dir, as_of)
    return reconcile_totals(make_historical_claims(silver, as_of, seed), silver)


def expand_claim_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy repeated once per past claim, slots numbered from 1."""
    raw = read_input(spark, data_dir, "policy_raw")
    return expand_by_count(raw.select("ID", "CLM_FREQ"), "CLM_FREQ")


def allocate_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each policy's past claim total split over its slots with equal weights."""
    typed = policies.type_policies(read_input(spark, data_dir, "policy_raw"))
    slots = expand_by_count(typed.select("ID", "POLICY_ID", "OLDCLAIM", "CLM_FREQ"), "CLM_FREQ")
    shared = allocate_total(slots, ["POLICY_ID"], "OLDCLAIM", F.lit(1.0), out="share")
    return shared.select("ID", "OLDCLAIM", "slot_no", "share")


# ---- fleet --------------------------------------------------------------------------


def signal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample deviation and range of each signal over clean readings."""
    return profile_values(_clean_readings(spark, data_dir))


def alarm_class_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed value range of each alarm class per signal."""
    return class_bands(_clean_readings(spark, data_dir))


def classify_by_band(spark: SparkSession, data_dir: str, prefer: str = "highest") -> DataFrame:
    """Each clean reading with the highest class whose observed band holds its value."""
    clean = _clean_readings(spark, data_dir).select(*telemetry.READINGS)
    return classify(clean, class_bands(clean), prefer=prefer)


def classify_by_band_lowest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each clean reading with the lowest class whose observed band holds its value."""
    return classify_by_band(spark, data_dir, prefer="lowest")


def device_signal_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic devices x observed signals x reading slots."""
    signals = _clean_readings(spark, data_dir).where(F.col("PID").isNotNull()).select("PID").distinct()
    grid = entity_grid(signals, domain.FLEET_VEHICLES, domain.FLEET_READINGS, domain.FLEET_PREFIX)
    return grid.select("device_id", "PID", "slot_no")


def _profiled_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = signal_catalog(_clean_readings(spark, data_dir))
    return entity_grid(catalog, domain.FLEET_VEHICLES, domain.FLEET_READINGS, domain.FLEET_PREFIX)


def sample_signal_values(spark: SparkSession, data_dir: str, seed: int = domain.SEED) -> DataFrame:
    """A value per grid row drawn from its signal's clamped normal profile."""
    return sample_values(_profiled_grid(spark, data_dir), seed).select("device_id", "PID", "slot_no", "value")


def spread_reading_times(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """A time per grid row, uniform over the day before as_of."""
    grid = device_signal_grid(spark, data_dir)
    return spread_timestamps(grid, as_of, domain.FLEET_SPAN_MS, seed).select("device_id", "PID", "slot_no", "timestamp")


def synthesize_fleet(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """The synthetic fleet built from clean readings, stored as a table."""
    fleet = fleet_from_readings(_clean_readings(spark, data_dir), as_of, seed)
    return fresh_store(spark, "fleet").overwrite(fleet, FLEET_TABLE)


def fact_telematics(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """Each synthetic fleet reading with its calendar date, stored as the fact table."""
    fleet = fleet_from_readings(_clean_readings(spark, data_dir), as_of, seed)
    return fresh_store(spark, "fact-telematics").overwrite(add_event_date(fleet), FACT_TELEMATICS_TABLE)


def export_fleet_parquet(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """The synthetic fleet written to a Parquet folder and read back."""
    fleet = fleet_from_readings(_clean_readings(spark, data_dir), as_of, seed)
    return export_parquet(fleet, run_dir(spark, "fleet-export") + "/fleet")


def publish_fleet_messages(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """The synthetic fleet published as JSON messages to a folder sink, read back."""
    fleet = synthesize_fleet(spark, data_dir, as_of, seed)
    sink = run_dir(spark, "fleet-messages") + "/" + domain.MESSAGE_TOPIC
    publish_messages(fleet, sink, fmt="parquet")
    return spark.read.parquet(sink)


def fleet_generation_summary(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF, seed: int = domain.SEED) -> DataFrame:
    """A synthetic fleet compared with its source readings."""
    source = _clean_readings(spark, data_dir)
    fleet = fleet_from_readings(source, as_of, seed)
    fleet_counts = fleet.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("device_id").alias("devices"),
        F.count_distinct("PID").alias("signals"),
        F.count_distinct("alarm_class").alias("classes"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    )
    source_counts = source.agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_distinct("device_id").alias("source_devices")
    )
    return combine_rows(spark, fleet_counts, source_counts)


# ---- reference SQL (DuckDB) ------------------------------------------------------------

EXPAND_CLAIM_SLOTS_SQL = """
SELECT ID, CLM_FREQ, CAST(unnest(generate_series(1, CLM_FREQ)) AS INTEGER) AS slot_no
FROM policy_raw WHERE CLM_FREQ >= 1"""

ALLOCATE_CLAIM_TOTALS_SQL = f"""
WITH policies AS (SELECT ID, {sql.money('OLDCLAIM')} AS OLDCLAIM, CLM_FREQ FROM policy_raw WHERE CLM_FREQ >= 1)
SELECT ID, OLDCLAIM, CAST(unnest(generate_series(1, CLM_FREQ)) AS INTEGER) AS slot_no,
       round(OLDCLAIM * 1.0 / CLM_FREQ, 2) AS share
FROM policies"""

_CLEAN_READINGS_CTES = f"{telemetry.SILVER_READINGS_CTES}, clean AS (SELECT * FROM silver WHERE VALUE_OUTLIER = false)"

SIGNAL_PROFILE_SQL = f"""WITH {_CLEAN_READINGS_CTES}
SELECT PID, count(*) AS n, avg(value) AS mean, COALESCE(stddev_samp(value), 0.01) AS sd,
       min(value) AS min_value, max(value) AS max_value
FROM clean WHERE PID IS NOT NULL GROUP BY PID"""

ALARM_CLASS_BANDS_SQL = f"""WITH {_CLEAN_READINGS_CTES}
SELECT PID, alarm_class, min(value) AS min_value, max(value) AS max_value, count(*) AS n
FROM clean GROUP BY PID, alarm_class"""


def _classify_sql(pick: str) -> str:
    return f"""WITH {_CLEAN_READINGS_CTES},
bands AS (SELECT PID, alarm_class, min(value) AS lo, max(value) AS hi FROM clean
          WHERE alarm_class IS NOT NULL GROUP BY PID, alarm_class),
rows AS (SELECT *, row_number() OVER () AS rid FROM clean),
hits AS (SELECT r.rid, {pick}(b.alarm_class) AS band_class FROM rows r JOIN bands b
         ON r.PID = b.PID AND b.lo <= r.value AND r.value <= b.hi GROUP BY r.rid)
SELECT r.device_id, r."timestamp", r.PID, r.value, r.alarm_class, COALESCE(h.band_class, 0) AS band_class
FROM rows r LEFT JOIN hits h ON r.rid = h.rid"""


CLASSIFY_BY_BAND_SQL = _classify_sql("max")
CLASSIFY_BY_BAND_LOWEST_SQL = _classify_sql("min")

DEVICE_SIGNAL_GRID_SQL = f"""WITH {_CLEAN_READINGS_CTES},
signals AS (SELECT DISTINCT PID FROM clean WHERE PID IS NOT NULL),
devices AS (SELECT 'SYN-' || lpad(CAST(i AS VARCHAR), 4, '0') AS device_id FROM range(1, 501) t(i)),
slots AS (SELECT CAST(i AS INTEGER) AS slot_no FROM range(1, 151) t(i))
SELECT d.device_id, s.PID, sl.slot_no FROM devices d, signals s, slots sl"""
