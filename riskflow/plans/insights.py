"""What drives risk: alarms that follow others, places with many anomalies, and claim factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import domain
from riskflow.operators.alarms import alarm_followers, readings_by_cell
from riskflow.operators.odds import odds_by_level
from riskflow.plans import policies, telemetry
from riskflow.plans.inputs import read_input

CLAIM_FACTORS = ("CAR_USE", "CAR_TYPE", "URBANICITY", "REVOKED", "MSTATUS", "PARENT1", "EDUCATION", "OCCUPATION")


def _silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.silver_from_raw(read_input(spark, data_dir, "telemetry_raw"))


def alarm_cascades(spark: SparkSession, data_dir: str, limit_ms: int = 3_600_000) -> DataFrame:
    """Which signals' high alarms follow which others on the same vehicle, and how soon."""
    high = _silver_readings(spark, data_dir).where(F.col("alarm_class") >= domain.ANOMALY_CLASS_THRESHOLD)
    return alarm_followers(high, limit_ms)


def anomaly_hotspots(spark: SparkSession, data_dir: str, limit_ms: int = 1_800_000) -> DataFrame:
    """Anomaly rate per map cell, with every reading at its vehicle's last known position."""
    latitude, longitude = domain.POSITION_PARTS[:2]
    return readings_by_cell(telemetry.flag_readings(_silver_readings(spark, data_dir)), latitude, longitude, limit_ms)


def claim_risk_factors(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF) -> DataFrame:
    """How car, area and policyholder attributes each change the odds of a claim."""
    silver = policies.silver_from_raw(read_input(spark, data_dir, "policy_raw"), as_of)
    return odds_by_level(silver, F.col("CLAIM_FLAG") == 1, CLAIM_FACTORS)


# ---- reference SQL (DuckDB) ------------------------------------------------------------

ALARM_CASCADES_SQL = f"""WITH {telemetry.SILVER_READINGS_CTES},
alarms AS (SELECT row_number() OVER () AS id, device_id, "timestamp" AS t, PID FROM silver
           WHERE alarm_class >= 3 AND device_id IS NOT NULL AND "timestamp" IS NOT NULL),
firsts AS (SELECT a.id, a.PID AS first_pid, b.PID AS next_pid, a.device_id, min(b.t) - a.t AS delay
           FROM alarms a JOIN alarms b ON a.device_id = b.device_id AND a.PID <> b.PID AND b.t > a.t AND b.t <= a.t + 3600000
           GROUP BY a.id, a.PID, b.PID, a.device_id, a.t)
SELECT first_pid, next_pid, n AS first_alarms, count(*) AS followed, count(*) / n AS followed_share,
       avg(delay) AS mean_delay_ms, count(DISTINCT device_id) AS devices
FROM firsts JOIN (SELECT PID, count(*) AS n FROM alarms GROUP BY PID) c ON c.PID = first_pid
GROUP BY first_pid, next_pid, n"""

ANOMALY_HOTSPOTS_SQL = f"""WITH {telemetry.SILVER_READINGS_CTES},
known AS (SELECT *, "timestamp" AS t FROM silver WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL),
fixes AS (SELECT device_id, t, min(value) FILTER (WHERE PID = 'POSITION_LAT' AND value BETWEEN -90 AND 90) AS lat,
                 min(value) FILTER (WHERE PID = 'POSITION_LON' AND value BETWEEN -180 AND 180) AS lon
          FROM known GROUP BY device_id, t HAVING lat IS NOT NULL AND lon IS NOT NULL),
placed AS (SELECT k.*, CASE WHEN k.t - f.t <= 1800000 THEN CAST(floor(f.lat * 10) AS INTEGER) END AS lat_cell,
                  CASE WHEN k.t - f.t <= 1800000 THEN CAST(floor(f.lon * 10) AS INTEGER) END AS lon_cell
           FROM known k ASOF LEFT JOIN fixes f ON k.device_id = f.device_id AND k.t >= f.t)
SELECT lat_cell, lon_cell, count(*) AS readings, count(*) FILTER (WHERE VALUE_OUTLIER OR alarm_class >= 3) AS anomalies,
       count(*) FILTER (WHERE VALUE_OUTLIER OR alarm_class >= 3) / count(*) AS anomaly_rate, count(DISTINCT device_id) AS devices
FROM placed GROUP BY lat_cell, lon_cell"""
