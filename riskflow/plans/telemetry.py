"""Telemetry layers: typed (bronze) and cleaned (silver) readings, risk and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import domain
from riskflow.operators.quality import combine_rows, count_violations, table_summary, value_counts
from riskflow.operators.readings import (
    add_event_date,
    backfill_epoch_ms,
    conform_columns,
    drop_exact_duplicates,
    drop_sentinels,
    epoch_ms,
    exclude_flagged,
    flag_anomalies,
    flag_outliers,
    keep_numeric,
    split_numeric_readings,
)
from riskflow.operators.policies import null_outside_range
from riskflow.operators.risk import device_risk_summary as summarize_devices
from riskflow.operators.risk import rank_devices
from riskflow.plans import duckdb_text as sql
from riskflow.plans.inputs import fresh_store, read_input
from riskflow.session import materialize

BRONZE_TABLE = "bronze_telematics_events"
SILVER_TABLE = "silver_telematics_events"
READINGS = list(domain.READING_COLUMNS)


# ---- transforms -------------------------------------------------------------------


def parse_readings(raw: DataFrame) -> DataFrame:
    """Bronze: raw telemetry to canonical numeric readings in one pass.

    Drops the sentinel and unnamed signals, fills a missing numeric time from the text
    time, splits each position into latitude, longitude and altitude readings, and keeps
    only values that are numbers. Repeated rows stay repeated.
    """
    named = drop_sentinels(raw, "variable", domain.SENTINEL_SIGNALS)
    timed = named.select(
        F.col("deviceId").alias("device_id"),
        epoch_ms("timeMili", domain.RAW_TIME_TEXT, domain.RAW_TIME_FORMAT).alias("timestamp"),
        F.col("variable").alias("PID"),
        F.col("value"),
        F.col("alarmClass").alias("alarm_class"),
    )
    return split_numeric_readings(timed, "PID", "value", domain.POSITION_SIGNAL, domain.POSITION_PARTS)


def distinct_readings(bronze: DataFrame, store: bool = True) -> DataFrame:
    """Bronze readings without exact repeats (nulls equal), stored once by default.

    The outlier flags read these rows twice (statistics, then the rows), so they are
    written once to the shared folder: the statistics then scan two stored columns
    instead of parsing and shuffling the input a second time.
    """
    distinct = drop_exact_duplicates(bronze.select(*READINGS))
    return materialize(distinct, "distinct-readings") if store else distinct


def clean_readings(bronze: DataFrame, k: float = domain.OUTLIER_K, store_distinct: bool = True) -> DataFrame:
    """Silver: drop exact repeats, null classes outside 0..4, flag per-signal outliers."""
    return clean_distinct_readings(distinct_readings(bronze, store_distinct), k)


def clean_distinct_readings(distinct: DataFrame, k: float = domain.OUTLIER_K) -> DataFrame:
    """Silver from already deduplicated readings: null invalid classes, flag outliers."""
    lo, hi = domain.ALARM_CLASS_RANGE
    valid = null_outside_range(distinct, "alarm_class", lo, hi)
    return flag_outliers(valid, "PID", "value", k)


def flag_readings(silver: DataFrame, threshold: int = domain.ANOMALY_CLASS_THRESHOLD) -> DataFrame:
    """Anomaly flags and calendar dates for clean readings."""
    flagged = flag_anomalies(add_event_date(silver), threshold)
    return flagged.select(
        "device_id", "timestamp", "event_date", "PID", "value", "alarm_class", "VALUE_OUTLIER", "is_anomaly"
    )


def silver_from_raw(raw: DataFrame) -> DataFrame:
    """Raw telemetry straight to silver readings."""
    return clean_readings(parse_readings(raw))


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "telemetry_raw")


# ---- jobs ---------------------------------------------------------------------------


def bronze_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type raw telemetry and store it as the bronze reading layer."""
    return fresh_store(spark, "bronze-readings").overwrite(parse_readings(_raw(spark, data_dir)), BRONZE_TABLE)


def silver_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean typed readings and store them as the silver reading layer."""
    return fresh_store(spark, "silver-readings").overwrite(silver_from_raw(_raw(spark, data_dir)), SILVER_TABLE)


def backfill_reading_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row with an epoch-ms time, from the text time where the number is missing."""
    raw = _raw(spark, data_dir)
    out = backfill_epoch_ms(raw, "timeMili", domain.RAW_TIME_TEXT, domain.RAW_TIME_FORMAT, "event_ms")
    return out.select("deviceId", "variable", "timeMili", "timestamp", "event_ms")


def conform_reading_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry renamed to the reading schema, numeric time as long, text time dropped."""
    return conform_columns(_raw(spark, data_dir), domain.RAW_READING_NAMES, casts={"timestamp": "long"})


def drop_sentinel_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw telemetry without unlabelled or unnamed signals."""
    return drop_sentinels(_raw(spark, data_dir), "variable", domain.SENTINEL_SIGNALS)


def split_position_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position rows split into latitude, longitude and altitude readings."""
    raw = _raw(spark, data_dir).where(F.col("variable") == F.lit(domain.POSITION_SIGNAL))
    split = split_numeric_readings(raw, "variable", "value", domain.POSITION_SIGNAL, domain.POSITION_PARTS)
    return split.select(
        "deviceId", "timeMili", "timestamp", F.col("variable").alias("PID"), "value", "alarmClass"
    )


def keep_numeric_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scalar raw readings whose value is a number, typed as double."""
    raw = drop_sentinels(_raw(spark, data_dir), "variable", domain.SENTINEL_SIGNALS)
    scalar = raw.where(F.col("variable") != F.lit(domain.POSITION_SIGNAL))
    return keep_numeric(scalar, "value")


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings with exact repeats removed."""
    return drop_exact_duplicates(parse_readings(_raw(spark, data_dir)).select(*READINGS))


def null_invalid_alarm_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze readings with alarm classes outside 0..4 nulled."""
    lo, hi = domain.ALARM_CLASS_RANGE
    return null_outside_range(parse_readings(_raw(spark, data_dir)), "alarm_class", lo, hi)


def flag_value_outliers(spark: SparkSession, data_dir: str, k: float = domain.OUTLIER_K) -> DataFrame:
    """Deduplicated readings flagged where more than k deviations from their signal's mean."""
    distinct = drop_exact_duplicates(parse_readings(_raw(spark, data_dir)).select(*READINGS))
    return flag_outliers(materialize(distinct, "distinct-readings"), "PID", "value", k)


def exclude_outlier_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings that are not outliers: the input for profiling a fleet."""
    return exclude_flagged(silver_from_raw(_raw(spark, data_dir)), "VALUE_OUTLIER")


def add_reading_event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings with their UTC calendar date."""
    return add_event_date(silver_from_raw(_raw(spark, data_dir)))


def alarm_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean readings per alarm class, null first."""
    return value_counts(silver_from_raw(_raw(spark, data_dir)), "alarm_class")


def device_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device risk over the batch readings."""
    return summarize_devices(flag_readings(silver_from_raw(_raw(spark, data_dir))))


def device_risk_ranking(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """Devices from riskiest to safest, ranked without ties."""
    return rank_devices(device_risk_summary(spark, data_dir), limit)


def reading_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raw telemetry loses and repairs on its way to clean readings, per rule."""
    raw = _raw(spark, data_dir)
    bronze = materialize(parse_readings(raw), "bronze-readings")
    lo, hi = domain.ALARM_CLASS_RANGE
    distinct = distinct_readings(bronze)
    silver = clean_distinct_readings(distinct)
    variable = F.col("variable")
    raw_counts = count_violations(
        raw,
        {
            "raw_rows": F.lit(True),
            "sentinel_rows": variable.isNull() | variable.isin(*domain.SENTINEL_SIGNALS),
            "position_rows": variable == F.lit(domain.POSITION_SIGNAL),
        },
    )
    bronze_counts = count_violations(
        bronze,
        {
            "bronze_rows": F.lit(True),
            "null_time_rows": F.col("timestamp").isNull(),
            "null_device_rows": F.col("device_id").isNull(),
        },
    )
    silver_counts = count_violations(
        silver, {"silver_rows": F.lit(True), "outlier_rows": F.col("VALUE_OUTLIER")}
    )
    class_counts = count_violations(
        distinct, {"invalid_class_rows": (F.col("alarm_class") < F.lit(lo)) | (F.col("alarm_class") > F.lit(hi))}
    )
    return combine_rows(spark, raw_counts, bronze_counts, silver_counts, class_counts)


def layer_table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry layers compared by rows, distinct devices and signals, and time range."""
    bronze = materialize(parse_readings(_raw(spark, data_dir)), "bronze-readings")
    silver = clean_readings(bronze)
    return table_summary(
        {
            BRONZE_TABLE: bronze,
            SILVER_TABLE: silver,
            "fact_readings": add_event_date(silver),
        }
    )


# ---- reference SQL (DuckDB) ------------------------------------------------------------

# Bronze readings: sentinel dropped, time backfilled, positions split, numbers only.
BRONZE_READINGS_SQL = f"""
WITH named AS (
    SELECT deviceId AS device_id,
           COALESCE({sql.ms_truncated('timeMili')}, {sql.text_epoch_ms('"timestamp"')}) AS "timestamp",
           variable AS PID, value AS txt, alarmClass AS alarm_class
    FROM telemetry_raw
    WHERE variable IS NOT NULL AND variable <> 'PIDNameNotAvailable'
), candidates AS (
    SELECT device_id, "timestamp", PID, txt, alarm_class FROM named WHERE PID <> 'POSITION'
    UNION ALL SELECT device_id, "timestamp", 'POSITION_LAT', string_split(txt, ',')[1], alarm_class FROM named WHERE PID = 'POSITION'
    UNION ALL SELECT device_id, "timestamp", 'POSITION_LON', string_split(txt, ',')[2], alarm_class FROM named WHERE PID = 'POSITION'
    UNION ALL SELECT device_id, "timestamp", 'POSITION_ALT', string_split(txt, ',')[3], alarm_class FROM named WHERE PID = 'POSITION'
)
SELECT device_id, "timestamp", PID, {sql.number('txt')} AS value, alarm_class
FROM candidates
WHERE {sql.number('txt')} IS NOT NULL
"""

# Silver readings (distinct, invalid classes nulled, outliers flagged) over a relation named bronze.
SILVER_FROM_BRONZE_CTES = """
distinct_rows AS (SELECT DISTINCT device_id, "timestamp", PID, value, alarm_class FROM bronze),
valid AS (
    SELECT device_id, "timestamp", PID, value,
           CASE WHEN alarm_class BETWEEN 0 AND 4 THEN alarm_class END AS alarm_class
    FROM distinct_rows
),
stats AS (
    SELECT PID, avg(value) AS m, COALESCE(stddev_samp(value), 0.01) AS s, min(value) AS lo, max(value) AS hi
    FROM valid WHERE PID IS NOT NULL GROUP BY PID
),
silver AS (
    SELECT v.device_id, v."timestamp", v.PID, v.value, v.alarm_class,
           CASE WHEN v.value IS NULL OR st.m IS NULL THEN NULL
                WHEN st.lo = st.hi THEN false
                ELSE abs(v.value - st.m) > 4 * st.s END AS VALUE_OUTLIER
    FROM valid v LEFT JOIN stats st ON v.PID = st.PID
)"""

SILVER_READINGS_CTES = f"bronze AS ({BRONZE_READINGS_SQL}), {SILVER_FROM_BRONZE_CTES}"
SILVER_READINGS_SQL = f"WITH {SILVER_READINGS_CTES} SELECT * FROM silver"

# Anomaly flags and the per-device rollup over a relation named silver.
RISK_SUMMARY_CTES = f"""
flagged AS (
    SELECT *, {sql.utc_date('"timestamp"')} AS event_date,
           VALUE_OUTLIER OR (COALESCE(alarm_class, 0) >= 3) AS is_anomaly
    FROM silver
),
summary AS (
    SELECT device_id,
           count(*) AS total_events,
           CAST(sum(CAST(is_anomaly AS INTEGER)) AS BIGINT) AS anomaly_count,
           round(avg(CAST(is_anomaly AS DOUBLE)), 4) AS anomaly_rate,
           CAST(max(COALESCE(alarm_class, 0)) AS INTEGER) AS max_alarm_class,
           max("timestamp") AS last_event_timestamp
    FROM flagged GROUP BY device_id
)"""

DEVICE_RISK_SUMMARY_SQL = f"WITH {SILVER_READINGS_CTES}, {RISK_SUMMARY_CTES} SELECT * FROM summary"

DEVICE_RISK_RANKING_SQL = f"""WITH {SILVER_READINGS_CTES}, {RISK_SUMMARY_CTES}
SELECT *, CAST(row_number() OVER (ORDER BY anomaly_rate DESC NULLS LAST, device_id ASC NULLS LAST) AS INTEGER) AS rank
FROM summary"""

BACKFILL_READING_TIME_SQL = f"""
SELECT deviceId, variable, timeMili, "timestamp",
       COALESCE({sql.ms_truncated('timeMili')}, {sql.text_epoch_ms('"timestamp"')}) AS event_ms
FROM telemetry_raw"""

CONFORM_READING_COLUMNS_SQL = f"""
SELECT deviceId AS device_id, {sql.ms_truncated('timeMili')} AS "timestamp", variable AS PID, value,
       alarmClass AS alarm_class
FROM telemetry_raw"""

DROP_SENTINEL_SIGNALS_SQL = """
SELECT * FROM telemetry_raw WHERE variable IS NOT NULL AND variable <> 'PIDNameNotAvailable'"""

SPLIT_POSITION_READINGS_SQL = f"""
WITH parts AS (
    SELECT deviceId, timeMili, "timestamp", 'POSITION_LAT' AS PID, string_split(value, ',')[1] AS txt, alarmClass
    FROM telemetry_raw WHERE variable = 'POSITION'
    UNION ALL SELECT deviceId, timeMili, "timestamp", 'POSITION_LON', string_split(value, ',')[2], alarmClass
    FROM telemetry_raw WHERE variable = 'POSITION'
    UNION ALL SELECT deviceId, timeMili, "timestamp", 'POSITION_ALT', string_split(value, ',')[3], alarmClass
    FROM telemetry_raw WHERE variable = 'POSITION'
)
SELECT deviceId, timeMili, "timestamp", PID, {sql.number('txt')} AS value, alarmClass
FROM parts WHERE {sql.number('txt')} IS NOT NULL"""

KEEP_NUMERIC_READINGS_SQL = f"""
SELECT deviceId, timeMili, "timestamp", variable, {sql.number('value')} AS value, alarmClass
FROM telemetry_raw
WHERE variable IS NOT NULL AND variable NOT IN ('POSITION', 'PIDNameNotAvailable')
  AND {sql.number('value')} IS NOT NULL"""

DEDUPE_READINGS_SQL = f"SELECT DISTINCT * FROM ({BRONZE_READINGS_SQL})"

NULL_INVALID_ALARM_CLASS_SQL = f"""
SELECT device_id, "timestamp", PID, value, CASE WHEN alarm_class BETWEEN 0 AND 4 THEN alarm_class END AS alarm_class
FROM ({BRONZE_READINGS_SQL})"""

FLAG_VALUE_OUTLIERS_SQL = f"""
WITH rows AS (SELECT DISTINCT * FROM ({BRONZE_READINGS_SQL})),
stats AS (
    SELECT PID, avg(value) AS m, COALESCE(stddev_samp(value), 0.01) AS s, min(value) AS lo, max(value) AS hi
    FROM rows WHERE PID IS NOT NULL GROUP BY PID
)
SELECT r.*, CASE WHEN r.value IS NULL OR st.m IS NULL THEN NULL WHEN st.lo = st.hi THEN false
                 ELSE abs(r.value - st.m) > 4 * st.s END AS VALUE_OUTLIER
FROM rows r LEFT JOIN stats st ON r.PID = st.PID"""

EXCLUDE_OUTLIER_READINGS_SQL = f"WITH {SILVER_READINGS_CTES} SELECT * FROM silver WHERE VALUE_OUTLIER = false"

ADD_EVENT_DATE_SQL = f"""WITH {SILVER_READINGS_CTES}
SELECT *, {sql.utc_date('"timestamp"')} AS event_date FROM silver"""

ALARM_CLASS_COUNTS_SQL = f"""WITH {SILVER_READINGS_CTES}
SELECT alarm_class, count(*) AS rows FROM silver GROUP BY alarm_class ORDER BY alarm_class NULLS FIRST"""

READING_QUALITY_COUNTS_SQL = f"""WITH {SILVER_READINGS_CTES}
SELECT
    (SELECT count(*) FROM telemetry_raw) AS raw_rows,
    (SELECT count(*) FROM telemetry_raw WHERE variable IS NULL OR variable = 'PIDNameNotAvailable') AS sentinel_rows,
    (SELECT count(*) FROM telemetry_raw WHERE variable = 'POSITION') AS position_rows,
    (SELECT count(*) FROM bronze) AS bronze_rows,
    (SELECT count(*) FROM bronze WHERE "timestamp" IS NULL) AS null_time_rows,
    (SELECT count(*) FROM bronze WHERE device_id IS NULL) AS null_device_rows,
    (SELECT count(*) FROM silver) AS silver_rows,
    (SELECT count(*) FROM silver WHERE VALUE_OUTLIER) AS outlier_rows,
    (SELECT count(*) FROM distinct_rows WHERE alarm_class < 0 OR alarm_class > 4) AS invalid_class_rows"""

LAYER_TABLE_SUMMARY_SQL = f"""WITH {SILVER_READINGS_CTES}
SELECT 'bronze_telematics_events' AS table_name, count(*) AS rows, count(DISTINCT device_id) AS distinct_devices,
       count(DISTINCT PID) AS distinct_signals, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp
FROM bronze
UNION ALL
SELECT 'silver_telematics_events', count(*), count(DISTINCT device_id), count(DISTINCT PID), min("timestamp"), max("timestamp")
FROM silver
UNION ALL
SELECT 'fact_readings', count(*), count(DISTINCT device_id), count(DISTINCT PID), min("timestamp"), max("timestamp")
FROM silver"""
