"""Column lists and constants of the insurance and telemetry data model.

Operators in ``riskflow.operators`` take column names as parameters; the names the
policy and telemetry sources actually use live here, in one place.
"""

from __future__ import annotations

import datetime as dt

# Raw policy columns in source order.
POLICY_COLUMNS = (
    "ID", "KIDSDRIV", "BIRTH", "AGE", "HOMEKIDS", "YOJ", "INCOME", "PARENT1", "HOME_VAL",
    "MSTATUS", "GENDER", "EDUCATION", "OCCUPATION", "TRAVTIME", "CAR_USE", "BLUEBOOK", "TIF",
    "CAR_TYPE", "RED_CAR", "OLDCLAIM", "CLM_FREQ", "REVOKED", "MVR_PTS", "CLM_AMT", "CAR_AGE",
    "CLAIM_FLAG", "URBANICITY",
)

# Money held as text such as "$67,349".
MONEY_COLUMNS = ("INCOME", "HOME_VAL", "BLUEBOOK", "OLDCLAIM", "CLM_AMT")

# Categories that may carry the "z_" marker prefix.
CATEGORY_COLUMNS = ("MSTATUS", "GENDER", "EDUCATION", "OCCUPATION", "CAR_TYPE", "URBANICITY")
CATEGORY_PREFIX = "z_"

# Numeric columns whose nulls are filled, each with a <col>_IMPUTED flag.
IMPUTED_COLUMNS = ("AGE", "YOJ", "INCOME", "HOME_VAL", "CAR_AGE")

# Frozen fill values for IMPUTED_COLUMNS (medians of an earlier policy book).
FIXED_MEDIANS = {"AGE": 45.0, "YOJ": 11.0, "INCOME": 53758.0, "HOME_VAL": 160485.0, "CAR_AGE": 8.0}

UNKNOWN_OCCUPATION = "Unknown"
BIRTH_FORMAT = "ddMMMyy"

# Attributes whose change opens a new policyholder or vehicle version, in hash order.
POLICYHOLDER_TRACKED = (
    "GENDER", "EDUCATION", "OCCUPATION", "INCOME", "HOME_VAL", "MSTATUS", "PARENT1",
    "HOMEKIDS", "KIDSDRIV", "URBANICITY", "YOJ",
)
VEHICLE_TRACKED = ("CAR_TYPE", "CAR_USE", "CAR_AGE", "BLUEBOOK", "RED_CAR", "TIF", "TRAVTIME")

# Canonical reading columns shared by batch telemetry, the stream and the fleet.
READING_COLUMNS = ("device_id", "timestamp", "PID", "value", "alarm_class")

# Raw telemetry names of the reading columns.
RAW_READING_NAMES = {
    "deviceId": "device_id",
    "timeMili": "timestamp",
    "variable": "PID",
    "value": "value",
    "alarmClass": "alarm_class",
}
RAW_TIME_TEXT = "timestamp"
RAW_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Signal name used for readings the logger could not label.
SENTINEL_SIGNALS = ("PIDNameNotAvailable",)

# A position reading holds "lat,lon,alt"; each part becomes its own signal.
POSITION_SIGNAL = "POSITION"
POSITION_PARTS = ("POSITION_LAT", "POSITION_LON", "POSITION_ALT")

ALARM_CLASS_RANGE = (0, 4)
OUTLIER_K = 4.0
ANOMALY_CLASS_THRESHOLD = 3

# Fleet generation defaults.
FLEET_VEHICLES = 500
FLEET_READINGS = 150
FLEET_PREFIX = "SYN"
FLEET_SPAN_MS = 86_400_000
SEED = 42

# Claim dating windows, in days before the run date (inclusive upper ends).
HISTORICAL_CLAIM_DAYS = 1825
CURRENT_CLAIM_DAYS = 90

# The run date the jobs default to: the day after the four-week window of the
# sample policy book and telemetry ends.
DEFAULT_AS_OF = dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc)

MESSAGE_TOPIC = "fleet-telemetry"
PLATFORM = "spark"
