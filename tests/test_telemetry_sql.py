"""Telemetry jobs against their reference SQL on the sample and odd tables."""

from __future__ import annotations

import pytest

from riskflow.plans import telemetry
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (telemetry.bronze_readings, telemetry.BRONZE_READINGS_SQL),
    (telemetry.silver_readings, telemetry.SILVER_READINGS_SQL),
    (telemetry.backfill_reading_time, telemetry.BACKFILL_READING_TIME_SQL),
    (telemetry.conform_reading_columns, telemetry.CONFORM_READING_COLUMNS_SQL),
    (telemetry.drop_sentinel_signals, telemetry.DROP_SENTINEL_SIGNALS_SQL),
    (telemetry.split_position_readings, telemetry.SPLIT_POSITION_READINGS_SQL),
    (telemetry.keep_numeric_readings, telemetry.KEEP_NUMERIC_READINGS_SQL),
    (telemetry.dedupe_readings, telemetry.DEDUPE_READINGS_SQL),
    (telemetry.null_invalid_alarm_class, telemetry.NULL_INVALID_ALARM_CLASS_SQL),
    (telemetry.flag_value_outliers, telemetry.FLAG_VALUE_OUTLIERS_SQL),
    (telemetry.exclude_outlier_readings, telemetry.EXCLUDE_OUTLIER_READINGS_SQL),
    (telemetry.add_reading_event_date, telemetry.ADD_EVENT_DATE_SQL),
    (telemetry.device_risk_summary, telemetry.DEVICE_RISK_SUMMARY_SQL),
    (telemetry.reading_quality_counts, telemetry.READING_QUALITY_COUNTS_SQL),
    (telemetry.layer_table_summary, telemetry.LAYER_TABLE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)


def test_alarm_class_counts_in_class_order(spark, data_dir):
    assert_same_rows(
        telemetry.alarm_class_counts(spark, data_dir), duckdb_over(data_dir), telemetry.ALARM_CLASS_COUNTS_SQL, ordered=True
    )


def test_ranking_in_rank_order(spark, data_dir):
    ranked = telemetry.device_risk_ranking(spark, data_dir).orderBy("rank")
    assert_same_rows(ranked, duckdb_over(data_dir), telemetry.DEVICE_RISK_RANKING_SQL + " ORDER BY rank", ordered=True)
