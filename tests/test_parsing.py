"""Parsing of numbers, money, dates and times on small rows built here, odd ones included."""

from __future__ import annotations

import datetime as dt


from riskflow.functions.text import parse_money, parse_number, parse_two_digit_year_date
from riskflow.functions.time import epoch_ms_to_utc_date, text_to_epoch_ms
from riskflow.operators.policies import null_outside_range, strip_prefix, title_case


def _one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_numbers_are_strict(spark):
    # Made-up readings, dirty ones included.
    values = ["812.5", " -0.103 ", "+3", ".5", "1e3", "NaN", "n/a", "1,5", "", None, "1d", "Infinity", "1e400", "ERR"]
    got = [r[0] for r in _one_col(spark, values).select(parse_number("x")).collect()]
    assert got == [812.5, -0.103, 3.0, 0.5, 1000.0, None, None, None, None, None, None, None, None, None]


def test_money_text(spark):
    # Made-up money text, dirty ones included.
    values = ["$1,250", "$0", "", "n/a", None, " $1,200 ", "$12,34,5", "TBD"]
    got = [r[0] for r in _one_col(spark, values).select(parse_money("x")).collect()]
    assert got == [1250.0, 0.0, None, None, None, 1200.0, 12345.0, None]


def test_two_digit_years_never_land_in_the_future(spark):
    values = ["16MAR39", "08FEB10", "1/1/1980", "31FEB70", "", None, "29FEB40"]
    df = _one_col(spark, values).select(parse_two_digit_year_date("x", "ddMMMyy", dt.date(2026, 3, 30)))
    got = [r[0] for r in df.collect()]
    assert got == [dt.date(1939, 3, 16), dt.date(2010, 2, 8), None, None, None, None, dt.date(1940, 2, 29)]


def test_two_digit_years_without_limit_stay_in_this_century(spark):
    got = _one_col(spark, ["16MAR39"]).select(parse_two_digit_year_date("x")).first()[0]
    assert got == dt.date(2039, 3, 16)


def test_text_time_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
        rows = _one_col(spark, ["2020-01-01 00:00:01.987000", "2026-03-05T10:11:12Z", "05/03/2026 10:11", ""])
        got = [r[0] for r in rows.select(text_to_epoch_ms("x", "yyyy-MM-dd HH:mm:ss.SSSSSS")).collect()]
        dates = spark.createDataFrame([(0,), (-1,), (1577836801000,)], "ms long").select(epoch_ms_to_utc_date("ms"))
        got_dates = [r[0] for r in dates.collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [1577836801000, None, None, None]
    assert got_dates == [dt.date(1970, 1, 1), dt.date(1969, 12, 31), dt.date(2020, 1, 1)]


def test_prefix_strip_is_anchored_and_single(spark):
    df = strip_prefix(_one_col(spark, ["z_No", "az_b", "z_z_x", "Z_No", None]), ["x"], "z_")
    assert [r[0] for r in df.collect()] == ["No", "az_b", "z_x", "Z_No", None]


def test_title_case(spark):
    df = title_case(_one_col(spark, ["yes", "no", "YES", "No", None]), ["x"])
    assert [r[0] for r in df.collect()] == ["Yes", "No", "Yes", "No", None]


def test_null_outside_range_keeps_rows(spark):
    df = null_outside_range(_one_col(spark, [5, 9, -1, 0, 4, None], "int"), "x", 0, 4)
    assert [r[0] for r in df.collect()] == [None, None, None, 0, 4, None]
