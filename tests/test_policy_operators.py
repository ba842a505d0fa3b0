"""Imputation, surrogate keys and one-row-per-person on rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from riskflow.operators.keys import number_rows
from riskflow.operators.policies import add_surrogate_key, impute_fixed, impute_median, keep_lowest_per_key, null_outside_range
from riskflow.operators.stats import approx_medians, lower_medians


def test_lower_median_is_an_observed_value(spark):
    df = spark.createDataFrame([(v,) for v in [1, 2, 3, 4]], "a int")
    assert lower_medians(df, ["a"]).first()["fill_value"] == 2.0


def test_lower_median_matches_sorting_on_many_values(spark):
    values = [(float((i * 7919) % 1009), ) for i in range(5001)] + [(None,)] * 7
    df = spark.createDataFrame(values, "a double")
    present = sorted(v[0] for v in values if v[0] is not None)
    expected = present[(len(present) + 1) // 2 - 1]
    got = lower_medians(df, ["a"], buckets=17).first()
    assert (got["fill_value"], got["non_null_rows"]) == (expected, len(present))


def test_car_age_rule_then_median(spark):
    # CAR_AGE -3 is nulled first, so it is imputed and left out of the median.
    df = spark.createDataFrame([(v,) for v in [-3, None, 2, 4, 9]], "CAR_AGE int")
    out = impute_median(null_outside_range(df, "CAR_AGE", lo=0), ["CAR_AGE"]).collect()
    assert [(r["CAR_AGE"], r["CAR_AGE_IMPUTED"]) for r in out] == [(4.0, True), (4.0, True), (2.0, False), (4.0, False), (9.0, False)]


def test_column_without_values_stays_null_and_unflagged(spark):
    df = spark.createDataFrame([(None, 1), (None, 2)], "a int, b int")
    out = impute_median(df, ["a", "b"]).collect()
    assert [(r["a"], r["a_IMPUTED"]) for r in out] == [(None, False), (None, False)]
    medians = approx_medians(df, ["a"]).first()
    assert (medians["fill_value"], medians["imputed_rows"], medians["non_null_rows"]) == (None, 0, 0)


def test_fixed_fill_flags_every_null(spark):
    df = spark.createDataFrame([(None,), (30,)], "AGE int")
    out = impute_fixed(df, {"AGE": 45}).collect()
    assert [(r["AGE"], r["AGE_IMPUTED"]) for r in out] == [(45.0, True), (30.0, False)]


def test_approx_median_rank_error_is_bounded(spark):
    n = 20001
    df = spark.createDataFrame([(float(i),) for i in range(n)], "a double")
    got = approx_medians(df, ["a"], rel_error=0.01).first()["fill_value"]
    rank = got + 1
    assert abs(rank - (n + 1) // 2) <= 0.01 * n


def test_surrogate_keys_are_dense_and_split_independent(spark):
    rows = [(i % 7, "x") for i in range(300)] + [(3, "x")] * 5 + [(None, None)]
    df = spark.createDataFrame(rows, "ID long, t string")
    one = add_surrogate_key(df.repartition(1), "POLICY_ID").collect()
    many = add_surrogate_key(df.repartition(13), "POLICY_ID").collect()
    assert sorted(r["POLICY_ID"] for r in one) == list(range(len(rows)))
    assert sorted((r["ID"], r["t"], r["POLICY_ID"]) for r in one if r["ID"] is not None) == sorted(
        (r["ID"], r["t"], r["POLICY_ID"]) for r in many if r["ID"] is not None
    )


def test_number_rows_follows_the_given_order(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(100)], "k long, v double")
    out = number_rows(df, "n", order_by=[F.col("v").desc(), "k"], start=1, buckets=4).orderBy("n").collect()
    expected = sorted(range(100), key=lambda k: (-(k % 5), k))
    assert [r["k"] for r in out] == expected
    assert [r["n"] for r in out] == list(range(1, 101))


def test_one_row_per_person_keeps_lowest_key(spark):
    df = spark.createDataFrame([(1, 10, "a"), (1, 4, "b"), (2, 7, "c"), (1, 4, "b")], "ID long, POLICY_ID long, x string")
    out = sorted(keep_lowest_per_key(df, ["ID"], "POLICY_ID", count_as="n").collect())
    assert [(r["ID"], r["POLICY_ID"], r["x"], r["n"]) for r in out] == [(1, 4, "b", 3), (2, 7, "c", 1)]
