"""Policy layers: typed (bronze) and cleaned (silver) policy records, and their checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow import domain
from riskflow.functions.time import as_timestamp
from riskflow.operators.policies import (
    add_surrogate_key,
    fill_category,
    impute_fixed,
    impute_median,
    keep_lowest_per_key,
    null_outside_range,
    parse_currency,
    parse_date,
    strip_prefix,
    title_case,
)
from riskflow.operators.quality import count_violations, starts_with_any
from riskflow.operators.stats import approx_medians
from riskflow.plans import duckdb_text as sql
from riskflow.plans.inputs import fresh_store, read_input

BRONZE_TABLE = "bronze_car_insurance_claim"
SILVER_TABLE = "silver_car_insurance_claim"


# ---- transforms -------------------------------------------------------------------


def type_policies(raw: DataFrame, key: str = "POLICY_ID", order_by=None) -> DataFrame:
    """Bronze: money text to double, plus a distinct long policy key per row.

    Repeated rows and repeated persons stay. The key numbers rows from 0 in ``order_by``, or by
    the raw row's content; either way it does not depend on how the input is split.
    """
    if order_by:
        return add_surrogate_key(parse_currency(raw, domain.MONEY_COLUMNS), key, order_by=order_by)
    return parse_currency(add_surrogate_key(raw, key), domain.MONEY_COLUMNS)


def clean_policies(
    bronze: DataFrame, as_of=domain.DEFAULT_AS_OF, medians: dict | None = None, stats_source: DataFrame | None = None
) -> DataFrame:
    """Silver: strip category prefixes, title-case RED_CAR, parse BIRTH into BIRTH_DATE
    (never after as_of), null negative CAR_AGE, then impute AGE, YOJ, INCOME, HOME_VAL and
    CAR_AGE with flags (exact lower medians, or fixed ``medians``), and fill OCCUPATION.

    ``stats_source`` may give the same typed rows without the policy key, so the medians
    do not recompute the key. ``as_of`` may also be a date column, one run date per row.
    """
    day = as_of if isinstance(as_of, Column) else as_timestamp(as_of).date()
    df = strip_prefix(bronze, domain.CATEGORY_COLUMNS, domain.CATEGORY_PREFIX)
    df = title_case(df, ["RED_CAR"])
    df = parse_date(df, "BIRTH", "BIRTH_DATE", domain.BIRTH_FORMAT, not_after=day)
    df = null_outside_range(df, "CAR_AGE", lo=0)
    if medians is None:
        source = None
        if stats_source is not None:
            source = null_outside_range(stats_source, "CAR_AGE", lo=0)
        df = impute_median(df, domain.IMPUTED_COLUMNS, stats_source=source)
    else:
        df = impute_fixed(df, {c: medians[c] for c in domain.IMPUTED_COLUMNS})
    return fill_category(df, ["OCCUPATION"], domain.UNKNOWN_OCCUPATION)


def silver_from_raw(raw: DataFrame, as_of=domain.DEFAULT_AS_OF, medians: dict | None = None) -> DataFrame:
    """Raw policies straight to silver; the medians come from the typed rows without the key."""
    typed = parse_currency(raw, domain.MONEY_COLUMNS)
    return clean_policies(type_policies(raw), as_of, medians, stats_source=typed)


# ---- jobs ---------------------------------------------------------------------------


def bronze_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type the raw policy table and store it as the bronze policy layer."""
    bronze = type_policies(read_input(spark, data_dir, "policy_raw"))
    return fresh_store(spark, "bronze-policies").overwrite(bronze, BRONZE_TABLE)


def silver_policies(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF) -> DataFrame:
    """Clean typed policies with observed medians and store them as the silver layer."""
    silver = silver_from_raw(read_input(spark, data_dir, "policy_raw"), as_of)
    return fresh_store(spark, "silver-policies").overwrite(silver, SILVER_TABLE)


def parse_money_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five money text columns of raw policies as numbers."""
    raw = read_input(spark, data_dir, "policy_raw")
    return parse_currency(raw, domain.MONEY_COLUMNS).select("ID", *domain.MONEY_COLUMNS)


def policy_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """A distinct long key for every raw policy row, persons not deduplicated."""
    raw = read_input(spark, data_dir, "policy_raw")
    return add_surrogate_key(raw, "POLICY_ID").select("ID", "POLICY_ID")


def strip_category_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six category columns without their leading 'z_' marker."""
    raw = read_input(spark, data_dir, "policy_raw")
    cols = domain.CATEGORY_COLUMNS
    return strip_prefix(raw, cols, domain.CATEGORY_PREFIX).select("ID", *cols)


def title_case_red_car(spark: SparkSession, data_dir: str) -> DataFrame:
    """RED_CAR in title case."""
    raw = read_input(spark, data_dir, "policy_raw")
    return title_case(raw, ["RED_CAR"]).select("ID", "RED_CAR")


def parse_birth_dates(spark: SparkSession, data_dir: str, not_after=domain.DEFAULT_AS_OF) -> DataFrame:
    """BIRTH parsed into BIRTH_DATE, moved back a century when it would lie after not_after."""
    raw = read_input(spark, data_dir, "policy_raw")
    limit = as_timestamp(not_after).date() if not_after is not None else None
    return parse_date(raw, "BIRTH", "BIRTH_DATE", domain.BIRTH_FORMAT, not_after=limit).select(
        "ID", "BIRTH", "BIRTH_DATE"
    )


def _typed_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    # The bronze columns these checks read; the policy key is not among them.
    raw = read_input(spark, data_dir, "policy_raw")
    return null_outside_range(parse_currency(raw, domain.MONEY_COLUMNS), "CAR_AGE", lo=0)


def impute_fixed_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the five imputed columns with the frozen medians, flagging each fill."""
    filled = impute_fixed(_typed_without_key(spark, data_dir), domain.FIXED_MEDIANS)
    cols = domain.IMPUTED_COLUMNS
    return filled.select("ID", *cols, *[f"{c}_IMPUTED" for c in cols])


def impute_median_approx(spark: SparkSession, data_dir: str, rel_error: float = 0.01) -> DataFrame:
    """Approximate medians of the five imputed columns and the number of values each fills."""
    return approx_medians(_typed_without_key(spark, data_dir), domain.IMPUTED_COLUMNS, rel_error)


def fill_unknown_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing occupations as 'Unknown'."""
    raw = read_input(spark, data_dir, "policy_raw")
    return fill_category(raw, ["OCCUPATION"], domain.UNKNOWN_OCCUPATION).select("ID", "OCCUPATION")


def one_row_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: the lowest policy key and the number of policy rows."""
    keyed = type_policies(read_input(spark, data_dir, "policy_raw")).select("ID", "POLICY_ID")
    return keep_lowest_per_key(keyed, ["ID"], "POLICY_ID", count_as="n_policies")


def quality_of_policies(silver: DataFrame) -> DataFrame:
    """Counts of leftover prefixes, remaining nulls, imputed values and unparsed dates."""
    rules = {
        "rows": F.lit(True),
        "prefix_left": starts_with_any(domain.CATEGORY_COLUMNS, domain.CATEGORY_PREFIX),
        "null_income": F.col("INCOME").isNull(),
        "null_age": F.col("AGE").isNull(),
        **{f"imputed_{c.lower()}": F.col(f"{c}_IMPUTED") for c in domain.IMPUTED_COLUMNS},
        "null_birth_date": F.col("BIRTH_DATE").isNull(),
        "unknown_occupation": F.col("OCCUPATION") == F.lit(domain.UNKNOWN_OCCUPATION),
    }
    return count_violations(silver, rules)


def policy_quality_counts(spark: SparkSession, data_dir: str, as_of=domain.DEFAULT_AS_OF) -> DataFrame:
    """Rule violations and repairs counted over the cleaned policies."""
    typed = parse_currency(read_input(spark, data_dir, "policy_raw"), domain.MONEY_COLUMNS)
    return quality_of_policies(clean_policies(typed, as_of))


# ---- reference SQL (DuckDB) ------------------------------------------------------------

_MONEY_REPLACE = ", ".join(f"{sql.money(c)} AS {c}" for c in domain.MONEY_COLUMNS)

# Policy keys number the raw rows by a digest of their values, each with its length.
_CONTENT = " || ".join(f"COALESCE(length(CAST({c} AS VARCHAR)) || ':' || CAST({c} AS VARCHAR), '-')" for c in domain.POLICY_COLUMNS)
_KEYED = f"SELECT *, CAST(row_number() OVER (ORDER BY md5({_CONTENT})) - 1 AS BIGINT) AS POLICY_ID FROM policy_raw"

# Bronze policies: money as numbers, and the policy key.
BRONZE_POLICIES_SQL = f"SELECT * REPLACE ({_MONEY_REPLACE}) FROM ({_KEYED})"

PARSE_MONEY_COLUMNS_SQL = f"SELECT ID, {_MONEY_REPLACE} FROM policy_raw"

POLICY_SURROGATE_KEY_SQL = f"SELECT ID, POLICY_ID FROM ({_KEYED})"

ONE_ROW_PER_PERSON_SQL = f"""
SELECT ID, min(POLICY_ID) AS POLICY_ID, count(*) AS n_policies FROM ({BRONZE_POLICIES_SQL}) GROUP BY ID"""

STRIP_CATEGORY_PREFIX_SQL = "SELECT ID, " + ", ".join(
    f"CASE WHEN starts_with({c}, 'z_') THEN substr({c}, 3) ELSE {c} END AS {c}" for c in domain.CATEGORY_COLUMNS
) + " FROM policy_raw"

_TITLE_CASE = "array_to_string(list_transform(string_split(lower({0}), ' '), lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')"

TITLE_CASE_RED_CAR_SQL = f"SELECT ID, {_TITLE_CASE.format('RED_CAR')} AS RED_CAR FROM policy_raw"

PARSE_BIRTH_DATES_SQL = f"SELECT ID, BIRTH, {sql.two_digit_year_date('BIRTH', '2026-03-30')} AS BIRTH_DATE FROM policy_raw"

FILL_UNKNOWN_OCCUPATION_SQL = "SELECT ID, COALESCE(OCCUPATION, 'Unknown') AS OCCUPATION FROM policy_raw"

_TYPED_CAR_AGE_CHECKED = f"""
SELECT * REPLACE ({_MONEY_REPLACE}, CASE WHEN CAR_AGE < 0 THEN NULL ELSE CAR_AGE END AS CAR_AGE) FROM policy_raw"""

IMPUTE_FIXED_MEDIANS_SQL = "SELECT ID, " + ", ".join(
    f"COALESCE(CAST({c} AS DOUBLE), {v}) AS {c}" for c, v in domain.FIXED_MEDIANS.items()
) + ", " + ", ".join(f"{c} IS NULL AS {c}_IMPUTED" for c in domain.FIXED_MEDIANS) + f" FROM ({_TYPED_CAR_AGE_CHECKED})"

# Silver policies: exact lower medians (quantile_disc at 0.5) fill the five imputed columns.
_MEDIANS = ", ".join(f"quantile_disc(CAST({c} AS DOUBLE), 0.5) AS m_{c}" for c in domain.IMPUTED_COLUMNS)
_SILVER_SELECT = (
    "SELECT ID, KIDSDRIV, BIRTH, "
    + "COALESCE(CAST(AGE AS DOUBLE), m_AGE) AS AGE, HOMEKIDS, COALESCE(CAST(YOJ AS DOUBLE), m_YOJ) AS YOJ, "
    + "COALESCE(INCOME, m_INCOME) AS INCOME, PARENT1, COALESCE(HOME_VAL, m_HOME_VAL) AS HOME_VAL, "
    + ", ".join(
        f"CASE WHEN starts_with({c}, 'z_') THEN substr({c}, 3) ELSE {c} END AS {c}"
        for c in ("MSTATUS", "GENDER", "EDUCATION")
    )
    + ", COALESCE(CASE WHEN starts_with(OCCUPATION, 'z_') THEN substr(OCCUPATION, 3) ELSE OCCUPATION END, 'Unknown') AS OCCUPATION, "
    + "TRAVTIME, CAR_USE, BLUEBOOK, TIF, CASE WHEN starts_with(CAR_TYPE, 'z_') THEN substr(CAR_TYPE, 3) ELSE CAR_TYPE END AS CAR_TYPE, "
    + _TITLE_CASE.format("RED_CAR") + " AS RED_CAR, OLDCLAIM, CLM_FREQ, REVOKED, MVR_PTS, CLM_AMT, "
    + "COALESCE(CAST(CAR_AGE AS DOUBLE), m_CAR_AGE) AS CAR_AGE, CLAIM_FLAG, "
    + "CASE WHEN starts_with(URBANICITY, 'z_') THEN substr(URBANICITY, 3) ELSE URBANICITY END AS URBANICITY, POLICY_ID, "
    + sql.two_digit_year_date("BIRTH", "2026-03-30") + " AS BIRTH_DATE, "
    + ", ".join(f"({c} IS NULL AND m_{c} IS NOT NULL) AS {c}_IMPUTED" for c in domain.IMPUTED_COLUMNS)
)

SILVER_POLICIES_SQL = f"""
WITH bronze AS (SELECT * REPLACE (CASE WHEN CAR_AGE < 0 THEN NULL ELSE CAR_AGE END AS CAR_AGE) FROM ({BRONZE_POLICIES_SQL})),
medians AS (SELECT {_MEDIANS} FROM bronze)
{_SILVER_SELECT} FROM bronze, medians"""

POLICY_QUALITY_COUNTS_SQL = f"""
WITH silver AS ({SILVER_POLICIES_SQL})
SELECT count(*) AS rows,
       count(*) FILTER (WHERE """ + " OR ".join(f"starts_with({c}, 'z_')" for c in domain.CATEGORY_COLUMNS) + """) AS prefix_left,
       count(*) FILTER (WHERE INCOME IS NULL) AS null_income,
       count(*) FILTER (WHERE AGE IS NULL) AS null_age,
""" + ",\n".join(f"       count(*) FILTER (WHERE {c}_IMPUTED) AS imputed_{c.lower()}" for c in domain.IMPUTED_COLUMNS) + """,
       count(*) FILTER (WHERE BIRTH_DATE IS NULL) AS null_birth_date,
       count(*) FILTER (WHERE OCCUPATION = 'Unknown') AS unknown_occupation
FROM silver"""
