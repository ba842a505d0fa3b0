"""Policy jobs against their reference SQL on the sample and odd tables."""

from __future__ import annotations

import pytest

from riskflow.plans import policies
from tests.compare import assert_same_rows, duckdb_over

CASES = [
    (policies.bronze_policies, policies.BRONZE_POLICIES_SQL),
    (policies.silver_policies, policies.SILVER_POLICIES_SQL),
    (policies.parse_money_columns, policies.PARSE_MONEY_COLUMNS_SQL),
    (policies.policy_surrogate_key, policies.POLICY_SURROGATE_KEY_SQL),
    (policies.one_row_per_person, policies.ONE_ROW_PER_PERSON_SQL),
    (policies.strip_category_prefix, policies.STRIP_CATEGORY_PREFIX_SQL),
    (policies.title_case_red_car, policies.TITLE_CASE_RED_CAR_SQL),
    (policies.parse_birth_dates, policies.PARSE_BIRTH_DATES_SQL),
    (policies.fill_unknown_occupation, policies.FILL_UNKNOWN_OCCUPATION_SQL),
    (policies.impute_fixed_medians, policies.IMPUTE_FIXED_MEDIANS_SQL),
    (policies.policy_quality_counts, policies.POLICY_QUALITY_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duckdb_over(data_dir), sql)
