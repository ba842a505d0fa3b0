"""Building blocks of the reference SQL (DuckDB dialect) that the tests run beside the jobs.

Each helper returns SQL text for one expression, written to give exactly what the
matching Spark expression gives, so that a job and its reference query can be
compared row by row.
"""

from __future__ import annotations

from riskflow.functions.text import NUMBER_PATTERN

MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"


def number(expr: str) -> str:
    """Decimal text as DOUBLE; other text, NaN and infinities give NULL."""
    core = f"TRY_CAST(NULLIF(regexp_extract({expr}, '{NUMBER_PATTERN}', 1), '') AS DOUBLE)"
    return f"(CASE WHEN NOT isinf({core}) THEN {core} END)"


def money(expr: str) -> str:
    """Money text with every '$' and ',' removed, as DOUBLE."""
    return number(f"regexp_replace({expr}, '[$,]', '', 'g')")


def two_digit_year_date(expr: str, not_after: str | None) -> str:
    """ddMMMyy text as a date in 20yy, moved back 100 years when after ``not_after``."""
    month = f"list_position({MONTHS}, upper(substr({expr}, 3, 3)))"
    text = f"'20' || substr({expr}, 6, 2) || '-' || lpad(CAST({month} AS VARCHAR), 2, '0') || '-' || substr({expr}, 1, 2)"
    parsed = f"(CASE WHEN regexp_full_match({expr}, '[0-9]{{2}}[A-Za-z]{{3}}[0-9]{{2}}') THEN TRY_CAST({text} AS DATE) END)"
    if not_after is None:
        return parsed
    return f"(CASE WHEN {parsed} > DATE '{not_after}' THEN CAST({parsed} - INTERVAL 100 YEAR AS DATE) ELSE {parsed} END)"


def text_epoch_ms(expr: str) -> str:
    """'yyyy-MM-dd HH:mm:ss.S..' text read as UTC, whole seconds x 1000."""
    pattern = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,6}"
    seconds = f"epoch(try_strptime(substr({expr}, 1, 19), '%Y-%m-%d %H:%M:%S'))"
    return f"(CASE WHEN regexp_full_match({expr}, '{pattern}') THEN CAST({seconds} AS BIGINT) * 1000 END)"


def ms_truncated(expr: str) -> str:
    """A DOUBLE epoch-ms time truncated toward zero to BIGINT."""
    return f"TRY_CAST(trunc({expr}) AS BIGINT)"


def utc_date(ms: str) -> str:
    """UTC calendar date of epoch milliseconds."""
    return f"(DATE '1970-01-01' + CAST(floor({ms} / 86400000) AS INTEGER))"
