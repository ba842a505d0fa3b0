"""Reading numbers, money and dates out of text, strictly and without exceptions.

Spark 4 runs in ANSI mode, where a bad cast raises. Every parser here uses the
``try_`` forms so that unusable text becomes null, and gates casts with a pattern
so that text Spark would otherwise accept (such as ``1d`` or ``NaN``) is rejected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction or a bare fraction,
# optional exponent, with white space allowed around it.
NUMBER_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Characters removed from money text before it is read as a number.
MONEY_NOISE = r"[$,]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column) -> Column:
    """Read decimal text as a double; other text, NaN, infinities and overflow give null."""
    core = F.regexp_extract(_col(c), NUMBER_PATTERN, 1)
    value = core.try_cast("double")
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def parse_money(c: str | Column) -> Column:
    """Read money text such as ``$67,349``: drop every ``$`` and ``,``, then read a number."""
    return parse_number(F.regexp_replace(_col(c), MONEY_NOISE, ""))


def parse_two_digit_year_date(
    c: str | Column, fmt: str = "ddMMMyy", not_after: dt.date | str | Column | None = None
) -> Column:
    """Parse a date whose pattern has a two-digit year, read as 20yy.

    With ``not_after`` (a date, or a date column for a per-row limit), a date later than
    it moves back 100 years, so that birth dates written as ``16MAR39`` land in 1939
    rather than in the future.
    """
    parsed = F.try_to_date(_col(c), fmt)
    if not_after is None:
        return parsed
    limit = not_after if isinstance(not_after, Column) else F.lit(not_after).cast("date")
    return F.when(parsed > limit, F.add_months(parsed, -1200)).otherwise(parsed)
