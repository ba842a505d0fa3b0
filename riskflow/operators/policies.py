"""Cleansing operators for wide entity tables such as policy records."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.text import parse_money, parse_two_digit_year_date
from riskflow.operators.keys import number_by_content, number_rows
from riskflow.operators.stats import approx_medians, lower_medians, medians_row


def parse_currency(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Money text to double: every ``$`` and ``,`` removed; unusable text gives null."""
    return df.withColumns({c: parse_money(c) for c in cols})


def add_surrogate_key(
    df: DataFrame, name: str, order_by: Sequence[str | Column] | None = None
) -> DataFrame:
    """Give every row a distinct non-negative long key, numbered from 0 in the given order, or
    by a digest of the row's content if there is none.

    Repeated rows, and repeated person ids, keep their own rows and get their own keys.
    A key the input already has is kept.
    """
    if name in df.columns:
        return df
    return number_rows(df, name, order_by=order_by, start=0) if order_by else number_by_content(df, name)


def strip_prefix(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Remove one leading ``prefix`` (case-sensitive) from each column."""
    pattern = "^" + re.escape(prefix)
    return df.withColumns({c: F.regexp_replace(F.col(c), pattern, "") for c in cols})


def title_case(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """First letter of each word upper case, the rest lower case; any white space parts words."""

    def titled(text: Column) -> Column:
        words = F.regexp_extract_all(text, F.lit(r"\s+|\S+"), F.lit(0))
        return F.array_join(F.transform(words, F.initcap), "")

    return df.withColumns({c: titled(F.col(c)) for c in cols})


def parse_date(
    df: DataFrame,
    col: str,
    out: str,
    fmt: str = "ddMMMyy",
    not_after: dt.date | str | None = None,
) -> DataFrame:
    """Parse ``col`` into the date column ``out``, keeping ``col``; see parse_two_digit_year_date."""
    return df.withColumn(out, parse_two_digit_year_date(col, fmt, not_after))


def null_outside_range(
    df: DataFrame, col: str, lo: float | None = None, hi: float | None = None
) -> DataFrame:
    """Null a value outside the inclusive bounds, keeping the row."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < F.lit(lo))
    if hi is not None:
        bad = bad | (c > F.lit(hi))
    return df.withColumn(col, F.when(bad, F.lit(None)).otherwise(c))


def _impute(df: DataFrame, fills: Mapping[str, Column]) -> DataFrame:
    flags = {}
    values = {}
    for c, fill in fills.items():
        missing = F.col(c).isNull()
        flags[f"{c}_IMPUTED"] = missing & fill.isNotNull()
        values[c] = F.coalesce(F.col(c).cast("double"), fill.cast("double"))
    # One projection: the flags see the values before they are filled.
    return df.withColumns({**values, **flags})


def impute_fixed(df: DataFrame, values: Mapping[str, float]) -> DataFrame:
    """Flag nulls in ``<col>_IMPUTED``, then fill them with fixed values; columns become double."""
    return _impute(df, {c: F.lit(float(v)) for c, v in values.items()})


def impute_median(
    df: DataFrame, cols: Sequence[str], stats_source: DataFrame | None = None, rel_error: float = 0.0
) -> DataFrame:
    """Flag nulls in ``<col>_IMPUTED``, then fill them with the column's median.

    With ``rel_error`` 0 the median is the exact lower median; above 0 it is an observed
    value whose rank is within rel_error * n of the middle, from a fixed-size sketch.
    The medians are one small aggregate, attached as a scalar subquery, so the rows are
    never joined or gathered. A column without values stays null and unflagged.
    ``stats_source`` may supply the same rows through a cheaper plan (for example one
    without a key column that costs a shuffle to compute).
    """
    source = stats_source if stats_source is not None else df
    medians = lower_medians(source, cols) if rel_error <= 0 else approx_medians(source, cols, rel_error)
    row = medians_row(medians, cols)
    # One scalar subquery, projected once, so the medians are computed once.
    with_medians = df.withColumn("_rf_medians", row.select(F.struct(*cols).alias("m")).scalar())
    filled = _impute(with_medians, {c: F.col("_rf_medians").getField(c) for c in cols})
    return filled.drop("_rf_medians")


def fill_category(df: DataFrame, cols: Sequence[str], label: str = "Unknown") -> DataFrame:
    """Replace nulls with ``label``; no flag column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(label)) for c in cols})


def keep_lowest_per_key(df: DataFrame, keys: Sequence[str], order_col: str, count_as: str | None = None) -> DataFrame:
    """One row per key: the row with the lowest ``order_col``; optionally count the key's rows.

    Implemented as an aggregate (min_by) so a heavy key is combined map-side rather
    than sorted in one task.
    """
    others = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*others), F.col(order_col)).alias("_rf_row")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs).select(*keys, "_rf_row.*", *([count_as] if count_as else []))
    return out.select(*df.columns, *([count_as] if count_as else []))
