"""Operators on long-format readings: one numeric value per device, time and signal."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskflow.functions.text import parse_number
from riskflow.functions.time import epoch_ms_to_utc_date, text_to_epoch_ms
from riskflow.session import materialize


def epoch_ms(ms_col: str, text_col: str, fmt: str) -> Column:
    """Numeric time truncated to whole ms, else the text time (whole seconds x 1000), else null."""
    numeric = F.col(ms_col).try_cast("long")
    return F.coalesce(numeric, text_to_epoch_ms(text_col, fmt))


def backfill_epoch_ms(df: DataFrame, ms_col: str, text_col: str, fmt: str, out: str) -> DataFrame:
    """Add ``out``: the numeric time, falling back to the parsed text time when it is null."""
    return df.withColumn(out, epoch_ms(ms_col, text_col, fmt))


def conform_columns(
    df: DataFrame, mapping: Mapping[str, str], casts: Mapping[str, str] | None = None
) -> DataFrame:
    """One projection that renames columns to the reading schema and try-casts some of them.

    ``mapping`` maps source names to output names, in output order; other columns are dropped.
    """
    casts = casts or {}
    cols = []
    for src, dst in mapping.items():
        c = F.col(src)
        if dst in casts:
            c = c.try_cast(casts[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def drop_sentinels(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` is null or one of ``values`` (exact match)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def _split_candidates(key: str, value: str, composite: str, parts: Sequence[str], sep: str) -> Column:
    """For each row an array of (key, text) pairs: one per part of a composite row, else itself."""
    pieces = F.split(F.col(value), sep, -1)
    composite_rows = F.array(
        *[F.struct(F.lit(p).alias("_k"), F.get(pieces, i).alias("_v")) for i, p in enumerate(parts)]
    )
    plain = F.array(F.struct(F.col(key).alias("_k"), F.col(value).alias("_v")))
    return F.when(F.col(key) == F.lit(composite), composite_rows).otherwise(plain)


def split_numeric_readings(
    df: DataFrame,
    key: str,
    value: str,
    composite: str,
    parts: Sequence[str],
    sep: str = ",",
) -> DataFrame:
    """Expand composite rows into one row per named part, and keep numeric values only.

    A ``composite`` row such as ``lat,lon,alt`` gives one row per entry of ``parts``
    (later parts ignored); every other row gives itself. Each candidate is kept only if
    its text is a number, typed as double. It is a single pass over the input: one
    ``inline`` generator, no union of separate scans.
    """
    others = [c for c in df.columns if c not in (key, value)]
    expanded = df.select(*others, F.inline(_split_candidates(key, value, composite, parts, sep)))
    typed = expanded.select(*others, F.col("_k").alias(key), parse_number("_v").alias(value))
    return typed.where(F.col(value).isNotNull()).select(*df.columns)


def keep_numeric(df: DataFrame, col: str) -> DataFrame:
    """Type ``col`` as double and drop rows whose text is not a number."""
    return df.withColumn(col, parse_number(col)).where(F.col(col).isNotNull())


def drop_exact_duplicates(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each set equal on ``cols`` (all columns by default), nulls equal."""
    return df.dropDuplicates(list(cols) if cols else None)


def outlier_flag(value: Column, mean: Column, deviation: Column, least: Column, most: Column, k: float = 4.0) -> Column:
    """Whether a value lies more than ``k`` deviations from the mean: never if all values are equal,
    null without a value or a mean."""
    return (
        F.when(value.isNull() | mean.isNull(), F.lit(None).cast("boolean"))
        .when(least == most, F.lit(False))
        .otherwise(F.abs(value - mean) > F.lit(k) * deviation)
    )


def flag_outliers(
    df: DataFrame,
    by: str = "PID",
    value: str = "value",
    k: float = 4.0,
    out: str = "VALUE_OUTLIER",
    undefined_sd: float = 0.01,
) -> DataFrame:
    """Flag values more than ``k`` sample deviations from their group's mean; drop nothing.

    Statistics are taken over the whole input, per group: the mean, the sample deviation
    (``undefined_sd`` for a single value) and the range. A group whose values are all
    equal is never flagged, so rounding in the mean cannot flag a constant signal. The
    flag is null where the group, the value or the mean is null.

    The statistics are one row per group. They are stored before they are joined back, so
    Spark knows their size when it plans the join: a small table is broadcast and the
    values are not shuffled at all.
    """
    stats = (
        df.where(F.col(by).isNotNull())
        .groupBy(by)
        .agg(
            F.avg(value).alias("_rf_mean"),
            F.coalesce(F.stddev_samp(value), F.lit(undefined_sd)).alias("_rf_sd"),
            F.min(value).alias("_rf_min"),
            F.max(value).alias("_rf_max"),
        )
    )
    joined = df.join(materialize(stats, "outlier-statistics"), by, "left")
    flag = outlier_flag(F.col(value), *[F.col(f"_rf_{c}") for c in ("mean", "sd", "min", "max")], k)
    return joined.withColumn(out, flag).select(*df.columns, out)


def exclude_flagged(df: DataFrame, flag: str) -> DataFrame:
    """Keep rows whose flag is false; true and null flags are dropped."""
    return df.where(F.col(flag) == F.lit(False))


def add_event_date(df: DataFrame, ms_col: str = "timestamp", out: str = "event_date") -> DataFrame:
    """Add the UTC calendar date of an epoch-millisecond time column."""
    return df.withColumn(out, epoch_ms_to_utc_date(ms_col))


def flag_anomalies(
    df: DataFrame,
    threshold: int = 3,
    outlier: str = "VALUE_OUTLIER",
    label: str = "alarm_class",
    out: str = "is_anomaly",
) -> DataFrame:
    """``out`` = outlier OR (label, null read as 0) >= threshold, in three-valued logic."""
    high = F.coalesce(F.col(label), F.lit(0)) >= F.lit(threshold)
    return df.withColumn(out, F.col(outlier) | high)
