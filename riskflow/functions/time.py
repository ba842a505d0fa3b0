"""Epoch-millisecond time, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_timestamp(as_of: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a run time to an aware UTC datetime (a date means its midnight UTC)."""
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime(as_of.year, as_of.month, as_of.day)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def as_of_millis(as_of: dt.datetime | dt.date | str) -> int:
    """Epoch milliseconds of a run time, truncated to whole seconds."""
    return int(as_timestamp(as_of).timestamp()) * 1000


def epoch_ms_to_utc_date(c: str | Column) -> Column:
    """UTC calendar date of an epoch-millisecond time, by integer arithmetic."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(MS_PER_DAY)).cast("int"))


def text_to_epoch_ms(c: str | Column, fmt: str) -> Column:
    """Read time text as UTC and return whole seconds times 1000; unreadable text gives null.

    An explicit ``+0000`` offset is appended so the session time zone plays no part.
    """
    parsed = F.try_to_timestamp(F.concat(_col(c), F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.unix_seconds(parsed) * F.lit(1000)
