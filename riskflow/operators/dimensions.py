"""Dimension snapshots and type-2 (versioned) history as DataFrame transforms.

A history table holds one row per key and version with five bookkeeping columns:
``row_hash`` (change hash of the tracked columns), ``effective_start``,
``effective_end`` (null while current), ``is_current`` and ``version``. Applying a
snapshot never deletes: a key missing from it simply stays current.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.functions.hashing import change_hash
from riskflow.functions.time import as_timestamp
from riskflow.operators.policies import keep_lowest_per_key

HISTORY_COLUMNS = ("effective_start", "effective_end", "is_current", "version")


def add_change_hash(df: DataFrame, tracked: Sequence[str], out: str = "row_hash") -> DataFrame:
    """Add ``out``: a SHA-256 hex digest equal exactly when the tracked values are equal."""
    return df.withColumn(out, change_hash(df, tracked))


def policyholder_dim(policies: DataFrame, tracked: Sequence[str], key: str = "ID", order_col: str = "POLICY_ID") -> DataFrame:
    """One row per person from the row with the lowest policy key: ID, BIRTH_DATE, AGE,
    the tracked columns and their change hash."""
    cols = [key, "BIRTH_DATE", "AGE", *tracked]
    one = keep_lowest_per_key(policies.select(*cols, order_col), [key], order_col).select(*cols)
    return add_change_hash(one, tracked)


def vehicle_dim(policies: DataFrame, tracked: Sequence[str], key: str = "POLICY_ID", owner: str = "ID") -> DataFrame:
    """One row per policy: its key, its person, the tracked vehicle columns and their hash."""
    return add_change_hash(policies.select(key, owner, *tracked), tracked)


def valid_snapshot(snapshot: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows that cannot be loaded: a null key, or a key held by more than one row."""
    not_null = snapshot
    for k in keys:
        not_null = not_null.where(F.col(k).isNotNull())
    counted = not_null.withColumn("_rf_n", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.where(F.col("_rf_n") == F.lit(1)).drop("_rf_n")


def scd2_initial(snapshot: DataFrame, keys: Sequence[str], as_of) -> DataFrame:
    """First load: every valid snapshot row becomes version 1, current, open-ended."""
    start = as_timestamp(as_of)
    return valid_snapshot(snapshot, keys).withColumns(
        {
            "effective_start": F.lit(start).cast("timestamp"),
            "effective_end": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
            "version": F.lit(1).cast("int"),
        }
    )


def scd2_apply(history: DataFrame, snapshot: DataFrame, keys: Sequence[str], as_of, hash_col: str = "row_hash") -> DataFrame:
    """Apply one snapshot to a history and return the whole new history.

    Same hash as the key's current row: untouched. Different hash: the current row is
    closed at as_of and a new row opens at the key's highest version + 1. A new key
    opens at version 1; a key with only closed rows reopens at highest + 1; a key
    missing from the snapshot stays as it is. Intervals of one key meet at as_of, so
    each key has exactly one current row. Reapplying the same snapshot changes nothing, and a
    corrected one with the same as_of replaces the rows that the first had opened, so no
    version ends when it begins. Loads must come in time order; see ``latest_load``.

    Three shuffles on the key (history state, snapshot match, closing), each over
    small per-key rows; nothing is gathered per key beyond its few versions.
    """
    keys = list(keys)
    start = F.lit(as_timestamp(as_of)).cast("timestamp")
    snap = valid_snapshot(snapshot, keys)
    state = history.groupBy(*keys).agg(
        F.max("version").alias("_rf_max_version"),
        F.max(F.when(F.col("is_current"), F.col(hash_col))).alias("_rf_current_hash"),
        F.coalesce(F.max(F.when(F.col("is_current"), F.col("effective_start"))) == start, F.lit(False)).alias("_rf_corrects"),
    )
    incoming = snap.join(state, keys, "left")
    opened = incoming.where(
        F.col("_rf_current_hash").isNull() | (F.col("_rf_current_hash") != F.col(hash_col))
    )
    new_rows = opened.withColumns(
        {
            "effective_start": start,
            "effective_end": F.lit(None).cast("timestamp"),
            "is_current": F.lit(True),
            "version": (F.coalesce(F.col("_rf_max_version"), F.lit(0)) + F.when(F.col("_rf_corrects"), 0).otherwise(1)).cast("int"),
        }
    ).select(*history.columns)
    closing = opened.where(F.col("_rf_current_hash").isNotNull()).select(*keys, F.lit(True).alias("_rf_close"))
    closes = F.coalesce(F.col("_rf_close"), F.lit(False)) & F.col("is_current")
    kept = history.join(closing, keys, "left").where(~(closes & (F.col("effective_start") == start))).withColumns(
        {
            "effective_end": F.when(closes, start).otherwise(F.col("effective_end")),
            "is_current": F.when(closes, F.lit(False)).otherwise(F.col("is_current")),
        }
    ).select(*history.columns)
    return kept.unionByName(new_rows)


def latest_load(history: DataFrame) -> dt.datetime | None:
    """The last load that changed a history (UTC); None for an empty one."""
    last = history.agg(F.unix_micros(F.greatest(F.max("effective_start"), F.max("effective_end")))).first()[0]
    return None if last is None else dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=last)


def scd2_current(history: DataFrame) -> DataFrame:
    """The current version of every key."""
    return history.where(F.col("is_current"))


def scd2_replay(loads: DataFrame, keys: Sequence[str], load_time: str, hash_col: str = "row_hash") -> DataFrame:
    """The history that applying every load in time order would leave, in one pass.

    ``loads`` holds one row per key and load (``load_time`` a timestamp). Since keys are
    never deleted, a key's current row is always its latest version, so a load opens a
    version exactly when its hash differs from the key's previous appearance. One window
    per key over its few loads gives versions and validity intervals; it is the backfill
    form of repeated ``scd2_apply`` and gives the same rows.
    """
    keys = list(keys)
    data_cols = [c for c in loads.columns if c != load_time]
    by_key = Window.partitionBy(*keys).orderBy(load_time)
    marked = loads.withColumn("_rf_prev", F.lag(hash_col).over(by_key)).where(
        F.col("_rf_prev").isNull() | (F.col("_rf_prev") != F.col(hash_col))
    )
    versions = marked.withColumns(
        {
            "effective_start": F.col(load_time),
            "effective_end": F.lead(load_time).over(by_key),
            "version": F.row_number().over(by_key).cast("int"),
        }
    )
    return versions.withColumn("is_current", F.col("effective_end").isNull()).select(
        *data_cols, "effective_start", "effective_end", "is_current", "version"
    )
