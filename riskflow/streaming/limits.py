"""Outlier limits that follow the readings as they arrive.

Distinct readings are only ever appended. What makes one an outlier is kept apart, as one row
of mergeable statistics per signal: count, mean, squared deviations and range. A batch of new
readings adds its own statistics to these, so earlier readings are neither counted nor
written again, and their flags, which are worked out when the readings are read, are always
up to date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.operators.readings import add_event_date, outlier_flag
from riskflow.sources.tables import TableStore

READINGS_TABLE = "stream_distinct_readings"
LIMITS_TABLE = "stream_signal_limits"
FIELDS = ("device_id", "timestamp", "PID", "value", "alarm_class")
STATISTICS = "PID string, n long, mean double, squares double, least double, most double"
UNDEFINED_DEVIATION = 0.01


def signal_statistics(readings: DataFrame) -> DataFrame:
    """Count, mean, sum of squared deviations and range of every named signal's values."""
    n = F.count("value")
    return readings.where("PID IS NOT NULL").groupBy("PID").agg(
        n.alias("n"), F.avg("value").alias("mean"), (F.coalesce(F.var_pop("value"), F.lit(0.0)) * n).alias("squares"),
        F.min("value").alias("least"), F.max("value").alias("most"))


def merge_statistics(a: DataFrame, b: DataFrame) -> DataFrame:
    """The statistics of both parts' values together, from those of two parts that share none."""
    own = lambda side, c, empty=None: F.coalesce(F.col(f"{side}.{c}"), F.lit(empty)) if empty is not None else F.col(f"{side}.{c}")
    n1, n2 = own("a", "n", 0), own("b", "n", 0)
    apart = own("b", "mean") - own("a", "mean")  # null unless both parts have values
    return a.alias("a").join(b.alias("b"), "PID", "full").select(
        "PID", (n1 + n2).alias("n"), F.coalesce(own("a", "mean") + apart * n2 / (n1 + n2), own("a", "mean"), own("b", "mean")).alias("mean"),
        (own("a", "squares", 0.0) + own("b", "squares", 0.0) + F.coalesce(apart * apart * n1 * n2 / (n1 + n2), F.lit(0.0))).alias("squares"),
        F.least("a.least", "b.least").alias("least"), F.greatest("a.most", "b.most").alias("most"))


def deviation(prefix: str = "") -> Column:
    """The sample deviation behind a signal's limits, from its statistics."""
    n, squares, least, most = (F.col(prefix + c) for c in ("n", "squares", "least", "most"))
    return F.when(n < 2, UNDEFINED_DEVIATION).when(least == most, 0.0).otherwise(F.sqrt(squares / (n - 1)))


def is_outlier(prefix: str = "") -> Column:
    """The flag of the reading in ``value`` by the statistics joined to it."""
    return outlier_flag(F.col("value"), F.col(prefix + "mean"), deviation(prefix), F.col(prefix + "least"), F.col(prefix + "most"))


def last_batch(store: TableStore) -> int:
    """The last batch whose readings the stored limits include; -1 before the first."""
    last = store.read(LIMITS_TABLE).agg(F.max("batch_id")).first()[0] if store.exists(LIMITS_TABLE) else None
    return -1 if last is None else last


def _same_reading(a: str, b: str) -> Column:
    same = F.lit(True)
    for c in FIELDS:
        same = same & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return same


def _unseen(batch: DataFrame, store: TableStore) -> DataFrame:
    """The batch's distinct readings that are not stored yet. Equal readings have one date, so only
    the dates of the batch are read."""
    new = add_event_date(batch.select(*FIELDS).dropDuplicates())
    if not store.exists(READINGS_TABLE):
        return new
    dates = [r[0] for r in new.select("event_date").distinct().collect()]
    near = F.col("event_date").isin([d for d in dates if d is not None])
    known = store.read(READINGS_TABLE).where(near | F.col("event_date").isNull() if None in dates else near)
    return new.alias("new").join(known.alias("known"), _same_reading("new", "known"), "left_anti")


def take_in(batch: DataFrame, batch_id: int, store: TableStore) -> None:
    """Store a batch's new readings and bring the limits up to date.

    Replacing the limits is what completes a batch. If a run stops before that, the next one
    gets the same batch again, and finds its readings stored already.
    """
    if last_batch(store) >= batch_id:
        return
    own = F.col("batch_id") == batch_id
    if not store.exists(READINGS_TABLE) or store.read(READINGS_TABLE).where(own).isEmpty():
        store.append(_unseen(batch, store).withColumn("batch_id", F.lit(batch_id).cast("long")), READINGS_TABLE, partition_by=["event_date"])
    statistics = signal_statistics(store.read(READINGS_TABLE).where(own))
    if store.exists(LIMITS_TABLE):
        statistics = merge_statistics(store.read(LIMITS_TABLE).drop("batch_id"), statistics)
    store.overwrite(statistics.withColumn("batch_id", F.lit(batch_id).cast("long")), LIMITS_TABLE)


def update_limits(readings: DataFrame, store: TableStore, checkpoint: str) -> StreamingQuery:
    """Take in everything that a stream of readings has available, then stop."""
    query = (
        readings.writeStream.foreachBatch(lambda batch, batch_id: take_in(batch, batch_id, store))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return query


def flagged_readings(store: TableStore, highest: int = 4) -> DataFrame:
    """All distinct readings with ``VALUE_OUTLIER`` by the current limits; classes that are not from 0 to
    ``highest`` are null."""
    label = F.when(F.col("alarm_class").between(0, highest), F.col("alarm_class"))
    joined = store.read(READINGS_TABLE).join(store.read(LIMITS_TABLE).drop("batch_id"), "PID", "left")
    return joined.select("device_id", "timestamp", "PID", "value", label.alias("alarm_class"), is_outlier().alias("VALUE_OUTLIER"))


def limit_changes(store: TableStore, before: DataFrame | None, last: int) -> DataFrame:
    """Per named signal its readings, outliers, mean and deviation now, and how many readings up to
    batch ``last`` were raised to outliers or cleared since the limits were as in ``before``."""
    now = store.read(LIMITS_TABLE).drop("batch_id")
    earlier = before.drop("batch_id") if before is not None else now.limit(0)
    earlier = earlier.select("PID", *[F.col(c).alias(f"was_{c}") for c in now.columns if c != "PID"])
    joined = store.read(READINGS_TABLE).select("PID", "value", "batch_id").join(now.join(earlier, "PID", "left"), "PID")
    old = F.col("batch_id") <= last
    return joined.select("PID", "mean", deviation().alias("deviation"), is_outlier().alias("is"), F.when(old, is_outlier("was_")).alias("was")).groupBy("PID").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is").alias("outliers"), F.first("mean").alias("mean"), F.first("deviation").alias("deviation"),
        F.count_if(F.col("is") & ~F.col("was")).alias("raised"), F.count_if(~F.col("is") & F.col("was")).alias("cleared"))
