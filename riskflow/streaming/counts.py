"""Alarm counts per device and hour that stay up to date while messages arrive.

The streaming query keeps two kinds of state: every distinct reading, so that one delivered
again counts once however late it comes, and the counts of every device and hour. After each
batch it writes the counts that changed. Both states live in the checkpoint, so a stopped
query goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskflow.sources.tables import TableStore

MS_PER_HOUR = 3_600_000
# Later and earlier times don't fit a timestamp.
LATEST_MS = (1 << 63) // 1000 - MS_PER_HOUR
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_COUNTS = ("readings", "high_alarms", "max_alarm_class")


def hourly_alarm_counts(readings: DataFrame, high: int = 3, highest: int = 4) -> DataFrame:
    """``(device_id, hour_start, readings, high_alarms, max_alarm_class)`` of distinct readings, for a
    batch or a stream.

    Readings equal in all five payload fields count once. Hours are clock hours in UTC; readings
    without a time are left out. Classes that are null or not from 0 to ``highest`` read as 0.
    """
    fields = ["device_id", "timestamp", "PID", "value", "alarm_class"]
    label = F.when(F.col("alarm_class").between(0, highest), F.col("alarm_class")).otherwise(F.lit(0))
    hour = F.timestamp_seconds(F.floor(F.col("timestamp") / MS_PER_HOUR) * (MS_PER_HOUR // 1000))
    timed = readings.select(*fields).where(F.abs("timestamp") < LATEST_MS)
    return timed.dropDuplicates(fields).groupBy("device_id", hour.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(label >= high).alias("high_alarms"), F.max(label).alias("max_alarm_class"))


def update_alarm_counts(readings: DataFrame, store: TableStore, table: str, checkpoint: str) -> StreamingQuery:
    """Count everything a stream of readings has available into ``table``, then stop.

    Each batch appends the new counts of the hours it touched; ``current_alarm_counts`` reads
    the latest. A batch that is repeated after a failure appends the same rows again, which
    changes nothing. State is kept on the executors' disks, as it grows with the readings.
    """
    def append(batch: DataFrame, batch_id: int) -> None:
        store.append(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), table)

    spark = readings.sparkSession
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        query = (
            hourly_alarm_counts(readings).writeStream.outputMode("update").foreachBatch(append)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)
    query.awaitTermination()
    return query


def current_alarm_counts(store: TableStore, table: str) -> DataFrame:
    """The latest counts of every device and hour in a table of ``update_alarm_counts``."""
    latest = F.max_by(F.struct(*_COUNTS), "batch_id").alias("latest")
    return store.read(table).groupBy("device_id", "hour_start").agg(latest).select("device_id", "hour_start", "latest.*")
