"""Where and in which order vehicles raise alarms."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SIGNALS_AT_ONCE = 100


def _slot(time: Column, length: int) -> Column:
    """Start of the time slot that a time lies in."""
    return time - F.pmod(time, F.lit(length))


def alarm_followers(alarms: DataFrame, limit_ms: int = 3_600_000) -> DataFrame:
    """Which signals' alarms follow which others on the same device within ``limit_ms``.

    ``alarms`` has a row of ``device_id``, ``timestamp`` and ``PID`` for each alarm. For every
    ordered pair of signals where it happens: all alarms of the first, those followed by the next,
    their share, the mean delay to the earliest follower, and the devices concerned.

    A device's time is cut into slots of ``limit_ms``, and each alarm also goes to the slot before
    its own, as a follower only. So no device is gathered as a whole, and no pairs of alarms are
    built: one pass back in time keeps the next alarm of every signal.
    """
    known = alarms.where("device_id IS NOT NULL AND timestamp IS NOT NULL AND PID IS NOT NULL")
    times = known.groupBy("device_id", "timestamp", "PID").agg(F.count(F.lit(1)).alias("n"))
    own = _slot(F.col("timestamp"), limit_ms)
    copies = F.array(F.struct(own.alias("slot"), F.lit(True).alias("own")), F.struct((own - limit_ms).alias("slot"), F.lit(False).alias("own")))
    placed = times.select("*", F.inline(copies))
    later = Window.partitionBy("device_id", "slot").orderBy(F.desc("timestamp")).rangeBetween(Window.unboundedPreceding, -1)
    signals = sorted(r.PID for r in known.select("PID").distinct().collect()) or [""]  # names only

    def followed_by(some: list[str]) -> DataFrame:
        following = F.array(*[
            F.struct(F.lit(s).alias("next_pid"), F.min(F.when(F.col("PID") == s, F.col("timestamp"))).over(later).alias("at")) for s in some])
        near = lambda x: (x.at - F.col("timestamp") <= limit_ms) & (x.next_pid != F.col("PID"))
        found = placed.withColumn("following", following).where("own").select(
            F.col("PID").alias("first_pid"), "device_id", "timestamp", "n", F.inline(F.filter("following", near)))
        return found.groupBy("first_pid", "next_pid", "device_id").agg(
            F.sum("n").alias("followed"), F.sum(F.col("n") * (F.col("at") - F.col("timestamp"))).alias("delay"))

    parts = [followed_by(signals[i : i + SIGNALS_AT_ONCE]) for i in range(0, len(signals), SIGNALS_AT_ONCE)]
    pairs = reduce(DataFrame.union, parts).groupBy("first_pid", "next_pid").agg(
        F.sum("followed").alias("followed"), F.sum("delay").alias("delay"), F.count(F.lit(1)).alias("devices"))
    totals = known.groupBy(F.col("PID").alias("first_pid")).agg(F.count(F.lit(1)).alias("first_alarms"))
    return pairs.join(totals, "first_pid").select(
        "first_pid", "next_pid", "first_alarms", "followed", (F.col("followed") / F.col("first_alarms")).alias("followed_share"),
        (F.col("delay") / F.col("followed")).alias("mean_delay_ms"), "devices")


def readings_by_cell(
    readings: DataFrame,
    latitude: str = "POSITION_LAT",
    longitude: str = "POSITION_LON",
    limit_ms: int = 1_800_000,
    cells_per_degree: int = 10,
    readings_per_task: int = 500_000,
) -> DataFrame:
    """Readings, anomalies and devices per map cell, each reading placed at its device's last fix.

    A fix is a moment with a valid latitude and longitude; it holds for ``limit_ms``. Readings
    without one count in a row with null cells. ``readings`` needs ``is_anomaly``.

    A device's time is cut into slots of ``limit_ms``, and positions also go to the next slot, so a
    busy device spreads over many tasks. Readings are dealt out by slot before they are combined
    per moment, about ``readings_per_task`` to a task, so a task's memory doesn't grow with the
    input. They are counted for that first: store them before if they are costly to compute.
    """
    valid = lambda signal, most: F.when((F.col("PID") == signal) & F.col("value").between(-most, most), F.col("value"))
    known = readings.where("device_id IS NOT NULL AND timestamp IS NOT NULL").select(
        "device_id", "timestamp", "is_anomaly", valid(latitude, 90).alias("lat"), valid(longitude, 180).alias("lon"))
    own = _slot(F.col("timestamp"), limit_ms)
    slots = F.when(F.coalesce("lat", "lon").isNotNull(), F.array(own, own + limit_ms)).otherwise(F.array(own))
    tasks = 1 + readings.count() // readings_per_task
    placed = known.select("*", F.explode(slots).alias("slot")).repartition(tasks, "device_id", "slot")
    moments = placed.groupBy("device_id", "slot", "timestamp").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if("is_anomaly").alias("anomalies"), F.min("lat").alias("lat"), F.min("lon").alias("lon"))
    fix = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), F.struct("timestamp", "lat", "lon"))
    so_far = Window.partitionBy("device_id", "slot").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    located = moments.withColumn("fix", F.last(fix, ignorenulls=True).over(so_far)).where(F.col("slot") == own)
    cell = lambda part: F.when(
        F.col("timestamp") - F.col("fix.timestamp") <= limit_ms, F.floor(F.col(f"fix.{part}") * cells_per_degree).cast("int"))
    per_device = located.groupBy(cell("lat").alias("lat_cell"), cell("lon").alias("lon_cell"), "device_id").agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies"))
    sums = per_device.groupBy("lat_cell", "lon_cell").agg(
        F.sum("readings").alias("readings"), F.sum("anomalies").alias("anomalies"), F.count(F.lit(1)).alias("devices"))
    return sums.select("lat_cell", "lon_cell", "readings", "anomalies", (F.col("anomalies") / F.col("readings")).alias("anomaly_rate"), "devices")
