"""Sharding: a reproducible shuffle whose shards and slots can be computed.

Rows get global numbers 0 to n - 1, and a Feistel network permutes the numbers. The
permuted number gives the shard (remainder) and the slot in it (quotient), so shard
sizes differ by one row at most, slots have no gaps, and anyone who knows n, the seed
and a row's number can compute where the row is. Only ids, sizes and checksums are
shuffled, never texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 4


def number_rows_by_hash(df: DataFrame, key: str, name: str = "row_number", buckets: int = 4096) -> DataFrame:
    """Add ``name``: 0, 1, ... over all rows, the same for the same rows on any layout.

    Rows fall into ``buckets`` by a hash of all their columns, are numbered inside a
    bucket by ``key`` and the other columns, and start after all earlier buckets. Equal
    rows are interchangeable. The offsets are one row per bucket, so broadcasting them is
    bounded; raise ``buckets`` if a bucket's rows outgrow what one task can sort.
    """
    bucket = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    sizes = df.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(key, *[c for c in df.columns if c != key])
    return (
        df.withColumn("_bucket", bucket)
        .withColumn("_position", F.row_number().over(within) - 1)
        .join(F.broadcast(offsets), "_bucket")
        .select(*df.columns, (F.col("_offset") + F.col("_position")).cast("long").alias(name))
    )


def _permute(df: DataFrame, name: str, a: int, b: int, seed: int, only_from: int = 0) -> DataFrame:
    """Replace ``name``, in 0 to a * b - 1, by its image under the Feistel network on
    pairs (x mod a, x div a); numbers below ``only_from`` stay."""
    columns = [c for c in df.columns if c != name]
    mixed: Column = lambda half, turn, size: F.pmod(F.xxhash64(F.lit(seed), F.lit(turn), F.col(half)), F.lit(size))
    moves = F.col(name) >= only_from
    out = df.select(*columns, name, (F.col(name) % a).alias("_left"), F.floor(F.col(name) / F.lit(a)).cast("long").alias("_right"))
    for turn in range(ROUNDS):
        out = out.withColumn("_left", (F.col("_left") + mixed("_right", 2 * turn, a)) % a)
        out = out.withColumn("_right", (F.col("_right") + mixed("_left", 2 * turn + 1, b)) % b)
    return out.select(*columns, F.when(moves, F.col("_right") * a + F.col("_left")).otherwise(F.col(name)).alias(name))


def shuffle_numbers(df: DataFrame, name: str, rows: int, seed: int = 0) -> DataFrame:
    """Replace the row numbers 0 to ``rows`` - 1 in ``name`` by a permutation of them.

    The network works on the a * b >= rows numbers of the smallest near-square grid. A
    row that lands on one of the spare numbers, of which there are sqrt(rows) at most,
    walks on through the network until it lands on a row number. The longest such walk is
    found first, on the driver, from the spare numbers and their images.
    """
    if rows < 2:
        return df
    a = math.isqrt(rows - 1) + 1
    b = -(-rows // a)
    spare = df.sparkSession.range(rows, a * b, numPartitions=1).select("id", F.col("id").alias("image"))
    after = {x.id: x.image for x in _permute(spare, "image", a, b, seed).collect()}
    steps = 0
    for entry in set(after) - set(after.values()):  # those that a row number leads to
        walked = 0
        while entry in after:
            entry, walked = after[entry], walked + 1
        steps = max(steps, walked)
    out = _permute(df, name, a, b, seed)
    for _ in range(steps):
        out = _permute(out, name, a, b, seed, only_from=rows)
    return out


def assign_shards(df: DataFrame, key: str, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long) to every row of a narrow table.

    Shards hold equally many rows, but for one at most. An empty table stays empty, nulls
    count as values, and repeated rows get places of their own. Existing columns with
    these names are replaced.
    """
    rows = df.drop("shard", "slot")
    numbered = shuffle_numbers(number_rows_by_hash(rows, key, "_row"), "_row", rows.count(), seed)
    return numbered.select(
        *rows.columns,
        (F.col("_row") % shards).cast("int").alias("shard"),
        F.floor(F.col("_row") / F.lit(shards)).cast("long").alias("slot"),
    )
