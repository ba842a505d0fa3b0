"""Row numbers and keys without a single-partition window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import materialize, shuffle_partitions

_BUCKET = "_rf_bucket"
_POS = "_rf_pos"
_OFFSET = "_rf_offset"
_DIGEST = "_rf_digest"


def _sort_column(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def _bucket_offsets(placed: DataFrame) -> DataFrame:
    """How many rows lie in all earlier buckets: one row per bucket."""
    sizes = placed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_rf_rows"))
    earlier = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(_BUCKET, F.coalesce(F.sum("_rf_rows").over(earlier), F.lit(0)).alias(_OFFSET))


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[str | Column] | None = None,
    start: int = 0,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: start, start + 1, ... over the rows in the given order.

    Rows are range-partitioned on the order, with every other column appended as a
    tie-break so that even one heavy key spreads over many buckets. Each bucket is
    sorted locally and counted; a row's number is the rows of all earlier buckets
    plus its position in its own bucket. The bucket offsets are one row per bucket,
    so broadcasting them is bounded by ``buckets``. Identical rows are interchangeable,
    so the numbering does not depend on how the input was split.

    Range bounds come from a sample and can differ between two evaluations, so the placed
    rows are stored before they are counted and numbered.
    """
    spark = df.sparkSession
    n_buckets = buckets or shuffle_partitions(spark)
    named = {c for c in (order_by or []) if isinstance(c, str)}
    order = [_sort_column(c) for c in (order_by or [])]
    order += [F.col(c).asc_nulls_first() for c in df.columns if c not in named]

    # Within a partition, monotonically_increasing_id() is the partition id shifted left
    # by 33 bits plus the row's position, so the position is recovered exactly.
    bucket = F.spark_partition_id()
    position = F.monotonically_increasing_id() - F.shiftleft(bucket.cast("long"), 33)
    placed = (
        df.repartitionByRange(n_buckets, *order)
        .sortWithinPartitions(*order)
        .select("*", bucket.alias(_BUCKET), position.alias(_POS))
    )
    placed = materialize(placed, "numbered-rows")
    numbered = placed.join(F.broadcast(_bucket_offsets(placed)), _BUCKET)
    key = (F.col(_OFFSET) + F.col(_POS) + F.lit(start)).cast("long").alias(name)
    return numbered.select(*[F.col(c) for c in df.columns], key)


def number_by_content(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: 0, 1, ... over the rows in the order of a digest of all their columns.

    For keys where no order is asked for. Digests are spread evenly, so their first digits deal
    the rows into 4096 buckets of known order: nothing is sampled, sorted as a whole or stored,
    only the buckets' rows are counted first. That reads ``df`` twice, so it must give the same
    rows each time. Numbers don't depend on how the input is split, and equal rows, which are
    interchangeable, get one each.
    """
    text = [F.col(f"`{c}`").cast("string") for c in df.columns]
    # With each value's length before it, two different rows never give the same text.
    content = F.concat(*[F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text])
    placed = df.withColumn(_DIGEST, F.md5(content)).withColumn(_BUCKET, F.substring(_DIGEST, 1, 3))
    position = F.row_number().over(Window.partitionBy(_BUCKET).orderBy(_DIGEST)) - 1
    numbered = placed.withColumn(_POS, position).join(F.broadcast(_bucket_offsets(placed)), _BUCKET)
    return numbered.select(*[F.col(f"`{c}`") for c in df.columns], (F.col(_OFFSET) + F.col(_POS)).alias(name))


CONTENT, COPY, PRESENT = "content_hash", "copy_no", "in_last_load"


def carry_keys(rows: DataFrame, known: DataFrame | None, name: str, group: str) -> tuple[DataFrame, DataFrame]:
    """Add the long key ``name`` to a new full load, keeping the keys of earlier loads.

    ``known`` is the key table that the last call returned, None at first. An unchanged row
    keeps its key, and repeated rows keep one each. If exactly one of a ``group``'s rows
    changed since the last load, it keeps its key too. All other rows get new keys above the
    highest ever given. Returns the rows with their keys, and the key table to store for next
    time. That also remembers rows that are missing now: they get their keys back if they return
    unchanged, and no other row ever gets them.
    """
    content = F.sha2(F.to_json(F.struct(*rows.columns), {"ignoreNullFields": "false"}), 256)
    marked = rows.withColumn(CONTENT, content).withColumn(COPY, F.row_number().over(Window.partitionBy(CONTENT).orderBy(CONTENT)))
    keys = [name, group, CONTENT, COPY]
    if known is None:
        keyed = materialize(number_rows(marked, name), "keyed-rows")
        return keyed.drop(CONTENT, COPY), keyed.select(*keys, F.lit(True).alias(PRESENT))
    found = materialize(marked.join(known.select(CONTENT, COPY, name), [CONTENT, COPY], "left"), "known-rows")
    changed = found.where(F.col(name).isNull()).drop(name)
    gone = known.where(PRESENT).join(found.select(CONTENT, COPY), [CONTENT, COPY], "left_anti")
    one = changed.groupBy(group).agg(F.count(F.lit(1)).alias("_rf_n")).where("_rf_n = 1").select(group)
    moved = gone.groupBy(group).agg(F.count(F.lit(1)).alias("_rf_n"), F.min(name).alias(name)).where("_rf_n = 1").select(group, name)
    changed = changed.join(one.join(moved, group), group, "left")
    highest = known.agg(F.max(name)).first()[0]
    new = number_rows(changed.where(F.col(name).isNull()).drop(name), name, start=0 if highest is None else highest + 1)
    kept = found.where(F.col(name).isNotNull()).unionByName(changed.where(F.col(name).isNotNull()))
    keyed = materialize(kept.unionByName(new), "keyed-rows")
    missing = known.join(keyed.select(name), name, "left_anti")
    now = lambda part, present: part.select(*keys, F.lit(present).alias(PRESENT))
    return keyed.select(*rows.columns, name), now(keyed, True).unionByName(now(missing, False))
