"""Medians for imputation: exact lower medians and bounded-error approximate ones."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskflow.session import shuffle_partitions


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in cols])
    return df.select(F.inline(pairs)).where(F.col("v").isNotNull())


def _all_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    # One row per column name, built by the JVM from literals.
    names = F.array(*[F.lit(c) for c in cols])
    return df.sparkSession.range(1).select(F.explode(names).alias("column_name"))


def lower_medians(df: DataFrame, cols: Sequence[str], buckets: int | None = None) -> DataFrame:
    """Exact lower median of each column: the smallest observed v with at least half
    of the non-null values <= v (2 for 1, 2, 3, 4).

    One row per column: column_name, fill_value (null for a column without values),
    non_null_rows. Nothing is gathered into one task: the input is scanned once and
    counted per distinct value; a sketch over the distinct values cuts each column into
    ``buckets`` ranges of about equally many distinct values; the bucket holding rank
    ceil(n/2) is found from per-bucket totals; and only that bucket's distinct values
    are ordered to find the exact value. Any cut gives the exact answer; the sketch
    only keeps the last step small. By default there are 100 ranges, and more where the
    session is set up with over 1,000 shuffle partitions.
    """
    buckets = buckets or max(100, shuffle_partitions(df.sparkSession) // 10)
    values = _long_values(df, cols)
    hist = values.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    probs = [i / buckets for i in range(1, buckets)]
    edges = hist.groupBy("column_name").agg(
        F.array_distinct(F.percentile_approx("v", probs, 10 * buckets)).alias("edges"),
        F.sum("cnt").alias("n"),
    )
    binned = hist.join(F.broadcast(edges), "column_name").withColumn(
        "b", F.size(F.filter("edges", lambda e: e < F.col("v")))
    )
    per_bucket = binned.groupBy("column_name", "b").agg(F.sum("cnt").alias("bc"), F.first("n").alias("n"))
    running = Window.partitionBy("column_name").orderBy("b")
    per_bucket = per_bucket.withColumn("before", F.sum("bc").over(running) - F.col("bc")).withColumn(
        "target", F.ceil(F.col("n") / F.lit(2))
    )
    chosen = per_bucket.where(
        (F.col("before") < F.col("target")) & (F.col("target") <= F.col("before") + F.col("bc"))
    ).select("column_name", "b", "before", "target", "n")
    inside = binned.select("column_name", "b", "v", "cnt").join(chosen, ["column_name", "b"])
    cumulative = Window.partitionBy("column_name").orderBy("v")
    inside = inside.withColumn("cum", F.col("before") + F.sum("cnt").over(cumulative))
    found = inside.where(F.col("cum") >= F.col("target")).groupBy("column_name").agg(
        F.min("v").alias("fill_value"), F.first("n").alias("non_null_rows")
    )
    return (
        _all_columns(df, cols)
        .join(found, "column_name", "left")
        .select(
            "column_name",
            "fill_value",
            F.coalesce("non_null_rows", F.lit(0)).cast("long").alias("non_null_rows"),
        )
    )


def approx_medians(df: DataFrame, cols: Sequence[str], rel_error: float = 0.01) -> DataFrame:
    """Approximate median of each column in one pass, with rank error at most rel_error * n.

    One row per column: column_name, fill_value (an observed value; null without values),
    imputed_rows (nulls that the value fills; 0 when there is nothing to fill with),
    non_null_rows. The sketch has a fixed size per column.
    """
    accuracy = max(1, math.ceil(1.0 / rel_error))
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.percentile_approx(v, 0.5, accuracy).alias("fill_value"),
                F.when(F.count(v) > 0, F.count_if(v.isNull())).otherwise(F.lit(0)).alias("imputed_rows"),
                F.count(v).alias("non_null_rows"),
            )
        )
    return df.agg(F.array(*aggs).alias("m")).select(F.inline("m"))


def medians_row(medians: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pivot a one-row-per-column medians table into a single row with one column each."""
    return medians.agg(
        *[F.max(F.when(F.col("column_name") == c, F.col("fill_value"))).alias(c) for c in cols]
    )
