"""Reading job inputs and choosing where a job's tables go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskflow.session import run_dir
from riskflow.sources.tables import TableStore


def read_input(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """The input table ``name`` of a data folder (``<data_dir>/<name>.parquet``).

    An input in too few splits for its parsing, such as one compressed file, can be dealt
    out to ``partitions`` tasks; that costs a shuffle of the whole input.
    """
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.repartition(partitions) if partitions else df


def fresh_store(spark: SparkSession, label: str) -> TableStore:
    """A table store in a new folder of its own under the session's shared folder."""
    return TableStore(spark, root=run_dir(spark, label))
