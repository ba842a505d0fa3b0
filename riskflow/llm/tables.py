"""Small shared steps: reading a corpus table, narrowing it, and cutting lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.session import shared_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def id_and_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the document id, as long, and the text's UTF-8 bytes (null: empty)."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"),
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Store ``df`` in the session's shared checkpoint folder and go on from there, so
    that later steps neither recompute it nor depend on the executors that made it."""
    shared_dir(df.sparkSession)  # gives a local session a folder if it has none
    return df.checkpoint()
