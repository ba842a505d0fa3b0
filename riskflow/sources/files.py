"""CSV exports of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV files with a header row.

    With ``schema`` every column keeps its declared type (nothing is inferred, and
    white space inside fields is kept); without it types are inferred, which costs an
    extra pass and should stay out of production jobs. Every line is one row: an export
    with line breaks inside fields is rejected.
    """
    reader = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
    )
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files with a header row, quoting where needed and nulls as empty fields."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
