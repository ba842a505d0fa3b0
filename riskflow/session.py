"""Where a job keeps its tables and checkpoints.

Work tables live under the shared folder that the session names in
``spark.checkpoint.dir``, so every executor sees them and a lost executor's work can
be recomputed or reread. Only a local session without that setting gets a folder of
its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


_scratch: ContextVar[list[str] | None] = ContextVar("scratch", default=None)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder of this session (``spark.checkpoint.dir``).

    A local session without the setting gets a fresh temporary folder, registered as
    its checkpoint directory; any other session must set it.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        folder = tempfile.mkdtemp(prefix="riskflow-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/riskflow/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a new folder under the shared folder and
    return the table as read back.

    Later steps that read the result more than once scan the stored columns they need
    instead of recomputing (and reshuffling) the whole plan, and a lost executor's work
    is reread rather than recomputed from the raw input.
    """
    path = run_dir(df.sparkSession, label)
    if (own := _scratch.get()) is not None:
        own.append(path)
    df.write.mode("overwrite").parquet(path + "/data")
    return df.sparkSession.read.parquet(path + "/data")


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Remove, at the end of the block, the tables that ``materialize`` stored in it.

    For jobs that have written their result by then, such as the stages of a batch. The
    block covers its own thread only.
    """
    own: list[str] = []
    token = _scratch.set(own)
    try:
        yield
    finally:
        _scratch.reset(token)
        for path in own:
            delete_path(spark, path)


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder this library created in the same run."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new text file."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(hadoop_path, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    stream = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(hadoop_path)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder, sorted; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hadoop_path))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or its default parallelism when the
    setting is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism
