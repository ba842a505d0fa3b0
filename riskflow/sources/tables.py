"""Layer tables addressed by catalog namespace or by folder, with safe full replaces.

With plain file formats, every full replace writes a complete new snapshot once, in a folder
of its own, and the table then means that snapshot. A write that fails part way changes
nothing, and a table can be replaced by a transform of itself. Earlier snapshots stay until
the storage's retention rules expire them.

Partition columns are kept as folder names, which say nothing about their types. So a
partitioned table's schema is stored with it, and reads and appends follow that. Spark
stores an empty text in a partition column as null.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskflow.session import folder_names, path_exists, read_text, write_text

# Formats whose overwrite is a single atomic commit; plain file formats use snapshots.
TRANSACTIONAL_FORMATS = frozenset({"delta", "iceberg"})
_SNAPSHOT, _LAYOUT = "snapshot-", "layout-"


@dataclass(frozen=True)
class TableStore:
    """Where one environment's tables live: a catalog namespace or a root folder.

    ``namespace`` addresses tables as ``namespace.name`` in the session catalog;
    otherwise ``root`` addresses them as folders ``root/name``. ``fmt`` is the storage
    format, Parquet by default.
    """

    spark: SparkSession
    root: str | None = None
    namespace: str | None = None
    fmt: str = "parquet"

    def __post_init__(self):
        if (self.root is None) == (self.namespace is None):
            raise ValueError("give exactly one of root or namespace")

    def location(self, name: str) -> str:
        """The table's name in the catalog, or its folder."""
        return f"{self.namespace}.{name}" if self.namespace else f"{self.root}/{name}"

    def _snapshots(self, name: str) -> list[str]:
        """Complete snapshots of a folder table, oldest first. Spark marks a finished write."""
        folder = self.location(name)
        found = [x for x in folder_names(self.spark, folder) if x.startswith(_SNAPSHOT)]
        return [f"{folder}/{x}" for x in found if path_exists(self.spark, f"{folder}/{x}/_SUCCESS")]

    def exists(self, name: str) -> bool:
        """Whether the table has been written completely at least once."""
        if self.namespace:
            return bool(self.spark.catalog.tableExists(self.location(name)))
        if self.fmt in TRANSACTIONAL_FORMATS:
            return path_exists(self.spark, self.location(name))
        # Streams write into the folder itself and keep their own record of finished files.
        return bool(self._snapshots(name)) or path_exists(self.spark, f"{self.location(name)}/_spark_metadata/0")

    def read(self, name: str) -> DataFrame:
        if self.namespace:
            return self.spark.read.table(self.location(name))
        snapshots = [] if self.fmt in TRANSACTIONAL_FORMATS else self._snapshots(name)
        if not snapshots:
            return self.spark.read.format(self.fmt).load(self.location(name))
        schema, _ = self._layout(snapshots[-1])
        reader = self.spark.read.format(self.fmt)
        return reader.schema(schema).load(snapshots[-1]).select(*schema.names) if schema else reader.load(snapshots[-1])

    @staticmethod
    def _layout_file(snapshot: str) -> str:
        folder, name = snapshot.rsplit("/", 1)
        return f"{folder}/{_LAYOUT}{name}.json"

    def _layout(self, snapshot: str) -> tuple[StructType | None, list[str]]:
        """The schema and partition columns of a partitioned snapshot; others have none stored."""
        if not path_exists(self.spark, self._layout_file(snapshot)):
            return None, []
        stored = json.loads(read_text(self.spark, self._layout_file(snapshot)))
        return StructType.fromJson(stored["schema"]), stored["partition_by"]

    def _write(self, df: DataFrame, folder: str, mode: str, partition_by: Sequence[str] | None) -> None:
        writer = df.write.format(self.fmt).mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(folder)

    def overwrite(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace a table with a full snapshot and return the stored table."""
        if self.namespace:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.namespace}")
        if self.fmt in TRANSACTIONAL_FORMATS:
            if self.namespace:
                writer = df.write.format(self.fmt).mode("overwrite")
                (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(self.location(name))
            else:
                self._write(df, self.location(name), "overwrite", partition_by)
        elif self.namespace:
            self._replace_catalog_table(df, name, partition_by)
        else:
            number = 1 + max((int(x.split("-")[1]) for x in folder_names(self.spark, self.location(name)) if x.startswith(_SNAPSHOT)), default=0)
            snapshot = f"{self.location(name)}/{_SNAPSHOT}{number:08d}-{uuid.uuid4().hex[:8]}"
            if partition_by:
                layout = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
                write_text(self.spark, self._layout_file(snapshot), json.dumps(layout))
            self._write(df, snapshot, "errorifexists", partition_by)
        return self.read(name)

    def _replace_catalog_table(self, df: DataFrame, name: str, partition_by: Sequence[str] | None) -> None:
        """Write the snapshot beside the namespace's tables, then point the table at it."""
        table = self.location(name)
        folder = f"{self.spark.catalog.getDatabase(self.namespace).locationUri}/{name}-{_SNAPSHOT}{uuid.uuid4().hex[:12]}"
        self._write(df, folder, "errorifexists", partition_by)
        columns = lambda frame: [(f.name, f.dataType) for f in frame.schema]
        if self.exists(name) and not partition_by and columns(self.read(name)) == columns(df):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        else:
            # The catalog only forgets the old table here: its files are not the table's own.
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            if partition_by:
                quoted = lambda column: "`" + column.replace("`", "``") + "`"
                types = ", ".join(f"{quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema)
                by = ", ".join(map(quoted, partition_by))
                self.spark.sql(f"CREATE TABLE {table} ({types}) USING {self.fmt} PARTITIONED BY ({by}) LOCATION '{folder}'")
                self.spark.catalog.recoverPartitions(table)
            else:
                self.spark.catalog.createTable(table, path=folder, source=self.fmt)
        self.spark.catalog.refreshTable(table)

    def append(self, df: DataFrame, name: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        """Add rows to a table and return the stored table. ``partition_by`` counts if the table
        is new; otherwise rows go where the table's own partitioning puts them."""
        if not self.exists(name):
            return self.overwrite(df, name, partition_by)
        if self.namespace:
            # By position, as the catalog lists partition columns last.
            df.select(*self.read(name).columns).write.insertInto(self.location(name))
            return self.read(name)
        snapshots = [] if self.fmt in TRANSACTIONAL_FORMATS else self._snapshots(name)
        if snapshots:
            schema, own = self._layout(snapshots[-1])
            self._write(df.select(*schema.names) if schema else df, snapshots[-1], "append", own)
        else:
            self._write(df, self.location(name), "append", partition_by)
        return self.read(name)


def read_table(spark: SparkSession, name_or_path: str, fmt: str = "parquet") -> DataFrame:
    """Read a table by catalog name (``ns.table``) or by folder path (containing ``/``)."""
    if "/" in name_or_path or ":" in name_or_path:
        return spark.read.format(fmt).load(name_or_path)
    return spark.read.table(name_or_path)


def export_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write a result as Parquet files to a folder, replacing what it held; read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
