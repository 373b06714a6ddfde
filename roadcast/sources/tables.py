"""Incident CSV loading and named catalog tables.

Tables are stored as Parquet (or any format the session supports, such as
Delta when installed) under a base folder and registered in the session catalog
under ``<schema>.<name>``.  A replacement is written to a folder of its own before
the table's name points to it, so results read earlier stay readable.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.sources.files import child_names

# The nine columns the typing step uses; any others in the export are dropped there.
INCIDENT_COLUMNS = (
    "incident_id",
    "n_tmc",
    "direction",
    "road_inc",
    "road_tmc",
    "start_time",
    "end_time",
    "description",
    "weather",
)

# Folder name of the partition whose value is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_parquet_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_incident_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headed, comma-separated, double-quoted CSV with every column as text.

    Column names come from the header and no type is inferred.  Values keep
    leading and trailing spaces; an empty field, quoted or not, reads as NULL.
    ``multi_line`` allows line breaks inside quoted fields, at the cost of
    reading each file in one task; leave it off so large exports split.
    """
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return raw.select([F.when(F.col(c) != "", F.col(c)).alias(c) for c in raw.columns])


@dataclass(frozen=True)
class TableStore:
    """Where named tables live: a catalog schema and a base folder for files."""

    schema: str
    base_path: str
    format: str = "parquet"

    def name(self, table: str) -> str:
        return f"{self.schema}.{table}"

    def path(self, table: str) -> str:
        return f"{self.base_path.rstrip('/')}/{table}"

    def ensure_schema(self, spark: SparkSession) -> None:
        """Create the catalog schema if absent."""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {self.schema} LOCATION '{self.base_path.rstrip('/')}/_schema'")

    def overwrite(self, df: DataFrame, table: str) -> DataFrame:
        """Replace the table's rows and columns with ``df``; return the stored table.

        ``df`` may read the table that it replaces.  A failure while writing leaves
        the table as it was.  The files of earlier versions stay for readers that
        hold them; removing them is left to whoever runs the storage.
        """
        spark, name = df.sparkSession, self.name(table)
        self.ensure_schema(spark)
        folder = f"{self.path(table)}/version-{uuid.uuid4().hex}"
        df.write.format(self.format).save(folder)
        if spark.catalog.tableExists(name):
            if spark.table(name).schema == spark.read.format(self.format).load(folder).schema:
                spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
                spark.catalog.refreshTable(name)
                return spark.table(name)
            spark.sql(f"DROP TABLE {name}")
        spark.catalog.createTable(name, path=folder, source=self.format)
        return spark.table(name)

    def append(self, df: DataFrame, table: str) -> DataFrame:
        spark, name = df.sparkSession, self.name(table)
        self.ensure_schema(spark)
        writer = df.write.format(self.format).mode("append")
        if not spark.catalog.tableExists(name):
            writer = writer.option("path", f"{self.path(table)}/version-{uuid.uuid4().hex}")
        writer.saveAsTable(name)
        return spark.table(name)

    def replace_partitions(self, df: DataFrame, table: str, by: str) -> DataFrame:
        """Replace the partitions of column ``by`` that ``df`` has rows of; return the stored table.

        Other partitions keep their files.  ``df`` may read the table.  New files are
        written first, a few for each partition as its size asks for, and then each
        partition is pointed to its own, so results read earlier stay readable.
        """
        spark, name = df.sparkSession, self.name(table)
        self.ensure_schema(spark)
        folder = f"{self.path(table)}/version-{uuid.uuid4().hex}"
        df.hint("rebalance", by).write.format(self.format).partitionBy(by).save(folder)
        if not spark.catalog.tableExists(name):
            columns = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema)
            spark.sql(f"CREATE TABLE {name} ({columns}) USING {self.format} PARTITIONED BY ({by}) LOCATION '{self.path(table)}/partitions'")
        known = {row[0] for row in spark.sql(f"SHOW PARTITIONS {name}").collect()}
        new = ""
        for part in child_names(spark, folder):
            if part.startswith(f"{by}="):
                value = unquote(part[len(by) + 1 :])
                key = f"PARTITION ({by} = NULL)" if value == NULL_PARTITION else f"PARTITION ({by} = '{value}')"
                if part in known:
                    spark.sql(f"ALTER TABLE {name} {key} SET LOCATION '{folder}/{part}'")
                else:
                    new += f" {key} LOCATION '{folder}/{part}'"
        if new:
            spark.sql(f"ALTER TABLE {name} ADD{new}")
        spark.catalog.refreshTable(name)
        return spark.table(name)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.table(self.name(table))


def load_incident_csv(spark: SparkSession, csv_path: str, store: TableStore, table: str = "incidents_raw") -> tuple[DataFrame, int]:
    """Load the incident export into the raw table, replacing it and its columns.

    Returns the stored table and its row count (counted on the stored table,
    not by reading the CSV a second time).
    """
    stored = store.overwrite(read_incident_csv(spark, csv_path), table)
    return stored, stored.count()
