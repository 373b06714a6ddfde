"""The readings archive: one row for each distinct reading, stored by day.

Landed files repeat readings and bring late ones, and the readings table only grows.
The archive takes new files in as they land, leaves out what it already has, and
rewrites only the days that gained a reading, so a season-long query reads the days
it needs and few files for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions.times import parse_iso_utc
from roadcast.sources.readings import READING_COLUMNS
from roadcast.sources.tables import TableStore
from roadcast.streaming.ingest import reading_stream, trigger_options

ARCHIVE_TABLE = "readings_archive"


def add_to_archive(readings: DataFrame, store: TableStore, table: str = ARCHIVE_TABLE) -> list:
    """Add the readings that the archive lacks; return the days that gained some.

    Readings are equal if all eight columns are, NULL being equal to NULL.  day is
    the UTC date of ts, NULL where ts is no time; lines that are no JSON object
    leave one row of NULLs.  Adding the same readings again, or in other portions,
    gives the same archive.  Only days that the readings belong to are read.
    """
    spark = readings.sparkSession
    new = readings.select(*READING_COLUMNS).distinct().withColumn("day", F.to_date(parse_iso_utc("ts"))).persist()
    try:
        both = new.withColumn("_stored", F.lit(False))
        if spark.catalog.tableExists(store.name(table)):
            days = [row["day"] for row in new.select("day").distinct().collect()]
            of_days = F.col("day").isin([day for day in days if day]) | F.lit(None in days) & F.col("day").isNull()
            both = both.unionByName(store.read(spark, table).where(of_days).withColumn("_stored", F.lit(True)))
        merged = both.groupBy(*READING_COLUMNS, "day").agg(F.max("_stored").alias("_stored")).persist()
        try:
            gained = merged.where(~F.col("_stored")).select("day").distinct()
            changed = [row["day"] for row in gained.collect()]
            if changed:
                in_changed = F.col("day").isin([day for day in changed if day]) | F.lit(None in changed) & F.col("day").isNull()
                store.replace_partitions(merged.where(in_changed).drop("_stored"), table, "day")
            return changed
        finally:
            merged.unpersist()
    finally:
        new.unpersist()


def archive_landing(spark: SparkSession, landing_dir: str, store: TableStore, checkpoint: str, table: str = ARCHIVE_TABLE,
                    trigger: str | dict = "availableNow", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Add the landing folder's files to the archive, each once; a batch that is tried again changes nothing."""
    stream = reading_stream(spark, landing_dir, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda batch, _: add_to_archive(batch, store, table) and None)
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger_options(trigger)).start()
