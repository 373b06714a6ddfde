"""Incident layers and the reading quarantine as stored tables.

Each function takes ``(spark, tables_dir)``, stores what the dataset of the
same input gives and returns the stored table; a rerun replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.operators import quality
from roadcast.plans import datasets, inputs
from roadcast.sources.readings import READING_COLUMNS
from roadcast.sources.tables import TableStore


def session_store(spark: SparkSession) -> TableStore:
    """Tables of this application, in a schema of its own under the session's warehouse."""
    schema = f"roadcast_{spark.sparkContext.applicationId}".replace("-", "_")
    return TableStore(schema, f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{schema}")


def incidents_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_store(spark).overwrite(datasets.incidents_typed(spark, tables_dir), "incidents_typed")


def incidents_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_store(spark).overwrite(datasets.incidents_enriched(spark, tables_dir), "incidents_enriched")


def incidents_enriched_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_store(spark).overwrite(datasets.incidents_enriched_rules(spark, tables_dir), "incidents_enriched_rules")


def road_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_store(spark).overwrite(datasets.road_priors(spark, tables_dir), "road_priors")


def landing_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed lines; the stored quarantine also holds their text."""
    lines, corridors = inputs.reading_lines(spark, tables_dir), inputs.corridors(spark, tables_dir)
    return quality.quarantine_lines(lines, corridors, session_store(spark)).select("landed_file", "line_no", "reason")


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store valid lines as readings and the others in quarantine, then repair the quarantine; returns the repaired readings."""
    lines, corridors, store = inputs.reading_lines(spark, tables_dir), inputs.corridors(spark, tables_dir), session_store(spark)
    valid = quality.with_reject_reason(lines, corridors).where(F.col("reason").isNull())
    store.overwrite(valid.select("landed_file", "line_no", *READING_COLUMNS, F.col("reason").alias("repaired_from")), "landed_readings")
    quality.quarantine_lines(lines, corridors, store)
    return quality.repair_quarantine(corridors, store, "landed_readings").drop("repaired_from")
