"""Typed views of the input tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadcast.operators.incidents import enrich_incidents, road_priors, type_incidents
from roadcast.session import configure_session
from roadcast.sources.readings import parse_reading_lines
from roadcast.sources.tables import read_parquet_table


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table, after pinning session settings."""
    configure_session(spark)
    return read_parquet_table(spark, tables_dir, name)


def raw_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "incident_reports")


def typed_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return type_incidents(raw_incidents(spark, tables_dir))


def enriched_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich_incidents(typed_incidents(spark, tables_dir))


def priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return road_priors(enriched_incidents(spark, tables_dir))


def corridors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "corridors")


def reading_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "reading_lines")


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed with the fixed reading schema, keeping landed_file and line_no."""
    return parse_reading_lines(reading_lines(spark, tables_dir))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "weather_responses")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "incident_labels")
