"""Writing readings to the watched landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from roadcast.sources.readings import READING_COLUMNS, parse_reading_lines


def write_landing(readings: DataFrame, landing_dir: str) -> None:
    """Append readings as JSON-lines files, one object per reading.

    Every key is written, NULL as JSON null.  Spark's committer writes each
    file under a temporary name and renames it into place on commit, and
    every job's files carry a unique name, so readers of the folder never see
    a partial file and existing files are never touched.
    """
    (
        readings.select(*READING_COLUMNS)
        .write.mode("append")
        .option("ignoreNullFields", False)
        .json(landing_dir)
    )


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Batch read of every line in the landing folder, parsed with the fixed reading schema.

    Same line parser as the stream, so batch and stream reads of a folder agree.
    """
    lines = spark.read.text(landing_dir).select(F.col("value").alias("line"))
    return parse_reading_lines(lines, keep=())
