"""Session settings the operators rely on."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Incident times carry no zone and are read as UTC; reading times are UTC.
SESSION_TIME_ZONE = "UTC"

# Spark looks up the files of a stream's batch one task for each, up to 10,000.
# A task costs more than many such look-ups, so a landing folder needs far fewer.
LISTING_TASKS = 200

# Spark reckons that opening a file costs as much as reading so many bytes.  Its own
# figure, 4 MB, gives a task about 30 landed files of some KB, which take less time than
# starting the task and committing its output.
OPEN_COST_BYTES = 256 * 1024


def configure_session(spark: SparkSession, shuffle_partitions: int | None = None) -> SparkSession:
    """Pin the settings that change results, and those that large folders need.

    Only the session time zone changes answers: times without a zone are read
    in it, and hour, weekday and durations across a clock change depend on
    it.  Adaptive execution is switched on so joins against small derived
    tables (priors, corridor matches) are re-planned from runtime sizes.
    Files are listed by ``LISTING_TASKS`` tasks at most, and a task reads several
    hundred small ones.
    ``shuffle_partitions`` sets the session's number of shuffle partitions;
    the session keeps its own by default.
    """
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark.conf.set("spark.sql.session.timeZone", SESSION_TIME_ZONE)
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    spark.conf.set("spark.sql.files.openCostInBytes", str(OPEN_COST_BYTES))
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder the cluster names, if any."""
    try:
        set_on_context = spark.sparkContext.getCheckpointDir()
    except Exception:  # sessions without a JVM SparkContext only have the setting
        set_on_context = None
    return set_on_context or spark.conf.get("spark.checkpoint.dir", None)


def ship_package() -> None:
    """Send this package's code with Python tasks instead of importing it there.

    Functions run by ``mapInPandas`` refer to helpers in this package; pickling
    the package by value means executors need only PySpark, pandas and
    pyarrow, not an installed copy of this library.
    """
    import roadcast
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(roadcast)

