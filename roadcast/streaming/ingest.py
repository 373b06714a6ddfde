"""Landing folder to readings table, with an optional quarantine for bad lines.

The landing folder receives JSON-lines files (one reading per line).  The
file source discovers new files, the checkpoint remembers which files were
read, and the sink commits each micro-batch once, so a rerun on the same
checkpoint reads only files that landed since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadcast.functions.times import parse_iso_utc
from roadcast.operators.quality import with_reject_reason
from roadcast.session import configure_session
from roadcast.sources.readings import READING_COLUMNS, parse_reading_lines
from roadcast.sources.tables import TableStore


def trigger_options(trigger: str | dict) -> dict:
    """``availableNow`` (drain what is present, then stop), ``once``, or a processing-time interval."""
    if isinstance(trigger, dict):
        return trigger
    if trigger == "availableNow":
        return {"availableNow": True}
    if trigger == "once":
        return {"once": True}
    return {"processingTime": trigger}


def reading_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of readings with the fixed schema.

    Files are read line by line and each line is parsed with
    ``roadcast.sources.readings.parse_reading_lines``, the same parser the
    batch datasets use, so a line gives exactly one row either way: a line
    that is not a JSON object (blank ones included) gives a row of NULLs, and
    a weather code written as ``61.0`` is NULL while the rest of the line
    stays.
    """
    return parse_reading_lines(line_stream(spark, landing_dir, max_files_per_trigger), keep=())


def line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of raw lines with their file name."""
    configure_session(spark)
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(landing_dir)
    return raw.select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("landed_file"))


def append_stream_to_table(
    stream: DataFrame,
    store: TableStore,
    table: str,
    checkpoint: str,
    trigger: str | dict = "availableNow",
    partition_by: tuple[str, ...] = (),
) -> StreamingQuery:
    """Append a stream to a named table under a checkpoint; returns the running query."""
    store.ensure_schema(stream.sparkSession)
    writer = (
        stream.writeStream.format(store.format)
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", store.path(table))
        .trigger(**trigger_options(trigger))
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.toTable(store.name(table))


def ingest_readings(
    spark: SparkSession,
    landing_dir: str,
    store: TableStore,
    checkpoint: str,
    table: str = "weather_live",
    trigger: str | dict = "availableNow",
    partition_by_date: bool = False,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Stream landed files into the readings table; returns a stoppable handle.

    With the default trigger the query drains every file present and stops;
    call ``awaitTermination()`` (or ``drain``) before reading the table.

    ``partition_by_date`` adds ``reading_date`` (the UTC date of ts, NULL
    when ts does not read as a time) and stores the table partitioned by it,
    so reads bounded in time skip other days' files.
    ``max_files_per_trigger`` splits a large backlog into bounded micro-batches.
    """
    stream = reading_stream(spark, landing_dir, max_files_per_trigger)
    parts: tuple[str, ...] = ()
    if partition_by_date:
        stream = stream.withColumn("reading_date", F.to_date(parse_iso_utc("ts")))
        parts = ("reading_date",)
    return append_stream_to_table(stream, store, table, checkpoint, trigger, parts)


def drain(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query


def stream_id(batch: DataFrame) -> str:
    """Id of the streaming query that a micro-batch belongs to; it stays with the query's checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def replace_batch(batch: DataFrame, batch_id: int, store: TableStore, table: str) -> None:
    """Put a micro-batch's rows in a named table in place of an earlier attempt at the same batch.

    The table is partitioned by the streaming query's id and the batch number,
    so only a replay of a batch replaces rows: another stream, or a new
    checkpoint, that writes to the table adds its own.
    """
    spark = batch.sparkSession
    rows = batch.withColumns({"stream_id": F.lit(stream_id(batch)), "batch_id": F.lit(batch_id).cast("long")})
    if not spark.catalog.tableExists(store.name(table)):
        store.ensure_schema(spark)
        empty = rows.limit(0).write.format(store.format).mode("append").partitionBy("stream_id", "batch_id")
        empty.option("path", store.path(table)).saveAsTable(store.name(table))
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    # Replace only the partitions that the rows belong to, not the table.
    spark.conf.set(key, "dynamic")
    try:
        rows.write.insertInto(store.name(table), overwrite=True)
    finally:
        spark.conf.set(key, before)


def ingest_with_quarantine(
    spark: SparkSession,
    landing_dir: str,
    corridors: DataFrame,
    store: TableStore,
    checkpoint: str,
    table: str = "weather_live",
    quarantine_table: str = "reading_quarantine",
    trigger: str | dict = "availableNow",
) -> StreamingQuery:
    """Stream landed lines: valid ones to the readings table, invalid ones to the quarantine table.

    Each line is judged by ``roadcast.operators.quality.with_reject_reason``
    (malformed, missing_ts, unknown_corridor, bad_code) against the monitored
    corridors, a static table joined to every micro-batch.  A batch replayed
    after a failure replaces its earlier attempt in both tables.
    """
    lines = line_stream(spark, landing_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        judged = with_reject_reason(batch, corridors).persist()
        try:
            replace_batch(judged.where(F.col("reason").isNull()).select(*READING_COLUMNS), batch_id, store, table)
            rejects = judged.where(F.col("reason").isNotNull()).select("landed_file", "line", "reason")
            replace_batch(rejects, batch_id, store, quarantine_table)
        finally:
            judged.unpersist()

    return (
        lines.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger_options(trigger))
        .start()
    )
