"""Stateful views kept current as weather files land.

Each view is a streaming aggregation whose state holds one row per key
(corridor, or corridor and hour).  Changed rows are emitted in update mode
and appended by micro-batch to an upsert log (a folder for each streaming
query and batch, overwritten on replay, so a retried batch is not counted
twice).  Every few batches one also takes in all rows that still count, so
``read_upsert_log`` reads that batch and the few after it, however long the stream
has run.  It takes each key's row from the batch written last.  Restarting on the
same checkpoint restores the state and reads only files not yet processed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadcast.functions.scoring import risk_score
from roadcast.functions.times import parse_iso_utc
from roadcast.operators.latest import READING_ORDER
from roadcast.operators.matching import best_road_match
from roadcast.operators.risk import RISK_COLUMNS
from roadcast.sources.files import child_names, exists
from roadcast.sources.readings import READING_COLUMNS
from roadcast.streaming.ingest import stream_id, trigger_options

# What a match adds to a reading.
MATCH_COLUMNS = ("road", "incident_count", "avg_duration_min")


# Every so many batches, one holds the whole view.
MERGE_EVERY = 10
# A batch's folder ends so if it holds the whole view.
WHOLE = "-whole"
LOG_COLUMNS = ("_written_at", "_batch_id")


def start_upsert_log(
    updates: DataFrame,
    log_path: str,
    checkpoint: str,
    keys: Sequence[str],
    trigger: str | dict = "availableNow",
    state_partitions: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> StreamingQuery:
    """Run an aggregating stream in update mode into an upsert log folder.

    ``keys`` name a row of the view.  ``state_partitions`` sets the state store's
    partition count for a new checkpoint (default: the session's shuffle
    partitions); a restarted query keeps the count recorded in its checkpoint.
    A stream with a new checkpoint on an existing log adds to it, and its rows
    win over older ones.  Every ``merge_every`` batches one stores the whole view;
    the folders that it stands for are no longer read and may be removed.
    """
    log = log_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"_written_at": F.current_timestamp(), "_batch_id": F.lit(batch_id).cast("long")})
        folder = f"{log}/stream-{stream_id(batch)}/{batch_id:012}"
        if (batch_id + 1) % merge_every == 0:
            # A batch that is tried again does not build on its own earlier attempt.
            if earlier := _counting_folders(batch.sparkSession, log, without=folder):
                rows = newest_rows(batch.sparkSession.read.parquet(*earlier).unionByName(rows), keys)
            folder += WHOLE
        rows.write.mode("overwrite").parquet(folder)

    spark = updates.sparkSession
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    if state_partitions:
        spark.conf.set(key, str(state_partitions))
    try:
        return (
            updates.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(trigger))
            .start()
        )
    finally:
        spark.conf.set(key, before)


def newest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Each key's row from the batch written last, with the log's own columns."""
    values = [c for c in log.columns if c not in (*keys, *LOG_COLUMNS)]
    newest = F.max(F.struct(*LOG_COLUMNS, *values)).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in log.columns])


def _counting_folders(spark: SparkSession, log: str, without: str | None = None) -> list[str]:
    """The complete batches to read: of each stream the last one with the whole view, and those after it."""
    found = []
    for stream in child_names(spark, log):
        if stream.startswith("stream-"):
            folders = sorted(f"{log}/{stream}/{name}" for name in child_names(spark, f"{log}/{stream}"))
            if without:
                folders = [folder for folder in folders if folder.removesuffix(WHOLE) != without]
            start = max((at for at, folder in enumerate(folders) if folder.endswith(WHOLE) and exists(spark, f"{folder}/_SUCCESS")), default=0)
            found += [folder for folder in folders[start:] if exists(spark, f"{folder}/_SUCCESS")]
    return found


def read_upsert_log(spark: SparkSession, log_path: str, keys: Sequence[str], schema: StructType | None = None) -> DataFrame:
    """Current rows of an upsert log: each key's row from the latest batch that changed it.

    ``schema`` (the updates stream's schema) lets a log that has no batch yet
    read as an empty view instead of failing.
    """
    folders = _counting_folders(spark, log_path.rstrip("/"))
    if schema is not None and not folders:
        return spark.createDataFrame([], schema)
    return newest_rows(spark.read.parquet(*folders), keys).drop(*LOG_COLUMNS)


def latest_reading_updates(readings: DataFrame) -> DataFrame:
    """Newest reading per corridor (greatest ts as text, then tie-breaks), as a streaming aggregation."""
    latest = (
        readings.where(F.col("corridor").isNotNull())
        .groupBy("corridor")
        .agg(F.max(F.struct(*[F.col(c) for c in READING_ORDER])).alias("_n"))
    )
    return latest.select(*[F.col(f"_n.{c}").alias(c) if c != "corridor" else F.col("corridor") for c in READING_COLUMNS])


def corridor_matches(corridors: DataFrame, priors: DataFrame) -> DataFrame:
    """Each monitored corridor's best road and that road's history.

    Store it, one row per corridor, before starting the risk stream: every
    micro-batch reads the static side again.
    """
    return best_road_match(corridors, priors).select("corridor", *MATCH_COLUMNS)


def corridor_risk_updates(readings: DataFrame, matches: DataFrame) -> DataFrame:
    """Corridor risk kept current: readings joined to static matches, newest kept per corridor.

    ``matches`` is what ``corridor_matches`` returns, best read from a stored
    table; readings of corridors that are not monitored or not matched are
    dropped by the stream-static join.  State holds one row per corridor: the newest
    reading (greatest ts, then the tie-breaks) with the match values it was
    joined to.  The static side is read again for every micro-batch, so a
    refreshed table applies to readings that arrive after it.
    """
    joined = readings.join(matches, "corridor", "inner")
    latest = joined.groupBy("corridor").agg(
        F.max(F.struct(*[F.col(c) for c in (*READING_ORDER, *MATCH_COLUMNS)])).alias("_n")
    )
    flat = latest.select("corridor", *[F.col(f"_n.{c}").alias(c) for c in (*READING_ORDER, *MATCH_COLUMNS)])
    scored = flat.withColumn("risk_score", risk_score("incident_count", "weather_code", "wind_kmh", "precip_mm", "temp_c"))
    return scored.select(*RISK_COLUMNS)


def precip_timeseries_updates(readings: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Mean precipitation and line count per corridor and bucket; every line counts however late.

    No watermark: a late line still updates its bucket, so state keeps one
    row per corridor and bucket (corridors x hours, small next to the lines).
    """
    timed = readings.where(F.col("corridor").isNotNull()).withColumn("_t", parse_iso_utc("ts")).where(F.col("_t").isNotNull())
    g = timed.groupBy("corridor", F.window("_t", bucket).alias("_w")).agg(
        F.avg("precip_mm").alias("avg_precip_mm"), F.count(F.lit(1)).alias("n")
    )
    return g.select("corridor", F.col("_w.start").alias("bucket_start"), "avg_precip_mm", "n")


def readings_per_corridor_updates(readings: DataFrame) -> DataFrame:
    """Running line count per corridor text; NULL corridor (unparseable lines included) is one row."""
    return readings.groupBy("corridor").agg(F.count(F.lit(1)).alias("n"))
