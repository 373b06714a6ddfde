"""Data-quality checks on landed readings, provider responses and road names."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.keys import road_key
from roadcast.functions.times import minutes_between, parse_iso_utc
from roadcast.operators.latest import with_greatest_before
from roadcast.sources.readings import READING_COLUMNS, READING_SCHEMA, STRICT_JSON, only_object, response_outcome

VALUE_COLUMNS = ("lat", "lon", "temp_c", "precip_mm", "wind_kmh", "weather_code")
# Reasons a landed line is quarantined, in the order they are tested.
REJECT_REASONS = ("malformed", "missing_ts", "unknown_corridor", "bad_code")


def with_reject_reason(lines: DataFrame, corridors: DataFrame, line_col: str = "line") -> DataFrame:
    """Add the eight reading columns and ``reason`` to landed lines: the first check that fails, NULL for valid lines.

    A line must be exactly one JSON object, have a ts, name a monitored corridor
    exactly (case, spaces and accents count), and its weather code, if any, must
    be written as an integer.  The known-corridor test is an equi-join against
    the monitored names, a small dimension that the optimizer can broadcast.
    """
    names = corridors.select(F.col("corridor").alias("_name")).distinct().withColumn("_known", F.lit(True))
    parsed = lines.select("*", F.inline_outer(F.transform(only_object(line_col, READING_SCHEMA), lambda r: F.struct(r.alias("_r")))))
    joined = parsed.join(names, F.col("_r.corridor") == names["_name"], "left")
    # Read only where no integer was found: has the line a code at all?
    code_text = F.from_json(line_col, "weather_code STRING", STRICT_JSON).getField("weather_code")
    reason = (
        F.when(F.col("_r").isNull(), F.lit("malformed"))
        .when(F.col("_r.ts").isNull(), F.lit("missing_ts"))
        .when(F.col("_known").isNull(), F.lit("unknown_corridor"))
        .when(F.col("_r.weather_code").isNull() & code_text.isNotNull(), F.lit("bad_code"))
    )
    return joined.select(*lines.columns, "_r.*", reason.alias("reason"))


def quarantine_lines(lines: DataFrame, corridors: DataFrame, store, table: str = "reading_quarantine") -> DataFrame:
    """Store every failing landed line with its text, file, line number and reason; return the stored table."""
    judged = with_reject_reason(lines, corridors).where(F.col("reason").isNotNull())
    return store.overwrite(judged.select("landed_file", "line_no", "line", "reason"), table)


def repair_lines(rejected: DataFrame, corridors: DataFrame, line_col: str = "line") -> DataFrame:
    """Rejected lines that pass every check once their corridor or weather code is written as usual.

    A corridor that names none takes the name that equals it but for letter case
    and outer spaces, if exactly one does.  A code that is a whole number but not
    written as an integer, like ``61.0``, becomes that integer.  Returns the
    columns of ``rejected`` and the eight reading columns.
    """
    names = corridors.select(F.col("corridor").alias("_name")).distinct()
    folded = lambda name: F.lower(F.trim(name))
    alike = names.groupBy(folded("_name").alias("_folded")).agg(F.min("_name").alias("_only"), F.count("*").alias("_names")).where("_names = 1")
    read = rejected.select("*", F.inline_outer(F.transform(only_object(line_col, READING_SCHEMA), lambda r: F.struct(r.alias("_r")))))
    corridor = F.col("_r.corridor")
    named = read.where("_r.ts IS NOT NULL").join(names, corridor == F.col("_name"), "left").join(alike, folded(corridor) == F.col("_folded"), "left")

    # A text is no number here, so a code in quotes stays as it is.
    written = F.from_json(line_col, "weather_code STRING", STRICT_JSON).getField("weather_code")
    number = F.from_json(line_col, "weather_code DOUBLE", STRICT_JSON).getField("weather_code")
    whole = F.when((number == F.floor(number)) & number.between(-(2**31), 2**31 - 1), number.cast("int"))
    repaired = {"corridor": F.coalesce("_name", "_only"), "weather_code": F.coalesce("_r.weather_code", whole)}
    columns = [repaired.get(name, F.col(f"_r.{name}")).alias(name) for name in READING_COLUMNS]
    passes = F.col("corridor").isNotNull() & (F.col("weather_code").isNotNull() | F.col("_no_code"))
    return named.select(*rejected.columns, *columns, written.isNull().alias("_no_code")).where(passes).drop("_no_code")


def repair_quarantine(corridors: DataFrame, store, readings_table: str, quarantine_table: str = "reading_quarantine") -> DataFrame:
    """Move repairable lines from the quarantine to the readings table; return all readings that were repaired.

    Both tables name a line by landed_file and line_no; ``repaired_from`` in the
    readings table holds the reason that a repaired line was rejected for.  Lines
    are added before they leave the quarantine, and those already added are left
    out, so a run that failed in between can be repeated, and a rerun adds nothing.
    """
    line, spark = ["landed_file", "line_no"], corridors.sparkSession
    rejected = store.read(spark, quarantine_table)
    repaired = repair_lines(rejected, corridors).select(*line, *READING_COLUMNS, F.col("reason").alias("repaired_from")).persist()
    try:
        added = store.read(spark, readings_table).where("repaired_from IS NOT NULL").select(*line)
        new = repaired.join(added, line, "left_anti")
        if not new.isEmpty():
            store.append(new, readings_table)
        if not repaired.isEmpty():
            store.overwrite(rejected.join(repaired.select(*line), line, "left_anti"), quarantine_table)
    finally:
        repaired.unpersist()
    return store.read(spark, readings_table).where("repaired_from IS NOT NULL")


def line_rejects(lines: DataFrame, corridors: DataFrame) -> DataFrame:
    """One row per landed line that fails a check, with the first failing reason."""
    return with_reject_reason(lines, corridors).where(F.col("reason").isNotNull()).select("landed_file", "line_no", "reason")


def reading_duplicates(readings: DataFrame) -> DataFrame:
    """(corridor, ts) pairs on two or more lines, with the number of distinct value sets."""
    keyed = readings.where(F.col("corridor").isNotNull() & F.col("ts").isNotNull())
    versions = keyed.groupBy("corridor", "ts", *VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("corridor", "ts")
        .agg(F.sum("_n").alias("n_lines"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
    )


def late_readings(readings: DataFrame) -> DataFrame:
    """Lines older than the newest line of the same corridor in an earlier file.

    Files are ordered by name.  The newest and oldest ts per (corridor, file) are
    computed first and compared with earlier files; only files that hold a late
    line are joined back to their lines.
    """
    keyed = readings.where(F.col("corridor").isNotNull() & F.col("ts").isNotNull())
    per_file = keyed.groupBy("corridor", "landed_file").agg(F.max("ts").alias("_newest"), F.min("ts").alias("_oldest"))
    before = with_greatest_before(per_file, "_newest", "newest_before").where("_oldest < newest_before").drop("_newest", "_oldest")
    joined = keyed.join(before, ["corridor", "landed_file"])
    return joined.where(F.col("ts") < F.col("newest_before")).select("landed_file", "line_no", "corridor", "ts", "newest_before")


def corridor_reading_summary(readings: DataFrame) -> DataFrame:
    return (
        readings.where(F.col("corridor").isNotNull())
        .groupBy("corridor")
        .agg(
            F.count(F.lit(1)).alias("n_readings"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.avg("temp_c").alias("avg_temp_c"),
            F.avg("precip_mm").alias("avg_precip_mm"),
            F.avg("wind_kmh").alias("avg_wind_kmh"),
        )
    )


def precip_timeseries(readings: DataFrame, bucket: str = "1 hour") -> DataFrame:
    """Mean precipitation and line count per corridor and time bucket."""
    timed = readings.where(F.col("corridor").isNotNull()).withColumn("_t", parse_iso_utc("ts")).where(F.col("_t").isNotNull())
    return (
        timed.groupBy("corridor", F.window("_t", bucket).getField("start").alias("bucket_start"))
        .agg(F.avg("precip_mm").alias("avg_precip_mm"), F.count(F.lit(1)).alias("n"))
    )


def stale_corridors(corridors: DataFrame, readings: DataFrame, max_age: str = "1 hour") -> DataFrame:
    """Monitored corridors whose newest reading is older than ``max_age`` before the newest reading of all."""
    timed = readings.withColumn("_t", parse_iso_utc("ts")).where(F.col("_t").isNotNull())
    # One row per corridor text (NULL included); "now" is the greatest of
    # them, a window over that small per-corridor result.
    newest = timed.groupBy("corridor").agg(F.max("_t").alias("latest_ts"))
    newest = newest.withColumn("_now", F.max("latest_ts").over(Window.partitionBy())).where(F.col("corridor").isNotNull())
    joined = corridors.select("corridor").join(newest, "corridor", "left")
    cutoff = F.col("_now") - F.expr(f"INTERVAL {max_age}")
    return joined.where(F.col("latest_ts").isNull() | (F.col("latest_ts") < cutoff)).select(
        "corridor", "latest_ts", minutes_between("_now", "latest_ts").alias("age_minutes")
    )


def fetch_failure_summary(responses: DataFrame) -> DataFrame:
    """Per corridor: requests, timeouts, HTTP errors, unusable and usable bodies."""
    outcome = response_outcome("status", "body")
    tagged = responses.select("corridor", outcome.alias("_o"))

    def n(kind):
        return F.count(F.when(F.col("_o") == kind, F.lit(1))).alias(kind if kind != "timeout" else "timeouts")

    return tagged.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("attempts"),
        n("timeout"),
        F.count(F.when(F.col("_o") == "http_error", F.lit(1))).alias("http_errors"),
        n("unusable"),
        n("usable"),
    )


def road_name_variants(raw: DataFrame) -> DataFrame:
    """Road keys carried by two or more distinct raw names, with those names."""
    named = raw.where(F.col("road_inc").isNotNull())
    per_name = named.groupBy("road_inc").agg(F.count(F.lit(1)).alias("_n")).withColumn("road_key", road_key("road_inc"))
    return (
        per_name.groupBy("road_key")
        .agg(
            F.array_sort(F.collect_list("road_inc")).alias("variants"),
            F.sum("_n").alias("n_rows"),
            F.count(F.lit(1)).alias("_names"),
        )
        .where(F.col("_names") >= 2)
        .select("road_key", "variants", "n_rows")
    )


# Landed files are named weather_<epoch seconds of the write>.json.
LANDED_FILE_EPOCH = r"^weather_([0-9]+)\.json$"


def landing_lag(readings: DataFrame) -> DataFrame:
    """Per landed file: when it was written, its line count and how far its newest reading lags the write.

    The write time comes from the file name, NULL (as is the lag) for a file
    named otherwise; readings whose ts does not read
    as an ISO time are counted but not used for the lag.
    """
    written = F.timestamp_seconds(F.regexp_extract("landed_file", LANDED_FILE_EPOCH, 1).try_cast("long"))
    timed = readings.withColumn("_t", parse_iso_utc("ts"))
    g = timed.groupBy("landed_file").agg(F.count(F.lit(1)).alias("n_lines"), F.max("_t").alias("newest_ts"))
    g = g.withColumn("written_at", written)
    lag = (F.unix_micros("written_at") - F.unix_micros("newest_ts")).cast("double") / F.lit(1_000_000.0)
    return g.select("landed_file", "written_at", "n_lines", "newest_ts", lag.alias("lag_seconds"))


def reading_gaps(corridors: DataFrame, readings: DataFrame, min_gap_minutes: int = 60) -> DataFrame:
    """Stretches longer than ``min_gap_minutes`` with no reading, per monitored corridor.

    Readings are first reduced to the first and last time per corridor and
    bucket of ``min_gap_minutes``: a gap longer than a bucket always runs from
    one non-empty bucket's last reading to the next non-empty bucket's first.
    The window that pairs consecutive buckets therefore sees at most one row
    per corridor and bucket, however many readings a corridor has.
    """
    bucket_s = min_gap_minutes * 60
    names = corridors.select("corridor")
    timed = readings.withColumn("_t", parse_iso_utc("ts")).where(F.col("_t").isNotNull()).join(names, "corridor")
    buckets = timed.groupBy("corridor", F.floor(F.unix_seconds("_t") / bucket_s).alias("_b")).agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last")
    )
    w = Window.partitionBy("corridor").orderBy("_b")
    paired = buckets.withColumn("gap_end", F.lead("_first").over(w)).where(F.col("gap_end").isNotNull())
    gap = minutes_between("gap_end", "_last")
    return paired.where(gap > min_gap_minutes).select(
        "corridor", F.col("_last").alias("gap_start"), "gap_end", gap.alias("gap_minutes")
    )
