"""Corridor risk: newest reading per corridor joined to its best road history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.functions.scoring import risk_score, threshold_points, weather_code_points
from roadcast.functions.times import parse_iso_utc
from roadcast.operators.asof import latest_before
from roadcast.operators.incidents import road_priors
from roadcast.operators.latest import READING_ORDER, latest_per_corridor, latest_per_key, with_greatest_before
from roadcast.operators.matching import best_road_match

RISK_COLUMNS = (
    "corridor",
    "road",
    "ts",
    "temp_c",
    "precip_mm",
    "wind_kmh",
    "weather_code",
    "incident_count",
    "avg_duration_min",
    "risk_score",
)


def score_column():
    return risk_score("incident_count", "weather_code", "wind_kmh", "precip_mm", "temp_c")


def corridor_matches(readings: DataFrame, priors: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Best prior road for every distinct non-NULL corridor name in the readings.

    Matching runs once per distinct name, not once per reading.
    """
    names = readings.where(F.col("corridor").isNotNull()).select("corridor").distinct()
    m = best_road_match(names, priors, keep_unmatched=keep_unmatched)
    return m.select("corridor", "road", "incident_count", "avg_duration_min")


def score_readings(readings: DataFrame, matches: DataFrame, how: str = "inner") -> DataFrame:
    """Attach each reading's corridor match and score it."""
    joined = readings.join(matches, "corridor", how)
    return joined.withColumn("risk_score", score_column())


def corridor_risk(readings: DataFrame, priors: DataFrame, keep_unmatched: bool = False) -> DataFrame:
    """Newest reading per corridor, matched to its most specific road and scored.

    The newest reading is found first (one aggregation, combined map-side),
    so matching and scoring touch one row per corridor.  Without
    ``keep_unmatched`` corridors with no matching road are dropped; with it
    they are scored on weather alone.
    """
    latest = latest_per_corridor(readings)
    matched = best_road_match(latest, priors.select("road", "incident_count", "avg_duration_min"), keep_unmatched=keep_unmatched)
    return matched.withColumn("risk_score", score_column()).select(*RISK_COLUMNS)


def reading_risk_scores(readings: DataFrame, priors: DataFrame) -> DataFrame:
    """Score every reading line of a matched corridor as if it were the newest."""
    matches = corridor_matches(readings, priors)
    scored = score_readings(readings.where(F.col("corridor").isNotNull()), matches)
    return scored.select("landed_file", "line_no", "corridor", "road", "risk_score")


def hourly_risk_history(readings: DataFrame, priors: DataFrame, start: datetime | None = None) -> DataFrame:
    """Score of each matched corridor per hour, from the hour's newest reading.

    Lines whose ts does not read as an ISO time are left out, and with ``start``
    the hours before it.
    """
    timed = readings.where(F.col("corridor").isNotNull()).withColumn("_t", parse_iso_utc("ts")).where(F.col("_t").isNotNull())
    timed = timed.withColumn("hour_start", F.date_trunc("hour", "_t"))
    if start is not None:
        timed = timed.where(F.col("hour_start") >= F.lit(start))
    per_hour = latest_per_key(timed, ["corridor", "hour_start"], READING_ORDER)
    matches = corridor_matches(timed, priors)
    return score_readings(per_hour, matches).select("corridor", "hour_start", "road", "ts", "risk_score")


def incident_weather(incidents: DataFrame, matches: DataFrame, readings: DataFrame, max_age: timedelta = timedelta(hours=1)) -> DataFrame:
    """Enriched incidents on matched corridors' roads with the corridor's weather when they began.

    ``matches`` gives each corridor's road; a road of several corridors gives a row
    for each.  The weather is the corridor's latest reading taken not after the
    start and at most ``max_age`` before it, whenever it landed; without one the
    weather columns are NULL.  Incidents without a start time are left out.
    """
    on_road = incidents.where(F.col("start_time").isNotNull()).withColumn("road", F.upper("road_inc"))
    begun = on_road.join(matches.select("corridor", "road"), "road").select("incident_id", "corridor", "road", "start_time", "duration_min", "incident_category")
    timed = readings.select("corridor", parse_iso_utc("ts").alias("taken_at"), *READING_ORDER)
    found = latest_before(begun, timed, "corridor", "start_time", "taken_at", max_age)
    weather = [F.col(f"state.{name}").alias(name) for name in ("temp_c", "precip_mm", "wind_kmh", "weather_code")]
    return found.select(*begun.columns, F.col("state.ts").alias("reading_ts"), *weather)


def score_backtest(readings: DataFrame, incidents: DataFrame, start: datetime) -> DataFrame:
    """How many incidents followed past corridor hours, by bands of ten points of their risk score.

    Hours from ``start`` on are scored with the road history known at ``start``;
    what began on the corridor's road in the hour after is counted, each incident
    id once.  Incidents that begin at or after ``start`` change no score.
    """
    known = road_priors(incidents.where(F.col("start_time") < F.lit(start)))
    hours = hourly_risk_history(readings, known, start)
    # An incident with several rows counts once for each hour that one of them begins in.
    ids = incidents.where(F.col("start_time") >= F.lit(start)).select(F.upper("road_inc").alias("road"), F.date_trunc("hour", "start_time").alias("_hour"), "incident_id").distinct()
    begun = ids.groupBy("road", "_hour").agg(F.count("*").alias("_begun"))
    after = hours.select("road", (F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("_hour"), (F.floor(F.col("risk_score") / 10) * 10).cast("int").alias("score_band"))
    outcome = after.join(begun, ["road", "_hour"], "left").withColumn("_begun", F.coalesce("_begun", F.lit(0)))
    bands = outcome.groupBy("score_band").agg(
        F.count("*").alias("corridor_hours"), F.sum("_begun").alias("incidents"), F.count(F.when(F.col("_begun") > 0, 1)).alias("hours_with_incident")
    )
    return bands.withColumn("incidents_per_hour", F.col("incidents") / F.col("corridor_hours"))


def refresh_rows(readings: DataFrame, priors: DataFrame) -> DataFrame:
    """Replay landed files in order; one scored row whenever a file brings a corridor a newer reading.

    For each file and matched corridor the file's newest line is compared with
    the newest line of all earlier files, on one row per file and corridor.  Late and
    repeated lines give no row; the last row per corridor equals its
    ``corridor_risk`` row.  Rows carry the reading, the match and the score.
    """
    lines = readings.where(F.col("corridor").isNotNull())
    per_file = lines.groupBy("landed_file", "corridor").agg(
        F.max(F.struct(*[F.col(c) for c in READING_ORDER])).alias("_best")
    )
    ranked = with_greatest_before(per_file, "_best", "_before")
    fresh = ranked.where(F.col("_before").isNull() | (F.col("_best") > F.col("_before")))
    fresh = fresh.select("landed_file", "corridor", *[F.col(f"_best.{c}").alias(c) for c in READING_ORDER])
    return score_readings(fresh, corridor_matches(lines, priors))


def risk_per_refresh(readings: DataFrame, priors: DataFrame) -> DataFrame:
    """Each corridor's new score whenever a landed file brings it a newer reading."""
    return refresh_rows(readings, priors).select("landed_file", "corridor", "road", "ts", "risk_score")


def weather_severity(readings: DataFrame) -> DataFrame:
    return readings.select("landed_file", "line_no", "weather_code", weather_code_points("weather_code").alias("points"))


def threshold_scores(readings: DataFrame) -> DataFrame:
    return readings.select(
        "landed_file",
        "line_no",
        "temp_c",
        "precip_mm",
        "wind_kmh",
        threshold_points("wind_kmh", "precip_mm", "temp_c").alias("points"),
    )

