"""Batch datasets over the input tables in a folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame;
nothing is collected.  Incident datasets read ``incident_reports`` (and
``incident_labels``); reading datasets read ``reading_lines`` (parsed with
the fixed landed-reading schema); matching reads ``corridors``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.keys import road_key
from roadcast.functions.numbers import rounded_mean_1dp
from roadcast.functions.rules import keyword_category
from roadcast.functions.scoring import FROST_LIMIT_C, PRECIP_LIMIT_MM, WIND_LIMIT_KMH, RiskRules, weather_code_points
from roadcast.functions.times import parse_iso_utc
from roadcast.operators import incidents as inc
from roadcast.operators.durations import forecast_durations
from roadcast.operators.latest import READING_ORDER, latest_per_key
from roadcast.operators import quality, reports, risk
from roadcast.operators.latest import latest_per_corridor as _latest_per_corridor
from roadcast.operators.matching import best_road_match as _best_road_match
from roadcast.operators.matching import containment_join as _containment_join
from roadcast.operators.matching import rank_matches as _rank_matches
from roadcast.operators.matching import road_keys
from roadcast.operators.matching import unmonitored_roads as _unmonitored_roads
from roadcast.operators.text_models import alert_prompts as _alert_prompts
from roadcast.operators.text_models import prompt_column
from roadcast.operators.text_models import classify_with_model, latest_reviews, train_category_model, training_pairs
from roadcast.operators.text_models import risk_alerts as _risk_alerts
from roadcast.plans import inputs
from roadcast.session import checkpoint_dir
from roadcast.sources.readings import flatten_responses

# ---------------------------------------------------------------- incidents


def incidents_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.typed_incidents(spark, tables_dir)


def incidents_enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.enriched_incidents(spark, tables_dir)


def incidents_enriched_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.enrich_with_rules(inputs.typed_incidents(spark, tables_dir))


def keyword_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.keyword_classify(inputs.raw_incidents(spark, tables_dir))


def road_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.priors(spark, tables_dir)


def category_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.category_summary(inputs.enriched_incidents(spark, tables_dir))


def category_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.category_share(inputs.enriched_incidents(spark, tables_dir))


def hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.hour_histogram(inputs.enriched_incidents(spark, tables_dir))


def weekday_hour_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.weekday_hour_histogram(inputs.typed_incidents(spark, tables_dir))


def duration_by_weather_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.duration_by_weather(inputs.enriched_incidents(spark, tables_dir))


def duration_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.duration_quantiles(inputs.enriched_incidents(spark, tables_dir))


def road_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.road_category_counts(inputs.enriched_incidents(spark, tables_dir))


def top_collision_roads(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return inc.top_collision_roads(inputs.enriched_incidents(spark, tables_dir), k)


def incident_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.parse_failures(inputs.raw_incidents(spark, tables_dir))


def incident_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.id_conflicts(inputs.raw_incidents(spark, tables_dir))


def rule_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.rule_label_agreement(inputs.raw_incidents(spark, tables_dir), inputs.labels(spark, tables_dir))


def key_normalise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return road_keys(inputs.raw_incidents(spark, tables_dir))


def road_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.road_name_variants(inputs.raw_incidents(spark, tables_dir))


def distinct_road_estimate(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct non-empty road keys (relative error about ``rsd``)."""
    keys = inputs.raw_incidents(spark, tables_dir).select(road_key("road_inc").alias("road_key")).where(F.col("road_key") != "")
    return keys.agg(F.approx_count_distinct("road_key", rsd).cast("long").alias("roads_estimate"))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return reports.preview(inputs.typed_incidents(spark, tables_dir), n)


# ------------------------------------------------------------------ matching


def containment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _containment_join(inputs.corridors(spark, tables_dir), inputs.priors(spark, tables_dir))
    return pairs.select("corridor", "road", "corridor_key", "road_key")


def rank_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _containment_join(inputs.corridors(spark, tables_dir), inputs.priors(spark, tables_dir))
    return _rank_matches(pairs).select("corridor", "road", "incident_count", "match_rank")


def best_road_match(spark: SparkSession, tables_dir: str, keep_unmatched: bool = False) -> DataFrame:
    m = _best_road_match(inputs.corridors(spark, tables_dir), inputs.priors(spark, tables_dir), keep_unmatched=keep_unmatched)
    return m.select("corridor", "road", "incident_count", "avg_duration_min", "busiest_hour")


def best_road_match_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_road_match(spark, tables_dir, keep_unmatched=True)


def corridor_category_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per category on each corridor's best-matching road.

    Counts are aggregated per road first, then joined to the (one row per
    corridor) matches, so no incident row is joined.
    """
    matches = best_road_match(spark, tables_dir).select("corridor", "road")
    counts = inc.road_category_counts(inputs.enriched_incidents(spark, tables_dir))
    return matches.join(counts, "road").select("corridor", "road", "incident_category", "n")


# ------------------------------------------------------------------ readings


def latest_per_corridor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _latest_per_corridor(inputs.readings(spark, tables_dir))


def weather_severity_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.weather_severity(inputs.readings(spark, tables_dir))


def threshold_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.threshold_scores(inputs.readings(spark, tables_dir))


def newest_readings(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.newest_readings(inputs.readings(spark, tables_dir), k)


def corridor_reading_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.corridor_reading_summary(inputs.readings(spark, tables_dir))


def precip_timeseries(spark: SparkSession, tables_dir: str, bucket: str = "1 hour") -> DataFrame:
    return quality.precip_timeseries(inputs.readings(spark, tables_dir), bucket)


def reading_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.reading_duplicates(inputs.readings(spark, tables_dir))


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_readings(inputs.readings(spark, tables_dir))


def landing_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.line_rejects(inputs.reading_lines(spark, tables_dir), inputs.corridors(spark, tables_dir))


def quarantine_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected landed lines that pass once corridor and weather code are written as usual."""
    lines, corridors = inputs.reading_lines(spark, tables_dir), inputs.corridors(spark, tables_dir)
    rejected = quality.with_reject_reason(lines, corridors).where(F.col("reason").isNotNull()).select(*lines.columns)
    return quality.repair_lines(rejected, corridors).drop("line")


def stale_corridors(spark: SparkSession, tables_dir: str, max_age: str = "1 hour") -> DataFrame:
    return quality.stale_corridors(inputs.corridors(spark, tables_dir), inputs.readings(spark, tables_dir), max_age)


def readings_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flatten_responses(inputs.responses(spark, tables_dir))


def fetch_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.fetch_failure_summary(inputs.responses(spark, tables_dir))


# ---------------------------------------------------------------------- risk


def corridor_risk(spark: SparkSession, tables_dir: str, keep_unmatched: bool = False) -> DataFrame:
    return risk.corridor_risk(inputs.readings(spark, tables_dir), inputs.priors(spark, tables_dir), keep_unmatched)


def corridor_risk_keep_unmatched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return corridor_risk(spark, tables_dir, keep_unmatched=True)


def reading_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.reading_risk_scores(inputs.readings(spark, tables_dir), inputs.priors(spark, tables_dir))


def hourly_risk_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.hourly_risk_history(inputs.readings(spark, tables_dir), inputs.priors(spark, tables_dir))


def risk_per_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    return risk.risk_per_refresh(inputs.readings(spark, tables_dir), inputs.priors(spark, tables_dir))


def risk_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_leaderboard(corridor_risk(spark, tables_dir))


def top_risk_corridors(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    return reports.top_risk_corridors(corridor_risk(spark, tables_dir), k)


def highest_risk_corridor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.highest_risk_corridor(corridor_risk(spark, tables_dir))


def risk_by_corridor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_by_corridor(corridor_risk(spark, tables_dir))


def precip_duration_corr(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.precip_duration_corr(corridor_risk(spark, tables_dir))


def risk_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.risk_kpis(inputs.enriched_incidents(spark, tables_dir), corridor_risk(spark, tables_dir))


def alert_prompts(spark: SparkSession, tables_dir: str, region: str = "local") -> DataFrame:
    return _alert_prompts(corridor_risk(spark, tables_dir), region)


def layer_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in each layer the full job stores, computed from the inputs."""
    raw = inputs.raw_incidents(spark, tables_dir)
    return reports.layer_row_counts(
        {
            "raw": raw,
            "typed": inputs.typed_incidents(spark, tables_dir),
            "enriched": inputs.enriched_incidents(spark, tables_dir),
            "priors": inputs.priors(spark, tables_dir),
            "readings": inputs.reading_lines(spark, tables_dir),
        }
    )


# --------------------------------------------------------------- text models


def _store_once(df: DataFrame) -> DataFrame:
    """Materialise a result so later reads do not recompute it (or call its model again).

    Uses a reliable checkpoint in the session's checkpoint folder when one
    is set; otherwise keeps the result in executor storage.
    """
    if checkpoint_dir(df.sparkSession) is not None:
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept


def text_classify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories of enriched incidents from a classifier trained on analyst labels.

    Training pairs are each reviewed id's latest label with the descriptions
    of its raw rows; predictions are stored once so repeated reads do not
    score again.
    """
    raw = inputs.raw_incidents(spark, tables_dir)
    model = train_category_model(training_pairs(raw, inputs.labels(spark, tables_dir)))
    enriched = inputs.enriched_incidents(spark, tables_dir).select("incident_id", "description")
    return _store_once(classify_with_model(enriched, model).select("incident_id", "description", "incident_category"))


def text_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road, direction, severity and emergency involvement extracted from each enriched description."""
    e = inputs.enriched_incidents(spark, tables_dir)
    return e.select("incident_id", "description", "extracted_fields.*")


def risk_alerts(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    """Alerts for the ``k`` riskiest corridors from the offline template generator."""
    return _risk_alerts(corridor_risk(spark, tables_dir), None, k)


# ------------------------------------------------------------ feed and history health


def incidents_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inc.latest_versions(inputs.typed_incidents(spark, tables_dir))


def landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.landing_lag(inputs.readings(spark, tables_dir))


def reading_gaps(spark: SparkSession, tables_dir: str, min_gap_minutes: int = 60) -> DataFrame:
    return quality.reading_gaps(inputs.corridors(spark, tables_dir), inputs.readings(spark, tables_dir), min_gap_minutes)


def road_priors_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Road priors counting each incident once, from its latest version.

    Same rules as ``road_priors``, applied to ``incidents_latest_version``
    restricted to incidents with a description and classified by the keyword
    rules, so repeated and re-sent rows do not inflate history points.
    """
    latest = inc.latest_versions(inputs.typed_incidents(spark, tables_dir))
    return inc.road_priors(inc.enrich_incidents(latest.drop("n_rows")))


def corridor_daily_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents per UTC start date and category on each monitored corridor's best-matching road.

    Incidents are counted per road, date and category first; only those
    small counts are joined to the one-row-per-corridor matches.
    """
    matches = best_road_match(spark, tables_dir).select("corridor", "road")
    e = inputs.enriched_incidents(spark, tables_dir).where(F.col("road_inc").isNotNull() & F.col("start_time").isNotNull())
    daily = e.groupBy(F.upper("road_inc").alias("road"), F.to_date("start_time").alias("day"), "incident_category").agg(
        F.count(F.lit(1)).alias("n")
    )
    return matches.join(daily, "road").select("corridor", "road", "day", "incident_category", "n")


def corridor_risk_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per matched corridor and UTC day: hours with readings, highest and mean hourly risk score."""
    hourly = hourly_risk_history(spark, tables_dir)
    return hourly.groupBy("corridor", "road", F.to_date("hour_start").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        F.max("risk_score").cast("int").alias("max_risk"),
        F.avg("risk_score").alias("mean_risk"),
    )


def label_review_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents reviewed more than once with more than one category, with the categories and reviewers.

    Reviews are first counted per (incident, category, reviewer), so the
    per-incident sets hold at most the distinct categories and reviewers.
    """
    labels = inputs.labels(spark, tables_dir)
    per = labels.groupBy("incident_id", "category", "reviewer").agg(F.count(F.lit(1)).alias("_n"))
    g = per.groupBy("incident_id").agg(
        F.sum("_n").alias("n_reviews"),
        F.array_sort(F.collect_set("category")).alias("categories"),
        F.array_sort(F.collect_set("reviewer")).alias("reviewers"),
    )
    return g.where(F.size("categories") >= 2)


def weather_band_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per corridor: readings in each weather-code points band and readings hitting each threshold."""
    r = inputs.readings(spark, tables_dir).where(F.col("corridor").isNotNull())
    pts = weather_code_points("weather_code")

    def hits(cond):
        return F.count(F.when(cond, F.lit(1)))

    return r.groupBy("corridor").agg(
        F.count(F.lit(1)).alias("n_readings"),
        *[hits(pts == p).alias(f"points_{p}") for p in (40, 30, 25, 20, 10, 0)],
        hits(F.col("wind_kmh") > WIND_LIMIT_KMH).alias("high_wind"),
        hits(F.col("precip_mm") > PRECIP_LIMIT_MM).alias("heavy_precip"),
        hits(F.col("temp_c") < FROST_LIMIT_C).alias("frost"),
    )


def category_duration_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per incident category and start hour: rows, rows with a duration and exact mean duration (1 decimal)."""
    e = inputs.enriched_incidents(spark, tables_dir).where(F.col("hour").isNotNull())
    g = e.groupBy("incident_category", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("duration_min").alias("n_with_duration"),
        F.sum(F.col("duration_min").cast("long")).alias("_s"),
    )
    mean = rounded_mean_1dp("_s", "n_with_duration").alias("avg_duration_min")
    return g.select("incident_category", "hour", "n", "n_with_duration", mean)


def incident_revision_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents re-sent with a different end time: first and last end time and how the duration moved.

    Per incident_id, over rows with a parsed end time: the earliest and the
    latest end time (each with its row's duration, the greatest duration on
    ties), kept when the two differ.  Partial aggregations, so a heavily
    repeated id is combined map-side.
    """
    t = inputs.typed_incidents(spark, tables_dir).where(F.col("end_time").isNotNull())
    g = t.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(F.struct("end_time", F.col("duration_min").isNull().alias("unknown"), (-F.col("duration_min")).alias("shortened"))).alias("_first"),
        F.max(F.struct("end_time", "duration_min")).alias("_last"),
    )
    first_end = F.col("_first.end_time")
    return g.where(F.col("_last.end_time") > first_end).select(
        "incident_id",
        "n_rows",
        first_end.alias("first_end_time"),
        F.col("_last.end_time").alias("last_end_time"),
        ((F.unix_seconds(F.col("_last.end_time")) - F.unix_seconds(first_end)) / F.lit(60)).alias("end_shift_minutes"),
        (-F.col("_first.shortened")).alias("first_duration_min"),
        F.col("_last.duration_min").alias("last_duration_min"),
    )


def corridor_weather_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per monitored corridor and UTC day: hours with readings, and hours per weather-code points band.

    Each hour is judged by its newest reading (as in the hourly risk
    history), so a corridor-hour counts once whatever its number of lines.
    """
    r = inputs.readings(spark, tables_dir).join(inputs.corridors(spark, tables_dir).select("corridor"), "corridor")
    timed = r.withColumn("_t", parse_iso_utc("ts")).where(F.col("_t").isNotNull()).withColumn("hour_start", F.date_trunc("hour", "_t"))
    per_hour = latest_per_key(timed, ["corridor", "hour_start"], READING_ORDER)
    pts = weather_code_points("weather_code")
    return per_hour.groupBy("corridor", F.to_date("hour_start").alias("day")).agg(
        F.count(F.lit(1)).alias("hours"),
        *[F.count(F.when(pts == p, F.lit(1))).alias(f"hours_{p}") for p in (40, 30, 25, 20, 10, 0)],
    )


def reviewer_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per analyst: reviews given, how many match the incident's latest review, and the share.

    The latest review per incident (greatest reviewed_at, then the smallest
    category) is the reference; an analyst's own latest review counts as
    agreeing with itself.
    """
    labels = inputs.labels(spark, tables_dir)
    latest = latest_reviews(labels).withColumnRenamed("category", "_latest")
    j = labels.join(latest, "incident_id")
    g = j.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.count(F.when(F.col("category") == F.col("_latest"), F.lit(1))).alias("n_agree"),
    )
    return g.select("reviewer", "n_reviews", "n_agree", (F.col("n_agree") / F.col("n_reviews")).alias("agreement"))


def corridor_alert_history(spark: SparkSession, tables_dir: str, region: str = "local") -> DataFrame:
    """The alert prompt each matched corridor would have had at every refresh that changed its reading."""
    rows = risk.refresh_rows(inputs.readings(spark, tables_dir), inputs.priors(spark, tables_dir))
    return rows.select("landed_file", "corridor", "road", "ts", "risk_score", prompt_column(region).alias("prompt"))


# Heavier weight on snow, wind and frost, less on history.
WINTER_RULES = RiskRules(
    code_bands=((50, (71, 73, 75, 77, 85, 86)), (30, (95, 96, 99)), (25, (45, 48))),
    wind_limit_kmh=30,
    wind_points=15,
    precip_limit_mm=2,
    precip_points=15,
    frost_points=20,
    incidents_per_point=100,
    history_cap=30,
    score_cap=90,
)


def risk_rule_trial(spark: SparkSession, tables_dir: str, rules: RiskRules = WINTER_RULES) -> DataFrame:
    """Every scored corridor's score and rank beside those under other scoring rules."""
    return reports.rule_trial(corridor_risk(spark, tables_dir), rules)


def open_incidents_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per county, the most incidents open at the same time and when."""
    return inc.open_incidents_peak(inputs.raw_incidents(spark, tables_dir))


def incident_weather_at_start(spark: SparkSession, tables_dir: str, max_age: timedelta = timedelta(hours=1)) -> DataFrame:
    """Every incident on a matched corridor's road with the weather reading in force when it began."""
    matches = best_road_match(spark, tables_dir)
    return risk.incident_weather(inputs.enriched_incidents(spark, tables_dir), matches, inputs.readings(spark, tables_dir), max_age)


def risk_score_backtest(spark: SparkSession, tables_dir: str, start: datetime = datetime(2024, 9, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Incidents in the hour after each scored corridor hour from ``start`` on, by score band."""
    return risk.score_backtest(inputs.readings(spark, tables_dir), inputs.enriched_incidents(spark, tables_dir), start)


def incident_duration_forecast(spark: SparkSession, tables_dir: str, cutoff: datetime = datetime(2024, 7, 1, tzinfo=timezone.utc)) -> DataFrame:
    """Predicted duration of every incident from ``cutoff`` on, learned from earlier ones."""
    return forecast_durations(inputs.enriched_incidents(spark, tables_dir), cutoff)


def secondary_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Incidents that began while an earlier collision on their road was still open."""
    described = inputs.typed_incidents(spark, tables_dir).where(F.col("description").isNotNull()).withColumnRenamed("weather", "weather_raw")
    newest = inc.newest_versions(described)
    return inc.secondary_incidents(newest.withColumn("incident_category", keyword_category("description")))


def unmonitored_roads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roads with incident history that no monitored corridor stands for, most incidents first."""
    return _unmonitored_roads(inputs.corridors(spark, tables_dir), inputs.priors(spark, tables_dir))
