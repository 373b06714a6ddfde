"""Incident history: typing, enrichment, per-road priors and summaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.extract import extract_fields
from roadcast.functions.keys import road_key
from roadcast.functions.numbers import rounded_mean_1dp
from roadcast.functions.rules import keyword_category
from roadcast.functions.times import duration_minutes, parse_incident_time, time_text_fails
from roadcast.operators.reports import ranked_top
from roadcast.operators.text_models import latest_reviews

TYPED_COLUMNS = (
    "incident_id",
    "n_tmc",
    "direction",
    "road_inc",
    "road_tmc",
    "start_time",
    "end_time",
    "description",
    "weather",
    "duration_min",
    "hour",
    "dow",
)
ENRICHED_COLUMNS = (
    "incident_id",
    "road_inc",
    "direction",
    "start_time",
    "end_time",
    "duration_min",
    "hour",
    "description",
    "weather_raw",
    "incident_category",
    "extracted_fields",
)
# Roads with fewer incidents than this get no prior.
MIN_PRIOR_INCIDENTS = 5


def type_incidents(raw: DataFrame) -> DataFrame:
    """Parse start and end times and derive duration, hour and weekday.

    Every row is kept.  A time that does not read as ``M/d/yyyy H:mm`` is
    NULL, which makes duration_min (and, for the start, hour and dow) NULL.
    Times are read in the session time zone, which should be UTC.  Each time
    is parsed once; the derived columns reuse the parsed value.
    """
    parsed = raw.select(
        "incident_id",
        "n_tmc",
        "direction",
        "road_inc",
        "road_tmc",
        parse_incident_time("start_time").alias("start_time"),
        parse_incident_time("end_time").alias("end_time"),
        "description",
        "weather",
    )
    return parsed.select(
        *parsed.columns,
        duration_minutes("start_time", "end_time").alias("duration_min"),
        F.hour("start_time").cast("int").alias("hour"),
        F.dayofweek("start_time").cast("int").alias("dow"),
    )


def rule_enrich(typed: DataFrame) -> DataFrame:
    """Default enrichment of described incidents with keyword rules and regex fields."""
    return typed.select(
        "incident_id",
        "road_inc",
        "direction",
        "start_time",
        "end_time",
        "duration_min",
        "hour",
        "description",
        F.col("weather").alias("weather_raw"),
        keyword_category("description").alias("incident_category"),
        extract_fields("description").alias("extracted_fields"),
    )


def enrich_incidents(
    typed: DataFrame,
    enrich: Callable[[DataFrame], DataFrame] = rule_enrich,
) -> DataFrame:
    """Keep incidents with a description and classify and extract each.

    Empty and blank descriptions stay; repeats stay.  ``enrich`` maps the
    described typed rows to the enriched columns; the default uses keyword
    rules and regular expressions, and
    ``roadcast.operators.text_models.model_enrich`` plugs in a text model, whose
    failures stay in the columns ``model_error`` and ``extract_error``.
    """
    enriched = enrich(typed.where(F.col("description").isNotNull()))
    return enriched.select(*ENRICHED_COLUMNS, *[c for c in ("model_error", "extract_error") if c in enriched.columns])


def enrich_with_rules(typed: DataFrame) -> DataFrame:
    """Fallback enrichment: every typed row and column plus a keyword category.

    NULL descriptions are kept and get ``Other``.
    """
    return typed.select(*typed.columns, keyword_category("description").alias("incident_category"))


def road_priors(enriched: DataFrame, min_count: int = MIN_PRIOR_INCIDENTS) -> DataFrame:
    """Per-road history: count, mean duration, busiest hour and categories.

    road is road_inc upper-cased with nothing else changed; NULL roads are
    left out and roads with fewer than ``min_count`` rows are dropped.
    One hash aggregation with map-side combine: per-road state is a count,
    a sum, a 24-entry hour histogram and at most six category labels, so a
    road holding a large share of rows costs no more than any other.
    """
    grouped = (
        enriched.where(F.col("road_inc").isNotNull())
        .groupBy(F.upper("road_inc").alias("road"))
        .agg(
            F.count(F.lit(1)).alias("incident_count"),
            F.sum(F.col("duration_min").cast("long")).alias("_dur_sum"),
            F.count("duration_min").alias("_dur_n"),
            F.mode("hour", deterministic=True).cast("int").alias("busiest_hour"),
            F.array_sort(F.collect_set("incident_category")).alias("observed_categories"),
        )
        .where(F.col("incident_count") >= min_count)
    )
    return grouped.select(
        "road",
        "incident_count",
        rounded_mean_1dp("_dur_sum", "_dur_n").alias("avg_duration_min"),
        "busiest_hour",
        "observed_categories",
    )


def _count_and_mean(df: DataFrame, *keys) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("duration_min").alias("n_with_duration"),
        F.sum(F.col("duration_min").cast("long")).alias("_dur_sum"),
    )


def category_summary(enriched: DataFrame) -> DataFrame:
    """Rows and mean duration per category, largest first."""
    g = _count_and_mean(enriched, "incident_category")
    return g.select(
        "incident_category",
        "n",
        rounded_mean_1dp("_dur_sum", "n_with_duration").alias("avg_duration_min"),
    ).orderBy(F.desc("n"), "incident_category")


def duration_by_weather(enriched: DataFrame) -> DataFrame:
    """Rows, rows with a duration and mean duration per operator weather note."""
    g = _count_and_mean(enriched, "weather_raw")
    return g.select(
        "weather_raw",
        "n",
        "n_with_duration",
        rounded_mean_1dp("_dur_sum", "n_with_duration").alias("avg_duration_min"),
    )


def duration_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of duration per category.

    ``percentile_approx`` keeps a bounded sketch per category (rank error
    about n/accuracy), so long-tailed and very large categories cost the
    same memory.
    """
    q = F.percentile_approx("duration_min", [0.5, 0.9], accuracy)
    g = enriched.groupBy("incident_category").agg(F.count("duration_min").alias("n"), q.alias("_q"))
    return g.select(
        "incident_category",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
    )


def category_share(enriched: DataFrame) -> DataFrame:
    """Rows per category and their share of all enriched rows."""
    g = enriched.groupBy("incident_category").agg(F.count(F.lit(1)).alias("n"))
    # The grouped result has one row per category (at most six), so the
    # total is a window over that small result, not a second pass.
    total = F.sum("n").over(Window.partitionBy())
    return g.select("incident_category", "n", (F.col("n") / total).alias("share"))


def hour_histogram(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("hour").isNotNull()).groupBy("hour").agg(F.count(F.lit(1)).alias("n"))


def weekday_hour_histogram(typed: DataFrame) -> DataFrame:
    """Described incidents per weekday (Sunday 1) and hour."""
    return (
        typed.where(F.col("description").isNotNull() & F.col("start_time").isNotNull())
        .groupBy("dow", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def road_category_counts(enriched: DataFrame) -> DataFrame:
    """Rows per upper-cased road and category; no minimum count."""
    return (
        enriched.where(F.col("road_inc").isNotNull())
        .groupBy(F.upper("road_inc").alias("road"), "incident_category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def top_collision_roads(enriched: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` roads with the most collisions, ranked from 1."""
    counts = (
        enriched.where((F.col("incident_category") == "Collision") & F.col("road_inc").isNotNull())
        .groupBy(F.upper("road_inc").alias("road"))
        .agg(F.count(F.lit(1)).alias("collisions"))
    )
    return ranked_top(counts, [F.desc("collisions"), F.asc("road")], k).select("road", "collisions", "rank")


def keyword_classify(raw: DataFrame, text_col: str = "description") -> DataFrame:
    """Category of each distinct description by the keyword rules.

    De-duplicating first means each distinct text is classified once.
    """
    return raw.select(text_col).distinct().select(text_col, keyword_category(text_col).alias("incident_category"))


def parse_failures(raw: DataFrame) -> DataFrame:
    """Rows whose start or end time text is present but does not parse."""
    bad_start = time_text_fails("start_time")
    bad_end = time_text_fails("end_time")
    return raw.select(
        "incident_id",
        "start_time",
        "end_time",
        bad_start.alias("bad_start"),
        bad_end.alias("bad_end"),
    ).where(F.col("bad_start") | F.col("bad_end"))


def id_conflicts(raw: DataFrame) -> DataFrame:
    """Incident ids on two or more rows, with the number of distinct versions.

    Two hash aggregations: exact duplicates collapse map-side in the first,
    so a heavily repeated id does not pile its rows onto one task.
    """
    versions = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (
        versions.groupBy("incident_id")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def rule_label_agreement(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Per reviewed category: labelled rows, rows the keyword rules agree on, and the share.

    Each id takes its latest review (greatest reviewed_at, then the smallest
    category); every raw row of a reviewed id counts.
    """
    latest = latest_reviews(labels)
    rows = raw.select("incident_id", keyword_category("description").alias("_rule")).join(latest, "incident_id")
    g = rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("_rule") == F.col("category"), F.lit(1))).alias("n_agree"),
    )
    return g.select("category", "n", "n_agree", (F.col("n_agree") / F.col("n")).alias("agreement"))


def latest_versions(typed: DataFrame) -> DataFrame:
    """One row per incident_id: its latest version, with how many raw rows carried the id.

    Exports repeat rows and re-send an id later with a later end time and a
    revised description.  The version kept has the greatest end_time, then
    start_time, then the remaining columns (NULL lowest), so the choice does
    not depend on row order.  A ``max(struct(...))`` aggregation combines
    map-side, so a heavily repeated id costs no more than others.
    """
    order = ["end_time", "start_time", "description", "duration_min", "hour", "dow",
             "n_tmc", "direction", "road_inc", "road_tmc", "weather"]
    g = typed.groupBy("incident_id").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("_v"), F.count(F.lit(1)).alias("n_rows")
    )
    return g.select("incident_id", *[F.col(f"_v.{c}").alias(c) for c in TYPED_COLUMNS if c != "incident_id"], "n_rows")


# What decides between versions of an incident, each greatest first and NULL lowest.
VERSION_ORDER = ("end_time", "start_time", "road_inc", "direction", "description", "weather_raw")


def newest_versions(incidents: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One row per incident_id: the version with the greatest end time, then start time and texts, then the columns ``also``.

    The other columns follow from these.  Versions combine map-side, so an incident
    that is repeated very often costs no more than others.
    """
    order = [*VERSION_ORDER, *also]
    rest = [name for name in incidents.columns if name not in ("incident_id", *order)]
    newest = F.max_by(F.struct(*order, *rest), F.struct(*order)).alias("_v")
    return incidents.groupBy("incident_id").agg(newest).select(*[F.col(name) if name == "incident_id" else F.col(f"_v.{name}") for name in incidents.columns])


def secondary_incidents(history: DataFrame) -> DataFrame:
    """Incidents that began while an earlier collision on the same road was still open.

    history: one row per incident_id, enriched.  Roads are the same if their keys
    are; incidents without both times in order, or without a road key, do not count.
    Collisions are laid out over the hours they were open in, so an incident meets
    only those of its road and hour, and a busy road is split by time.
    """
    timed = history.withColumn("road_key", road_key("road_inc")).where("end_time > start_time AND road_key <> ''")
    hour = lambda moment: F.date_trunc("hour", moment)
    hours_open = F.explode(F.sequence(hour("start_time"), hour("end_time"), F.expr("INTERVAL 1 HOUR"))).alias("_hour")
    collisions = timed.where("incident_category = 'Collision'").select("road_key", hours_open, F.col("incident_id").alias("primary_id"), F.col("start_time").alias("_start"), F.col("end_time").alias("_end"))
    begun = timed.select("incident_id", "road_key", "start_time", "incident_category", hour("start_time").alias("_hour"))
    open_then = begun.join(collisions, ["road_key", "_hour"]).where("_start < start_time AND start_time < _end")
    # Minutes since the collision began; the least, then the smallest id, is the primary one.
    minutes = ((F.unix_seconds("start_time") - F.unix_seconds("_start")) / 60).cast("long").alias("minutes_after")
    found = open_then.groupBy("incident_id", "road_key", "start_time", "incident_category").agg(F.min(F.struct(minutes, "primary_id")).alias("_p"), F.count("*").alias("open_collisions"))
    return found.select("incident_id", "road_key", "start_time", "incident_category", "_p.primary_id", "_p.minutes_after", "open_collisions")


def open_incidents_peak(raw: DataFrame) -> DataFrame:
    """Per county: incidents, the most that were open at once, when that was first so and for how many minutes in all.

    Rows of a county with the same incident_id are one incident, open from its
    earliest start until just before its latest end; rows without both times,
    or that do not end after they start, do not count.  Running totals are taken
    over days first and then within each day, so no task holds a whole county.
    """
    timed = raw.select("county", "incident_id", parse_incident_time("start_time").alias("start"), parse_incident_time("end_time").alias("end"))
    incidents = timed.where("end > start").groupBy("county", "incident_id").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    changes = incidents.select(
        "county",
        F.inline(F.array(
            F.struct(F.col("start").alias("moment"), F.lit(1).alias("change"), F.lit(1).alias("begun")),
            F.struct(F.col("end").alias("moment"), F.lit(-1).alias("change"), F.lit(0).alias("begun")),
        )),
    )
    moments = changes.groupBy("county", "moment").agg(F.sum("change").alias("change"), F.sum("begun").alias("begun")).withColumn("day", F.to_date("moment"))

    by_day = Window.partitionBy("county").orderBy("day")
    days = moments.groupBy("county", "day").agg(F.sum("change").alias("change"), F.min("moment").alias("first")).select(
        F.col("county").alias("_county"),
        F.col("day").alias("_day"),
        (F.sum("change").over(by_day) - F.col("change")).alias("before"),
        F.lead("first").over(by_day).alias("next_day"),
    )
    in_day = Window.partitionBy("county", "day").orderBy("moment")
    levels = moments.join(days, F.col("county").eqNullSafe(F.col("_county")) & (F.col("day") == F.col("_day"))).select(
        "county",
        "moment",
        "begun",
        (F.col("before") + F.sum("change").over(in_day)).alias("open"),
        F.coalesce(F.lead("moment").over(in_day), "next_day").alias("until"),
    )
    minutes = ((F.unix_seconds("until") - F.unix_seconds("moment")) / 60).cast("long")
    per_level = levels.groupBy("county", "open").agg(F.sum("begun").alias("begun"), F.min("moment").alias("since"), F.sum(minutes).alias("minutes"))
    peaks = per_level.groupBy("county").agg(F.sum("begun").alias("incidents"), F.max(F.struct("open", "since", "minutes")).alias("peak"))
    return peaks.select("county", "incidents", F.col("peak.open").alias("peak_open"), F.col("peak.since").alias("peak_start"), F.col("peak.minutes").alias("peak_minutes"))
