"""Whole jobs that store named tables: history build, risk view, end-to-end run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadcast.functions.keys import MIN_ROAD_KEY_LENGTH
from roadcast.functions.scoring import DEFAULT_RULES, RiskRules
from roadcast.operators.incidents import enrich_incidents, enrich_with_rules, road_priors, type_incidents
from roadcast.operators.text_models import TextModel, risk_alerts
from roadcast.session import configure_session
from roadcast.sources.fetch import fetch_current_weather, with_response_ids
from roadcast.sources.landing import write_landing
from roadcast.sources.readings import flatten_responses
from roadcast.sources.tables import TableStore, load_incident_csv
from roadcast.streaming.ingest import drain, ingest_readings

RAW_TABLE = "incidents_raw"
TYPED_TABLE = "incidents_typed"
ENRICHED_TABLE = "incidents_enriched"
PRIORS_TABLE = "road_priors"
READINGS_TABLE = "weather_live"
RISK_VIEW = "corridor_risk_view"


@dataclass(frozen=True)
class TableNames:
    """Names of the stored layers, the readings table and the risk view."""

    raw: str = RAW_TABLE
    typed: str = TYPED_TABLE
    enriched: str = ENRICHED_TABLE
    priors: str = PRIORS_TABLE
    readings: str = READINGS_TABLE
    risk_view: str = RISK_VIEW


@dataclass
class HistoryBuild:
    """Stored history tables and the row count reported after each load."""

    raw: DataFrame
    typed: DataFrame
    enriched: DataFrame
    priors: DataFrame
    row_counts: dict[str, int] = field(default_factory=dict)


def build_incident_history(
    spark: SparkSession,
    csv_path: str,
    store: TableStore,
    enrich=None,
    rules_fallback: bool = False,
    names: TableNames = TableNames(),
) -> HistoryBuild:
    """Incident CSV to raw, typed, enriched and road-priors tables.

    Each table is replaced on every run, so a rerun over the same file gives
    the same tables.  The typed table is stored apart from the raw one (a
    table is never overwritten while it is read); each layer is built from
    the stored layer before it and its row count is reported.

    ``enrich`` swaps the enrichment backend (see ``enrich_incidents``).
    ``rules_fallback`` stores the fallback shape instead: every typed row and
    column plus the keyword category, replacing the enriched table's columns.
    """
    configure_session(spark)
    raw, n_raw = load_incident_csv(spark, csv_path, store, names.raw)
    typed = store.overwrite(type_incidents(raw), names.typed)
    if rules_fallback:
        layer = enrich_with_rules(typed)
    else:
        layer = enrich_incidents(typed) if enrich is None else enrich_incidents(typed, enrich)
    enriched = store.overwrite(layer, names.enriched)
    priors = store.overwrite(road_priors(enriched), names.priors)
    counts = {"raw": n_raw, "typed": typed.count(), "enriched": enriched.count(), "priors": priors.count()}
    return HistoryBuild(raw, typed, enriched, priors, counts)


def _score_sql(rules: RiskRules) -> str:
    bands = " ".join(f"WHEN weather_code IN ({', '.join(map(str, codes))}) THEN {pts}" for pts, codes in rules.code_bands)
    return (
        f"CAST(least({rules.score_cap}, least({rules.history_cap}, floor(coalesce(incident_count, 0) / {rules.incidents_per_point}))"
        f" + CASE {bands} ELSE 0 END"
        f" + CASE WHEN wind_kmh > {rules.wind_limit_kmh} THEN {rules.wind_points} ELSE 0 END"
        f" + CASE WHEN precip_mm > {rules.precip_limit_mm} THEN {rules.precip_points} ELSE 0 END"
        f" + CASE WHEN temp_c < {rules.frost_limit_c} THEN {rules.frost_points} ELSE 0 END) AS INT)"
    )


def corridor_risk_sql(readings_table: str, priors_table: str, min_len: int = MIN_ROAD_KEY_LENGTH, rules: RiskRules = DEFAULT_RULES) -> str:
    """Spark SQL of corridor risk over stored readings and priors tables.

    Same rules as ``roadcast.operators.risk.corridor_risk``: newest reading
    per corridor by ``max(struct(...))``, road containment as an equi-join on
    parts of the corridor key, most specific road first.
    """
    return f"""
WITH latest AS (
  SELECT corridor, n.ts, n.temp_c, n.precip_mm, n.wind_kmh, n.weather_code
  FROM (
    SELECT corridor, max(struct(ts, temp_c, precip_mm, wind_kmh, weather_code, lat, lon)) AS n
    FROM {readings_table} WHERE corridor IS NOT NULL GROUP BY corridor
  )
),
keyed AS (
  SELECT l.*, at FROM (
    SELECT *, regexp_replace(upper(corridor), '[^A-Z0-9]', '') AS corridor_key FROM latest
  ) l LATERAL VIEW explode(CASE WHEN length(corridor_key) >= {min_len} THEN sequence(1, length(corridor_key) - {min_len} + 1) END) s AS at
),
prior_keys AS (
  SELECT road, incident_count, avg_duration_min, regexp_replace(upper(road), '[^A-Z0-9]', '') AS road_key
  FROM {priors_table}
),
ranked AS (
  SELECT k.corridor, p.road, k.ts, k.temp_c, k.precip_mm, k.wind_kmh, k.weather_code,
    p.incident_count, p.avg_duration_min,
    row_number() OVER (PARTITION BY k.corridor ORDER BY length(p.road) DESC, p.incident_count DESC, p.road ASC) AS match_rank
  FROM keyed k JOIN prior_keys p ON substring(k.corridor_key, k.at, {min_len}) = substring(p.road_key, 1, {min_len})
    AND position(p.road_key, k.corridor_key) = k.at AND length(p.road_key) >= {min_len}
)
SELECT corridor, road, ts, temp_c, precip_mm, wind_kmh, weather_code, incident_count, avg_duration_min,
  {_score_sql(rules)} AS risk_score
FROM ranked WHERE match_rank = 1"""


def define_corridor_risk_view(spark: SparkSession, store: TableStore, names: TableNames = TableNames(), rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Name the corridor risk over the stored readings and priors tables, scored by the given rules.

    The view stores its SQL, so every read reflects readings appended since,
    without redefining it.
    """
    store.ensure_schema(spark)
    sql = corridor_risk_sql(store.name(names.readings), store.name(names.priors), rules=rules)
    spark.sql(f"CREATE OR REPLACE VIEW {store.name(names.risk_view)} AS {sql}")
    return spark.table(store.name(names.risk_view))


@dataclass
class RiskRun:
    history: HistoryBuild
    readings: DataFrame
    risk_view: DataFrame
    alerts: DataFrame


def run_traffic_risk(
    spark: SparkSession,
    csv_path: str,
    landing_dir: str,
    store: TableStore,
    checkpoint: str,
    generator: TextModel | None = None,
    k: int = 8,
    names: TableNames = TableNames(),
    enrich=None,
) -> RiskRun:
    """Whole job: history tables, readings drained from the landing folder, risk view and alerts.

    A rerun over the same inputs replaces the history tables with equal ones
    and, on the same checkpoint, adds no readings.  Alerts are generated for
    the ``k`` riskiest corridors only.  ``enrich`` swaps the enrichment backend
    (see ``enrich_incidents``).
    """
    history = build_incident_history(spark, csv_path, store, enrich, names=names)
    drain(ingest_readings(spark, landing_dir, store, checkpoint, names.readings))
    spark.catalog.refreshTable(store.name(names.readings))
    readings = store.read(spark, names.readings)
    view = define_corridor_risk_view(spark, store, names)
    alerts = risk_alerts(view, generator, k)
    if generator is not None:
        alerts = store.overwrite(alerts, "risk_alerts")
    return RiskRun(history, readings, view, alerts)


@dataclass
class PollResult:
    poll_id: str
    responses: DataFrame
    readings: DataFrame


def poll_once(
    spark: SparkSession,
    locations: DataFrame,
    landing_dir: str,
    store: TableStore,
    transport=None,
    timeout: float = 8.0,
    parallelism: int | None = None,
    responses_table: str = "weather_responses",
) -> PollResult:
    """One polling cycle: request every location, keep the response log, land the readings.

    The cycle's responses are tagged with a new ``poll_id`` and appended to
    the stored response log (partitioned by poll_id) before anything reads
    them, so a recomputation (a lost executor, a second action) never sends
    the requests again.  Failed requests stay in the log with their error and
    give no reading; the cycle's readings are appended to the landing folder
    as new JSON-lines files for the stream to pick up.  Scheduling cycles is
    left to the caller's scheduler.
    """
    configure_session(spark)
    poll_id = uuid.uuid4().hex
    fetched = with_response_ids(fetch_current_weather(locations, transport, timeout, parallelism))
    store.ensure_schema(spark)
    (
        fetched.withColumn("poll_id", F.lit(poll_id))
        .write.format(store.format)
        .mode("append")
        .partitionBy("poll_id")
        .option("path", store.path(responses_table))
        .saveAsTable(store.name(responses_table))
    )
    responses = store.read(spark, responses_table).where(F.col("poll_id") == poll_id).drop("poll_id")
    readings = flatten_responses(responses)
    write_landing(readings, landing_dir)
    return PollResult(poll_id, responses, readings)
