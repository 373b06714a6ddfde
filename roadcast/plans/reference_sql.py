"""DuckDB SQL stating what the batch datasets return.

Each ``*_SQL`` constant is a complete query over the input tables registered
as views under their names (``incident_reports``, ``incident_labels``,
``corridors``, ``reading_lines``, ``weather_responses``).  The test suite runs
them in DuckDB and compares with the Spark datasets of the same name; they
are written independently of the Spark code, from the rules in the
docstrings.

DuckDB differs from Spark in a few places the SQL works around: Sunday is
0 (add 1), ``regexp_replace`` replaces the first match unless given ``'g'``,
``concat`` skips NULLs (use ``||``), and means are rounded with integer
arithmetic to stay exact.
"""

from __future__ import annotations

# Landed lines parsed with the fixed reading schema (JSON reader rules).
_READINGS = """
readings AS (
  SELECT landed_file, line_no,
    CASE WHEN ok THEN json_extract_string(line, '$.ts') END AS ts,
    CASE WHEN ok THEN json_extract_string(line, '$.corridor') END AS corridor,
    CASE WHEN ok AND json_type(line, '$.lat') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(json_extract(line, '$.lat') AS DOUBLE) END AS lat,
    CASE WHEN ok AND json_type(line, '$.lon') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(json_extract(line, '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN ok AND json_type(line, '$.temp_c') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(json_extract(line, '$.temp_c') AS DOUBLE) END AS temp_c,
    CASE WHEN ok AND json_type(line, '$.precip_mm') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(json_extract(line, '$.precip_mm') AS DOUBLE) END AS precip_mm,
    CASE WHEN ok AND json_type(line, '$.wind_kmh') IN ('DOUBLE','UBIGINT','BIGINT') THEN CAST(json_extract(line, '$.wind_kmh') AS DOUBLE) END AS wind_kmh,
    CASE WHEN ok AND json_type(line, '$.weather_code') IN ('UBIGINT','BIGINT') THEN TRY_CAST(json_extract_string(line, '$.weather_code') AS INTEGER) END AS weather_code
  FROM (SELECT landed_file, line_no, j AS line, coalesce(json_type(j) = 'OBJECT', false) AS ok
        FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS j FROM reading_lines))
)"""

_TIME_SHAPE = "'[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}'"


def _parse_time(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, {_TIME_SHAPE}) THEN try_strptime({c}, '%-m/%-d/%Y %-H:%M') END"


_TYPED = f"""
typed0 AS (
  SELECT incident_id, n_tmc, direction, road_inc, road_tmc,
    {_parse_time('start_time')} AS start_time,
    {_parse_time('end_time')} AS end_time,
    description, weather
  FROM incident_reports
),
typed AS (
  SELECT *, (epoch(end_time) - epoch(start_time)) / 60.0 AS duration_min,
    CAST(hour(start_time) AS INTEGER) AS hour, CAST(dayofweek(start_time) + 1 AS INTEGER) AS dow
  FROM typed0
)"""


def _rule(c: str) -> str:
    d = f"lower({c})"
    return (
        f"CASE WHEN contains({d}, 'collision') OR contains({d}, 'crash') THEN 'Collision' "
        f"WHEN contains({d}, 'disabled') OR contains({d}, 'stalled') THEN 'Disabled Vehicle' "
        f"WHEN contains({d}, 'roadwork') OR contains({d}, 'construction') THEN 'Roadwork' "
        f"WHEN contains({d}, 'debris') THEN 'Debris' "
        f"WHEN contains({d}, 'weather') OR contains({d}, 'ice') OR contains({d}, 'snow') OR contains({d}, 'fog') THEN 'Weather Event' "
        "ELSE 'Other' END"
    )


def _mean_1dp(s: str, n: str) -> str:
    return f"CASE WHEN {n} > 0 THEN sign({s}) * ((abs({s}) * 20 + {n}) // (2 * {n})) / 10.0 END"


_ENRICHED = f"""
enriched AS (
  SELECT incident_id, road_inc, direction, start_time, end_time, duration_min, hour, description,
    weather AS weather_raw, {_rule('description')} AS incident_category
  FROM typed WHERE description IS NOT NULL
)"""

_PRIORS = f"""
hour_counts AS (
  SELECT upper(road_inc) AS road, hour, count(*) AS c FROM enriched
  WHERE road_inc IS NOT NULL AND hour IS NOT NULL GROUP BY 1, 2
),
modes AS (
  SELECT road, hour AS busiest_hour FROM (
    SELECT *, row_number() OVER (PARTITION BY road ORDER BY c DESC, hour ASC) AS rn FROM hour_counts) WHERE rn = 1
),
prior_base AS (
  SELECT upper(road_inc) AS road, count(*) AS incident_count,
    CAST(sum(duration_min) AS BIGINT) AS s, count(duration_min) AS n,
    list_sort(list_distinct(list(incident_category))) AS observed_categories
  FROM enriched WHERE road_inc IS NOT NULL GROUP BY 1 HAVING count(*) >= 5
),
priors AS (
  SELECT b.road, b.incident_count, {_mean_1dp('b.s', 'b.n')} AS avg_duration_min,
    m.busiest_hour, b.observed_categories
  FROM prior_base b LEFT JOIN modes m USING (road)
)"""


def _matches(names: str) -> str:
    return f"""
corr_keys AS (SELECT corridor, regexp_replace(upper(corridor), '[^A-Z0-9]', '', 'g') AS corridor_key FROM {names}),
prior_keys AS (SELECT *, regexp_replace(upper(road), '[^A-Z0-9]', '', 'g') AS road_key FROM priors),
pairs AS (
  SELECT c.corridor, c.corridor_key, p.* FROM corr_keys c JOIN prior_keys p
  ON length(p.road_key) >= 3 AND contains(c.corridor_key, p.road_key)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY corridor ORDER BY length(road) DESC, incident_count DESC, road ASC) AS match_rank
  FROM pairs
),
best AS (SELECT * FROM ranked WHERE match_rank = 1)"""


_LATEST = """
latest AS (
  SELECT ts, corridor, lat, lon, temp_c, precip_mm, wind_kmh, weather_code FROM (
    SELECT *, row_number() OVER (PARTITION BY corridor ORDER BY ts DESC NULLS LAST, temp_c DESC NULLS LAST,
      precip_mm DESC NULLS LAST, wind_kmh DESC NULLS LAST, weather_code DESC NULLS LAST,
      lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
    FROM readings WHERE corridor IS NOT NULL) WHERE rn = 1
)"""


def _score(count: str) -> str:
    return f"""least(100, least(40, coalesce({count}, 0) // 50)
      + CASE WHEN weather_code IN (95, 96, 99) THEN 40
             WHEN weather_code IN (65, 75, 82, 86) THEN 30
             WHEN weather_code IN (45, 48) THEN 25
             WHEN weather_code IN (63, 73, 81, 85) THEN 20
             WHEN weather_code IN (51, 53, 55, 61, 71, 80) THEN 10 ELSE 0 END
      + CASE WHEN wind_kmh > 40 THEN 10 ELSE 0 END
      + CASE WHEN precip_mm > 5 THEN 10 ELSE 0 END
      + CASE WHEN temp_c < 0 THEN 10 ELSE 0 END)"""


_RISK = f"""
risk AS (
  SELECT l.corridor, b.road, l.ts, l.temp_c, l.precip_mm, l.wind_kmh, l.weather_code,
    b.incident_count, b.avg_duration_min, CAST({_score('b.incident_count')} AS INTEGER) AS risk_score
  FROM latest l JOIN best b USING (corridor)
)"""

_RISK_CHAIN = ",".join([_READINGS, _TYPED, _ENRICHED, _PRIORS, _LATEST, _matches("latest"), _RISK])


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


INCIDENTS_TYPED_SQL = _with(_TYPED) + "SELECT * FROM typed"

INCIDENTS_ENRICHED_RULES_SQL = _with(_TYPED) + f"SELECT *, {_rule('description')} AS incident_category FROM typed"

KEYWORD_CLASSIFY_SQL = f"SELECT description, {_rule('description')} AS incident_category FROM (SELECT DISTINCT description FROM incident_reports)"

ROAD_PRIORS_SQL = _with(_TYPED, _ENRICHED, _PRIORS) + "SELECT * FROM priors"

CATEGORY_SUMMARY_SQL = _with(_TYPED, _ENRICHED) + f"""
SELECT incident_category, count(*) AS n,
  {_mean_1dp('CAST(sum(duration_min) AS BIGINT)', 'count(duration_min)')} AS avg_duration_min
FROM enriched GROUP BY 1"""

CATEGORY_SHARE_SQL = _with(_TYPED, _ENRICHED) + """
SELECT incident_category, count(*) AS n, count(*) / (SELECT count(*) FROM enriched) AS share
FROM enriched GROUP BY 1"""

HOUR_HISTOGRAM_SQL = _with(_TYPED, _ENRICHED) + "SELECT hour, count(*) AS n FROM enriched WHERE hour IS NOT NULL GROUP BY 1"

WEEKDAY_HOUR_HISTOGRAM_SQL = _with(_TYPED) + """
SELECT dow, hour, count(*) AS n FROM typed
WHERE description IS NOT NULL AND start_time IS NOT NULL GROUP BY 1, 2"""

DURATION_BY_WEATHER_RAW_SQL = _with(_TYPED, _ENRICHED) + f"""
SELECT weather_raw, count(*) AS n, count(duration_min) AS n_with_duration,
  {_mean_1dp('CAST(sum(duration_min) AS BIGINT)', 'count(duration_min)')} AS avg_duration_min
FROM enriched GROUP BY 1"""

ROAD_CATEGORY_COUNTS_SQL = _with(_TYPED, _ENRICHED) + """
SELECT upper(road_inc) AS road, incident_category, count(*) AS n
FROM enriched WHERE road_inc IS NOT NULL GROUP BY 1, 2"""

TOP_COLLISION_ROADS_SQL = _with(_TYPED, _ENRICHED) + """
SELECT road, collisions, CAST(row_number() OVER (ORDER BY collisions DESC, road ASC) AS INTEGER) AS rank FROM (
  SELECT upper(road_inc) AS road, count(*) AS collisions FROM enriched
  WHERE incident_category = 'Collision' AND road_inc IS NOT NULL GROUP BY 1)
QUALIFY rank <= 10"""

INCIDENT_PARSE_FAILURES_SQL = f"""
SELECT incident_id, start_time, end_time,
  (start_time IS NOT NULL AND ({_parse_time('start_time')}) IS NULL) AS bad_start,
  (end_time IS NOT NULL AND ({_parse_time('end_time')}) IS NULL) AS bad_end
FROM incident_reports
WHERE (start_time IS NOT NULL AND ({_parse_time('start_time')}) IS NULL)
   OR (end_time IS NOT NULL AND ({_parse_time('end_time')}) IS NULL)"""

INCIDENT_ID_CONFLICTS_SQL = """
SELECT incident_id, count(*) AS n_rows,
  count(DISTINCT (incident_id, n_tmc, direction, road_inc, road_tmc, start_time, end_time, description, weather, county)) AS n_versions
FROM incident_reports GROUP BY 1 HAVING count(*) >= 2"""

RULE_LABEL_AGREEMENT_SQL = f"""
WITH latest_label AS (
  SELECT incident_id, category FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reviewed_at DESC, category ASC) AS rn
    FROM incident_labels) WHERE rn = 1
),
rows AS (
  SELECT l.category, {_rule('r.description')} AS rule_category
  FROM incident_reports r JOIN latest_label l USING (incident_id)
)
SELECT category, count(*) AS n, count(*) FILTER (WHERE rule_category = category) AS n_agree,
  count(*) FILTER (WHERE rule_category = category) / count(*) AS agreement
FROM rows GROUP BY 1"""

KEY_NORMALISE_SQL = """
SELECT road_inc, regexp_replace(upper(road_inc), '[^A-Z0-9]', '', 'g') AS road_key
FROM (SELECT DISTINCT road_inc FROM incident_reports WHERE road_inc IS NOT NULL)"""

ROAD_NAME_VARIANTS_SQL = """
WITH k AS (
  SELECT road_inc, regexp_replace(upper(road_inc), '[^A-Z0-9]', '', 'g') AS road_key
  FROM incident_reports WHERE road_inc IS NOT NULL
)
SELECT road_key, list_sort(list_distinct(list(road_inc))) AS variants, count(*) AS n_rows
FROM k GROUP BY 1 HAVING count(DISTINCT road_inc) >= 2"""

_CORRIDOR_MATCH_CHAIN = ",".join([_TYPED, _ENRICHED, _PRIORS, _matches("corridors")])

CONTAINMENT_JOIN_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + "\nSELECT corridor, road, corridor_key, road_key FROM pairs"

RANK_MATCHES_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + "\nSELECT corridor, road, incident_count, CAST(match_rank AS INTEGER) AS match_rank FROM ranked"

BEST_ROAD_MATCH_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + "\nSELECT corridor, road, incident_count, avg_duration_min, busiest_hour FROM best"

BEST_ROAD_MATCH_KEEP_UNMATCHED_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + """
SELECT c.corridor, b.road, b.incident_count, b.avg_duration_min, b.busiest_hour
FROM corridors c LEFT JOIN best b USING (corridor)"""

CORRIDOR_CATEGORY_PROFILE_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + """
SELECT b.corridor, b.road, e.incident_category, count(*) AS n
FROM best b JOIN enriched e ON upper(e.road_inc) = b.road
GROUP BY 1, 2, 3"""

LATEST_PER_CORRIDOR_SQL = _with(_READINGS, _LATEST) + "SELECT * FROM latest"

WEATHER_SEVERITY_POINTS_SQL = _with(_READINGS) + """
SELECT landed_file, line_no, weather_code,
  CASE WHEN weather_code IN (95, 96, 99) THEN 40 WHEN weather_code IN (65, 75, 82, 86) THEN 30
       WHEN weather_code IN (45, 48) THEN 25 WHEN weather_code IN (63, 73, 81, 85) THEN 20
       WHEN weather_code IN (51, 53, 55, 61, 71, 80) THEN 10 ELSE 0 END AS points
FROM readings"""

THRESHOLD_POINTS_SQL = _with(_READINGS) + """
SELECT landed_file, line_no, temp_c, precip_mm, wind_kmh,
  (CASE WHEN wind_kmh > 40 THEN 10 ELSE 0 END + CASE WHEN precip_mm > 5 THEN 10 ELSE 0 END
   + CASE WHEN temp_c < 0 THEN 10 ELSE 0 END) AS points
FROM readings"""

NEWEST_READINGS_SQL = _with(_READINGS) + """
SELECT landed_file, line_no, ts, corridor, lat, lon, temp_c, precip_mm, wind_kmh, weather_code
FROM readings WHERE ts IS NOT NULL ORDER BY ts DESC, landed_file ASC, line_no ASC LIMIT 10"""

CORRIDOR_READING_SUMMARY_SQL = _with(_READINGS) + """
SELECT corridor, count(*) AS n_readings, min(ts) AS first_ts, max(ts) AS last_ts,
  avg(temp_c) AS avg_temp_c, avg(precip_mm) AS avg_precip_mm, avg(wind_kmh) AS avg_wind_kmh
FROM readings WHERE corridor IS NOT NULL GROUP BY 1"""

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?'"
_TIMED = f"""
timed AS (
  SELECT *, CASE WHEN regexp_full_match(ts, {_ISO}) THEN TRY_CAST(replace(ts, 'T', ' ') AS TIMESTAMP) END AS t
  FROM readings
)"""

PRECIP_TIMESERIES_SQL = _with(_READINGS, _TIMED) + """
SELECT corridor, date_trunc('hour', t) AS bucket_start, avg(precip_mm) AS avg_precip_mm, count(*) AS n
FROM timed WHERE corridor IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2"""

READING_DUPLICATES_SQL = _with(_READINGS) + """
SELECT corridor, ts, count(*) AS n_lines,
  count(DISTINCT (lat, lon, temp_c, precip_mm, wind_kmh, weather_code)) AS n_versions
FROM readings WHERE corridor IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

LATE_READINGS_SQL = _with(_READINGS) + """,
keyed AS (SELECT * FROM readings WHERE corridor IS NOT NULL AND ts IS NOT NULL),
per_file AS (SELECT corridor, landed_file, max(ts) AS m FROM keyed GROUP BY 1, 2),
before AS (
  SELECT corridor, landed_file,
    max(m) OVER (PARTITION BY corridor ORDER BY landed_file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM per_file
)
SELECT k.landed_file, k.line_no, k.corridor, k.ts, b.newest_before
FROM keyed k JOIN before b USING (corridor, landed_file) WHERE k.ts < b.newest_before"""

LANDING_LINE_REJECTS_SQL = """
WITH p0 AS (SELECT landed_file, line_no, CASE WHEN json_valid(line) THEN line END AS line FROM reading_lines),
p AS (SELECT landed_file, line_no, line, coalesce(json_type(line) = 'OBJECT', false) AS ok FROM p0),
f AS (
  SELECT landed_file, line_no, ok,
    CASE WHEN ok THEN json_extract_string(line, '$.ts') END AS ts,
    CASE WHEN ok THEN json_extract_string(line, '$.corridor') END AS corridor,
    CASE WHEN ok THEN json_type(line, '$.weather_code') END AS code_type
  FROM p
),
r AS (
  SELECT landed_file, line_no,
    CASE WHEN NOT ok THEN 'malformed'
         WHEN ts IS NULL THEN 'missing_ts'
         WHEN corridor IS NULL OR corridor NOT IN (SELECT corridor FROM corridors) THEN 'unknown_corridor'
         WHEN code_type IS NOT NULL AND code_type <> 'NULL' AND code_type NOT IN ('UBIGINT', 'BIGINT') THEN 'bad_code'
    END AS reason
  FROM f
)
SELECT * FROM r WHERE reason IS NOT NULL"""

STALE_CORRIDORS_SQL = _with(_READINGS, _TIMED) + """,
now_t AS (SELECT max(t) AS now FROM timed WHERE t IS NOT NULL),
newest AS (SELECT corridor, max(t) AS latest_ts FROM timed WHERE t IS NOT NULL AND corridor IS NOT NULL GROUP BY 1)
SELECT c.corridor, n.latest_ts, (epoch_us(now) - epoch_us(n.latest_ts)) / 60000000.0 AS age_minutes
FROM corridors c LEFT JOIN newest n USING (corridor), now_t
WHERE n.latest_ts IS NULL OR n.latest_ts < now - INTERVAL 1 HOUR"""

_FLAT = """
flat0 AS (SELECT response_id, fetched_at AS ts, corridor, lat, lon, CASE WHEN json_valid(body) THEN body END AS body FROM weather_responses),
flat1 AS (SELECT *, CASE WHEN json_type(body) = 'OBJECT' THEN body END AS obj FROM flat0),
flat AS (
  SELECT response_id, ts, corridor, lat, lon, obj AS body,
    coalesce(json_type(obj, '$.current') = 'OBJECT', false) AS usable_body
  FROM flat1
)"""


def _num(field: str) -> str:
    return (
        f"CASE WHEN json_type(body, '$.current.{field}') IN ('DOUBLE','UBIGINT','BIGINT') "
        f"THEN CAST(json_extract(body, '$.current.{field}') AS DOUBLE) END"
    )


READINGS_FLATTEN_SQL = _with(_FLAT) + f"""
SELECT response_id, ts, corridor, lat, lon,
  {_num('temperature_2m')} AS temp_c,
  coalesce({_num('precipitation')}, 0.0) AS precip_mm,
  coalesce({_num('wind_speed_10m')}, 0.0) AS wind_kmh,
  CASE WHEN json_type(body, '$.current.weather_code') IS NULL THEN 0
       WHEN json_type(body, '$.current.weather_code') IN ('UBIGINT','BIGINT')
         THEN TRY_CAST(json_extract_string(body, '$.current.weather_code') AS INTEGER) END AS weather_code
FROM flat WHERE usable_body"""

FETCH_FAILURE_SUMMARY_SQL = _with(_FLAT) + """,
o AS (
  SELECT f.corridor, CASE WHEN w.status IS NULL THEN 'timeout' WHEN w.status <> 200 THEN 'http_error'
    WHEN f.usable_body THEN 'usable' ELSE 'unusable' END AS outcome
  FROM flat f JOIN weather_responses w USING (response_id)
)
SELECT corridor, count(*) AS attempts,
  count(*) FILTER (WHERE outcome = 'timeout') AS timeouts,
  count(*) FILTER (WHERE outcome = 'http_error') AS http_errors,
  count(*) FILTER (WHERE outcome = 'unusable') AS unusable,
  count(*) FILTER (WHERE outcome = 'usable') AS usable
FROM o GROUP BY 1"""

CORRIDOR_RISK_SQL = "WITH " + _RISK_CHAIN + "\nSELECT * FROM risk"

CORRIDOR_RISK_KEEP_UNMATCHED_SQL = "WITH " + _RISK_CHAIN + f"""
SELECT l.corridor, b.road, l.ts, l.temp_c, l.precip_mm, l.wind_kmh, l.weather_code,
  b.incident_count, b.avg_duration_min, CAST({_score('b.incident_count')} AS INTEGER) AS risk_score
FROM latest l LEFT JOIN best b USING (corridor)"""

READING_RISK_SCORES_SQL = (
    "WITH "
    + ",".join([_READINGS, _TYPED, _ENRICHED, _PRIORS, "names AS (SELECT DISTINCT corridor FROM readings WHERE corridor IS NOT NULL)", _matches("names")])
    + f"""
SELECT r.landed_file, r.line_no, r.corridor, b.road, CAST({_score('b.incident_count')} AS INTEGER) AS risk_score
FROM readings r JOIN best b USING (corridor)"""
)

_HOURLY_CHAIN = (
    "WITH "
    + ",".join(
        [
            _READINGS,
            _TIMED,
            _TYPED,
            _ENRICHED,
            _PRIORS,
            """
per_hour AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', t) AS hour_start, row_number() OVER (PARTITION BY corridor, date_trunc('hour', t)
      ORDER BY ts DESC NULLS LAST, temp_c DESC NULLS LAST, precip_mm DESC NULLS LAST, wind_kmh DESC NULLS LAST,
      weather_code DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
    FROM timed WHERE corridor IS NOT NULL AND t IS NOT NULL) WHERE rn = 1
),
names AS (SELECT DISTINCT corridor FROM per_hour)""",
            _matches("names"),
            f"""
hourly AS (
  SELECT h.corridor, h.hour_start, b.road, h.ts, CAST({_score('b.incident_count')} AS INTEGER) AS risk_score
  FROM per_hour h JOIN best b USING (corridor)
)""",
        ]
    )
)

HOURLY_RISK_HISTORY_SQL = _HOURLY_CHAIN + "\nSELECT * FROM hourly"

_REFRESH_CHAIN = (
    "WITH "
    + ",".join(
        [
            _READINGS,
            _TYPED,
            _ENRICHED,
            _PRIORS,
            "names AS (SELECT DISTINCT corridor FROM readings WHERE corridor IS NOT NULL)",
            _matches("names"),
            """
per_file AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY landed_file, corridor
      ORDER BY ts DESC NULLS LAST, temp_c DESC NULLS LAST, precip_mm DESC NULLS LAST, wind_kmh DESC NULLS LAST,
      weather_code DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
    FROM readings WHERE corridor IS NOT NULL) WHERE rn = 1
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY corridor
      ORDER BY ts DESC NULLS LAST, temp_c DESC NULLS LAST, precip_mm DESC NULLS LAST, wind_kmh DESC NULLS LAST,
      weather_code DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST, landed_file ASC) AS pos
  FROM per_file
),
fresh AS (
  SELECT o.* FROM ordered o
  WHERE NOT EXISTS (
    SELECT 1 FROM ordered e WHERE e.corridor = o.corridor AND e.landed_file < o.landed_file
      AND (e.pos < o.pos OR (e.ts IS NOT DISTINCT FROM o.ts AND e.temp_c IS NOT DISTINCT FROM o.temp_c
        AND e.precip_mm IS NOT DISTINCT FROM o.precip_mm AND e.wind_kmh IS NOT DISTINCT FROM o.wind_kmh
        AND e.weather_code IS NOT DISTINCT FROM o.weather_code AND e.lat IS NOT DISTINCT FROM o.lat
        AND e.lon IS NOT DISTINCT FROM o.lon)))
)""",
        ]
    )
    + f""",
refreshed AS (
  SELECT f.landed_file, f.corridor, b.road, f.ts, f.precip_mm, f.wind_kmh, f.weather_code, b.incident_count,
    CAST({_score('b.incident_count')} AS INTEGER) AS risk_score
  FROM fresh f JOIN best b USING (corridor)
)"""
)

RISK_PER_REFRESH_SQL = _REFRESH_CHAIN + "\nSELECT landed_file, corridor, road, ts, risk_score FROM refreshed"

CORRIDOR_ALERT_HISTORY_SQL = _REFRESH_CHAIN + """
SELECT landed_file, corridor, road, ts, risk_score,
  'You are a local traffic operations analyst. In one sentence, explain the risk for ' || corridor
  || ' given risk score ' || CAST(risk_score AS VARCHAR) || '/100, '
  || CAST(precip_mm AS VARCHAR) || 'mm precip, ' || CAST(wind_kmh AS VARCHAR) || 'km/h wind, weather code '
  || CAST(weather_code AS VARCHAR) || ', and ' || CAST(coalesce(incident_count, 0) AS VARCHAR)
  || ' historical incidents on this corridor.' AS prompt
FROM refreshed"""



RISK_LEADERBOARD_SQL = "WITH " + _RISK_CHAIN + """
SELECT corridor, road, risk_score, weather_code, temp_c, precip_mm, wind_kmh, incident_count,
  CAST(row_number() OVER (ORDER BY risk_score DESC, corridor ASC) AS INTEGER) AS rank
FROM risk"""

TOP_RISK_CORRIDORS_SQL = "WITH " + _RISK_CHAIN + """
SELECT corridor, road, risk_score, CAST(row_number() OVER (ORDER BY risk_score DESC, corridor ASC) AS INTEGER) AS rank
FROM risk QUALIFY rank <= 8"""

HIGHEST_RISK_CORRIDOR_SQL = "WITH " + _RISK_CHAIN + """
SELECT corridor, road, ts, risk_score, weather_code, precip_mm, wind_kmh, temp_c, incident_count
FROM risk ORDER BY risk_score DESC, corridor ASC LIMIT 1"""

RISK_BY_CORRIDOR_SQL = "WITH " + _RISK_CHAIN + "\nSELECT corridor, risk_score FROM risk"

PRECIP_DURATION_CORR_SQL = "WITH " + _RISK_CHAIN + """
SELECT count(*) AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(precip_mm) > 0 AND stddev_pop(avg_duration_min) > 0
       THEN corr(precip_mm, avg_duration_min) END AS r
FROM risk WHERE precip_mm IS NOT NULL AND avg_duration_min IS NOT NULL"""

RISK_KPIS_SQL = "WITH " + _RISK_CHAIN + """
SELECT (SELECT count(*) FROM enriched) AS incidents, count(*) AS corridors,
  max(risk_score) AS max_risk, avg(risk_score) AS avg_risk FROM risk"""

ALERT_PROMPTS_SQL = "WITH " + _RISK_CHAIN + """
SELECT corridor, road, risk_score,
  'You are a local traffic operations analyst. In one sentence, explain the risk for ' || corridor
  || ' given risk score ' || CAST(risk_score AS VARCHAR) || '/100, '
  || CAST(precip_mm AS VARCHAR) || 'mm precip, ' || CAST(wind_kmh AS VARCHAR) || 'km/h wind, weather code '
  || CAST(weather_code AS VARCHAR) || ', and ' || CAST(coalesce(incident_count, 0) AS VARCHAR)
  || ' historical incidents on this corridor.' AS prompt
FROM risk"""

LAYER_ROW_COUNTS_SQL = _with(_TYPED, _ENRICHED, _PRIORS) + """
SELECT 'raw' AS layer, (SELECT count(*) FROM incident_reports) AS rows
UNION ALL SELECT 'typed', (SELECT count(*) FROM typed)
UNION ALL SELECT 'enriched', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'priors', (SELECT count(*) FROM priors)
UNION ALL SELECT 'readings', (SELECT count(*) FROM reading_lines)"""


def by_dataset() -> dict[str, str]:
    """Reference SQL keyed by the dataset name it states."""
    return {
        name[: -len("_SQL")].lower(): sql
        for name, sql in globals().items()
        if name.endswith("_SQL") and isinstance(sql, str) and not name.startswith("_")
    }

INCIDENTS_LATEST_VERSION_SQL = _with(_TYPED) + """
SELECT incident_id, n_tmc, direction, road_inc, road_tmc, start_time, end_time, description, weather,
  duration_min, hour, dow, n_rows FROM (
  SELECT *, count(*) OVER (PARTITION BY incident_id) AS n_rows,
    row_number() OVER (PARTITION BY incident_id ORDER BY end_time DESC NULLS LAST, start_time DESC NULLS LAST,
      description DESC NULLS LAST, duration_min DESC NULLS LAST, hour DESC NULLS LAST, dow DESC NULLS LAST,
      n_tmc DESC NULLS LAST, direction DESC NULLS LAST, road_inc DESC NULLS LAST, road_tmc DESC NULLS LAST,
      weather DESC NULLS LAST) AS rn
  FROM typed) WHERE rn = 1"""

LANDING_LAG_SQL = _with(_READINGS, _TIMED) + """
SELECT landed_file, to_timestamp(CAST(regexp_extract(landed_file, '([0-9]+)\\.json$', 1) AS BIGINT)) AT TIME ZONE 'UTC' AS written_at,
  count(*) AS n_lines, max(t) AS newest_ts,
  (epoch_us(to_timestamp(CAST(regexp_extract(landed_file, '([0-9]+)\\.json$', 1) AS BIGINT)) AT TIME ZONE 'UTC') - epoch_us(max(t))) / 1000000.0 AS lag_seconds
FROM timed GROUP BY landed_file"""

READING_GAPS_SQL = _with(_READINGS, _TIMED) + """,
mine AS (SELECT t.corridor, t.t FROM timed t JOIN corridors c USING (corridor) WHERE t.t IS NOT NULL),
ordered AS (SELECT corridor, t AS gap_start, lead(t) OVER (PARTITION BY corridor ORDER BY t) AS gap_end FROM mine)
SELECT corridor, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 AS gap_minutes
FROM ordered WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 60000000.0 > 60"""

_LATEST_VERSION_ENRICHED = """
latest_typed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY end_time DESC NULLS LAST, start_time DESC NULLS LAST,
      description DESC NULLS LAST, duration_min DESC NULLS LAST, hour DESC NULLS LAST, dow DESC NULLS LAST,
      n_tmc DESC NULLS LAST, direction DESC NULLS LAST, road_inc DESC NULLS LAST, road_tmc DESC NULLS LAST,
      weather DESC NULLS LAST) AS rn
    FROM typed) WHERE rn = 1
)"""

ROAD_PRIORS_DEDUPLICATED_SQL = (
    _with(_TYPED, _LATEST_VERSION_ENRICHED, _ENRICHED.replace("FROM typed WHERE", "FROM latest_typed WHERE"), _PRIORS)
    + "SELECT * FROM priors"
)

CORRIDOR_DAILY_INCIDENTS_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + """
SELECT b.corridor, b.road, CAST(e.start_time AS DATE) AS day, e.incident_category, count(*) AS n
FROM best b JOIN enriched e ON upper(e.road_inc) = b.road
WHERE e.start_time IS NOT NULL
GROUP BY 1, 2, 3, 4"""

CORRIDOR_RISK_HISTORY_DAILY_SQL = _HOURLY_CHAIN + """
SELECT corridor, road, CAST(hour_start AS DATE) AS day, count(*) AS hours,
  CAST(max(risk_score) AS INTEGER) AS max_risk, avg(risk_score) AS mean_risk
FROM hourly GROUP BY 1, 2, 3"""

LABEL_REVIEW_CONFLICTS_SQL = """
SELECT incident_id, count(*) AS n_reviews, list_sort(list_distinct(list(category))) AS categories,
  list_sort(list_distinct(list(reviewer))) AS reviewers
FROM incident_labels GROUP BY 1 HAVING count(DISTINCT category) >= 2"""

WEATHER_BAND_MIX_SQL = _with(_READINGS) + """,
pts AS (
  SELECT corridor, wind_kmh, precip_mm, temp_c,
    CASE WHEN weather_code IN (95, 96, 99) THEN 40 WHEN weather_code IN (65, 75, 82, 86) THEN 30
         WHEN weather_code IN (45, 48) THEN 25 WHEN weather_code IN (63, 73, 81, 85) THEN 20
         WHEN weather_code IN (51, 53, 55, 61, 71, 80) THEN 10 ELSE 0 END AS p
  FROM readings WHERE corridor IS NOT NULL
)
SELECT corridor, count(*) AS n_readings,
  count(*) FILTER (WHERE p = 40) AS points_40, count(*) FILTER (WHERE p = 30) AS points_30,
  count(*) FILTER (WHERE p = 25) AS points_25, count(*) FILTER (WHERE p = 20) AS points_20,
  count(*) FILTER (WHERE p = 10) AS points_10, count(*) FILTER (WHERE p = 0) AS points_0,
  count(*) FILTER (WHERE wind_kmh > 40) AS high_wind, count(*) FILTER (WHERE precip_mm > 5) AS heavy_precip,
  count(*) FILTER (WHERE temp_c < 0) AS frost
FROM pts GROUP BY 1"""

CATEGORY_DURATION_BY_HOUR_SQL = _with(_TYPED, _ENRICHED) + f"""
SELECT incident_category, hour, count(*) AS n, count(duration_min) AS n_with_duration,
  {_mean_1dp('CAST(sum(duration_min) AS BIGINT)', 'count(duration_min)')} AS avg_duration_min
FROM enriched WHERE hour IS NOT NULL GROUP BY 1, 2"""

INCIDENT_REVISION_DELTA_SQL = _with(_TYPED) + """,
timed_rows AS (SELECT * FROM typed WHERE end_time IS NOT NULL),
g AS (
  SELECT incident_id, count(*) AS n_rows, min(end_time) AS first_end_time, max(end_time) AS last_end_time
  FROM timed_rows GROUP BY 1
)
SELECT g.incident_id, g.n_rows, g.first_end_time, g.last_end_time,
  (epoch(g.last_end_time) - epoch(g.first_end_time)) / 60.0 AS end_shift_minutes,
  (SELECT max(duration_min) FROM timed_rows f WHERE f.incident_id = g.incident_id AND f.end_time = g.first_end_time) AS first_duration_min,
  (SELECT max(duration_min) FROM timed_rows l WHERE l.incident_id = g.incident_id AND l.end_time = g.last_end_time) AS last_duration_min
FROM g WHERE g.last_end_time > g.first_end_time"""

CORRIDOR_WEATHER_EXPOSURE_SQL = _with(_READINGS, _TIMED) + """,
per_hour AS (
  SELECT * FROM (
    SELECT *, date_trunc('hour', t) AS hour_start, row_number() OVER (PARTITION BY corridor, date_trunc('hour', t)
      ORDER BY ts DESC NULLS LAST, temp_c DESC NULLS LAST, precip_mm DESC NULLS LAST, wind_kmh DESC NULLS LAST,
      weather_code DESC NULLS LAST, lat DESC NULLS LAST, lon DESC NULLS LAST) AS rn
    FROM timed WHERE t IS NOT NULL AND corridor IN (SELECT corridor FROM corridors)) WHERE rn = 1
),
pts AS (
  SELECT corridor, hour_start,
    CASE WHEN weather_code IN (95, 96, 99) THEN 40 WHEN weather_code IN (65, 75, 82, 86) THEN 30
         WHEN weather_code IN (45, 48) THEN 25 WHEN weather_code IN (63, 73, 81, 85) THEN 20
         WHEN weather_code IN (51, 53, 55, 61, 71, 80) THEN 10 ELSE 0 END AS p
  FROM per_hour
)
SELECT corridor, CAST(hour_start AS DATE) AS day, count(*) AS hours,
  count(*) FILTER (WHERE p = 40) AS hours_40, count(*) FILTER (WHERE p = 30) AS hours_30,
  count(*) FILTER (WHERE p = 25) AS hours_25, count(*) FILTER (WHERE p = 20) AS hours_20,
  count(*) FILTER (WHERE p = 10) AS hours_10, count(*) FILTER (WHERE p = 0) AS hours_0
FROM pts GROUP BY 1, 2"""

REVIEWER_AGREEMENT_SQL = """
WITH latest_label AS (
  SELECT incident_id, category AS latest FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY reviewed_at DESC, category ASC) AS rn
    FROM incident_labels) WHERE rn = 1
)
SELECT reviewer, count(*) AS n_reviews, count(*) FILTER (WHERE category = latest) AS n_agree,
  count(*) FILTER (WHERE category = latest) / count(*) AS agreement
FROM incident_labels JOIN latest_label USING (incident_id)
GROUP BY 1"""

INCIDENT_WEATHER_AT_START_SQL = "WITH " + _CORRIDOR_MATCH_CHAIN + "," + _READINGS + "," + _TIMED + """,
begun AS (
  SELECT row_number() OVER () AS id, e.*, b.corridor, b.road FROM enriched e JOIN best b ON upper(e.road_inc) = b.road
  WHERE e.start_time IS NOT NULL
),
in_force AS (
  SELECT * FROM (
    SELECT b.id, r.ts, r.temp_c, r.precip_mm, r.wind_kmh, r.weather_code, row_number() OVER (PARTITION BY b.id
      ORDER BY r.t DESC, r.ts DESC NULLS LAST, r.temp_c DESC NULLS LAST, r.precip_mm DESC NULLS LAST, r.wind_kmh DESC NULLS LAST,
      r.weather_code DESC NULLS LAST, r.lat DESC NULLS LAST, r.lon DESC NULLS LAST) AS rn
    FROM begun b JOIN timed r ON r.corridor = b.corridor AND r.t BETWEEN b.start_time - INTERVAL 1 HOUR AND b.start_time) WHERE rn = 1
)
SELECT incident_id, corridor, road, start_time, duration_min, incident_category, ts AS reading_ts, temp_c, precip_mm, wind_kmh, weather_code
FROM begun LEFT JOIN in_force USING (id)"""

RISK_SCORE_BACKTEST_SQL = _HOURLY_CHAIN.replace(
    "FROM typed WHERE description IS NOT NULL", "FROM typed WHERE description IS NOT NULL AND start_time < TIMESTAMP '2024-09-01'"
) + """,
begun AS (
  SELECT upper(road_inc) AS road, date_trunc('hour', start_time) AS hour_begun, count(DISTINCT incident_id) AS n
  FROM typed WHERE description IS NOT NULL AND start_time >= TIMESTAMP '2024-09-01' GROUP BY 1, 2
),
outcome AS (
  SELECT CAST(risk_score // 10 * 10 AS INTEGER) AS score_band, coalesce(b.n, 0) AS n
  FROM hourly h LEFT JOIN begun b ON b.road = h.road AND b.hour_begun = h.hour_start + INTERVAL 1 HOUR
  WHERE h.hour_start >= TIMESTAMP '2024-09-01'
)
SELECT score_band, count(*) AS corridor_hours, CAST(sum(n) AS BIGINT) AS incidents,
  count(*) FILTER (WHERE n > 0) AS hours_with_incident, sum(n) / count(*) AS incidents_per_hour
FROM outcome GROUP BY 1"""

QUARANTINE_REPAIR_SQL = _with(_READINGS) + """,
alike AS (SELECT lower(trim(corridor)) AS folded, min(corridor) AS name FROM (SELECT DISTINCT corridor FROM corridors) GROUP BY 1 HAVING count(*) = 1),
judged AS (
  SELECT r.*, l.line, r.corridor IN (SELECT corridor FROM corridors) AS known,
    CASE WHEN json_valid(l.line) THEN json_type(l.line, '$.weather_code') END AS kind
  FROM readings r JOIN reading_lines l USING (landed_file, line_no) WHERE r.ts IS NOT NULL
),
repaired AS (
  SELECT j.* REPLACE (
    CASE WHEN known THEN j.corridor ELSE a.name END AS corridor,
    CASE WHEN kind = 'DOUBLE' AND CAST(json_extract(line, '$.weather_code') AS DOUBLE) % 1 = 0
      THEN CAST(CAST(json_extract(line, '$.weather_code') AS DOUBLE) AS INTEGER) ELSE weather_code END AS weather_code)
  FROM judged j LEFT JOIN alike a ON a.folded = lower(trim(j.corridor))
  WHERE NOT coalesce(known, false) OR (weather_code IS NULL AND coalesce(kind, 'NULL') <> 'NULL')
)
SELECT landed_file, line_no, ts, corridor, lat, lon, temp_c, precip_mm, wind_kmh, weather_code FROM repaired
WHERE corridor IS NOT NULL AND (weather_code IS NOT NULL OR coalesce(kind, 'NULL') = 'NULL')"""

_NEWEST = """
newest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY incident_id ORDER BY end_time DESC NULLS LAST, start_time DESC NULLS LAST,
      road_inc DESC NULLS LAST, direction DESC NULLS LAST, description DESC NULLS LAST, weather_raw DESC NULLS LAST) AS rn
    FROM enriched) WHERE rn = 1
)"""

SECONDARY_INCIDENTS_SQL = _with(_TYPED, _ENRICHED, _NEWEST) + """,
timed AS (SELECT *, regexp_replace(upper(road_inc), '[^A-Z0-9]', '', 'g') AS road_key FROM newest WHERE end_time > start_time),
pairs AS (
  SELECT i.incident_id, i.road_key, i.start_time, i.incident_category, c.incident_id AS primary_id, c.start_time AS since,
    count(*) OVER (PARTITION BY i.incident_id) AS open_collisions,
    row_number() OVER (PARTITION BY i.incident_id ORDER BY c.start_time DESC, c.incident_id) AS rn
  FROM timed i JOIN timed c ON c.road_key = i.road_key AND c.incident_category = 'Collision' AND c.start_time < i.start_time AND i.start_time < c.end_time
  WHERE i.road_key <> ''
)
SELECT incident_id, road_key, start_time, incident_category, primary_id, date_diff('minute', since, start_time) AS minutes_after, open_collisions
FROM pairs WHERE rn = 1"""

UNMONITORED_ROADS_SQL = _with(_TYPED, _ENRICHED, _PRIORS) + """,
roads AS (
  SELECT regexp_replace(upper(road), '[^A-Z0-9]', '', 'g') AS road_key, CAST(sum(incident_count) AS BIGINT) AS incidents, list_sort(list(road)) AS spellings
  FROM priors GROUP BY 1
)
SELECT road_key, incidents, spellings, CAST(row_number() OVER (ORDER BY incidents DESC, road_key) AS INTEGER) AS rank FROM roads
WHERE length(road_key) >= 3 AND NOT EXISTS (SELECT 1 FROM corridors WHERE contains(regexp_replace(upper(corridor), '[^A-Z0-9]', '', 'g'), road_key))"""
