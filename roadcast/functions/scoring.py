"""Risk score terms.

risk_score = min(100, history + weather-code points + threshold points)
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col

# Points for a WMO weather code by severity band; any other code or NULL gives 0.
WEATHER_CODE_BANDS: tuple[tuple[int, tuple[int, ...]], ...] = (
    (40, (95, 96, 99)),
    (30, (65, 75, 82, 86)),
    (25, (45, 48)),
    (20, (63, 73, 81, 85)),
    (10, (51, 53, 55, 61, 71, 80)),
)
# Ten points each for wind above 40 km/h, precipitation above 5 mm and frost below 0 C.
WIND_LIMIT_KMH = 40
PRECIP_LIMIT_MM = 5
FROST_LIMIT_C = 0
THRESHOLD_POINTS = 10
# History: one point per 50 past incidents, at most 40.
INCIDENTS_PER_POINT = 50
HISTORY_CAP = 40
SCORE_CAP = 100


@dataclass(frozen=True)
class RiskRules:
    """Every value of the scoring rule; the defaults are the ones in use."""

    code_bands: tuple[tuple[int, tuple[int, ...]], ...] = WEATHER_CODE_BANDS
    wind_limit_kmh: float = WIND_LIMIT_KMH
    wind_points: int = THRESHOLD_POINTS
    precip_limit_mm: float = PRECIP_LIMIT_MM
    precip_points: int = THRESHOLD_POINTS
    frost_limit_c: float = FROST_LIMIT_C
    frost_points: int = THRESHOLD_POINTS
    incidents_per_point: int = INCIDENTS_PER_POINT
    history_cap: int = HISTORY_CAP
    score_cap: int = SCORE_CAP


DEFAULT_RULES = RiskRules()


def weather_code_points(code: ColumnOrName, rules: RiskRules = DEFAULT_RULES) -> Column:
    c = col(code)
    bands = [F.when(c.isin(list(codes)), F.lit(points)) for points, codes in rules.code_bands]
    return F.coalesce(*bands, F.lit(0)).cast("int")


def threshold_points(wind_kmh: ColumnOrName, precip_mm: ColumnOrName, temp_c: ColumnOrName, rules: RiskRules = DEFAULT_RULES) -> Column:
    """Points of each strict test that holds; a NULL input fails its test."""
    zero = F.lit(0)
    return (
        F.when(col(wind_kmh) > rules.wind_limit_kmh, F.lit(rules.wind_points)).otherwise(zero)
        + F.when(col(precip_mm) > rules.precip_limit_mm, F.lit(rules.precip_points)).otherwise(zero)
        + F.when(col(temp_c) < rules.frost_limit_c, F.lit(rules.frost_points)).otherwise(zero)
    ).cast("int")


def history_points(incident_count: ColumnOrName, rules: RiskRules = DEFAULT_RULES) -> Column:
    """One point per ``incidents_per_point`` incidents, rounded down and capped; NULL counts as 0."""
    n = F.coalesce(col(incident_count).cast("long"), F.lit(0).cast("long"))
    return F.least(F.lit(rules.history_cap).cast("long"), F.floor(n / F.lit(rules.incidents_per_point))).cast("int")


def risk_score(
    incident_count: ColumnOrName,
    weather_code: ColumnOrName,
    wind_kmh: ColumnOrName,
    precip_mm: ColumnOrName,
    temp_c: ColumnOrName,
    rules: RiskRules = DEFAULT_RULES,
) -> Column:
    """Score from 0 to the cap; never falls when ``incident_count`` grows."""
    total = (
        history_points(incident_count, rules)
        + weather_code_points(weather_code, rules)
        + threshold_points(wind_kmh, precip_mm, temp_c, rules)
    )
    return F.least(F.lit(rules.score_cap), total).cast("int")
