"""Approximate datasets stay within their stated error against exact DuckDB answers."""

import math

import pytest

from roadcast.plans import datasets, reference_sql
from tests.compare import duckdb_over
from tests.conftest import tables

ENRICHED = reference_sql._with(reference_sql._TYPED, reference_sql._ENRICHED)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_duration_quantiles_within_rank_error(spark, scale):
    d = tables(scale)
    con = duckdb_over(d)
    got = {r["incident_category"]: r for r in datasets.duration_quantiles_by_category(spark, d).collect()}
    cats = [r[0] for r in con.execute(ENRICHED + "SELECT DISTINCT incident_category FROM enriched").fetchall()]
    assert set(got) == set(cats)
    for cat in cats:
        values = sorted(
            v for (v,) in con.execute(
                ENRICHED + "SELECT duration_min FROM enriched WHERE incident_category = ? AND duration_min IS NOT NULL", [cat]
            ).fetchall()
        )
        n = len(values)
        assert got[cat]["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            if n == 0:
                assert got[cat][col] is None
                continue
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got[cat][col]]
            assert positions, f"{cat} {col} is not a duration of the category"
            assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_road_estimate_within_five_percent(spark, scale):
    d = tables(scale)
    exact = duckdb_over(d).execute(
        "SELECT count(DISTINCT regexp_replace(upper(road_inc), '[^A-Z0-9]', '', 'g')) FROM incident_reports "
        "WHERE road_inc IS NOT NULL AND regexp_replace(upper(road_inc), '[^A-Z0-9]', '', 'g') <> ''"
    ).fetchone()[0]
    est = datasets.distinct_road_estimate(spark, d).first()["roads_estimate"]
    assert abs(est - exact) <= 0.05 * exact
