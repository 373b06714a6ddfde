"""Datasets whose result SQL cannot state in full, checked against brute force."""

from collections import Counter

from pyspark.sql import functions as F

from roadcast.operators.risk import corridor_risk
from roadcast.plans import datasets, inputs, reference_sql
from tests.compare import duck_rows, duckdb_over, norm, spark_rows
from tests.conftest import tables

D = "sf0.01"


def test_enriched_columns_except_extracted_fields_match_sql(spark):
    d = tables(D)
    got = spark_rows(datasets.incidents_enriched(spark, d).drop("extracted_fields"))
    sql = reference_sql._with(reference_sql._TYPED, reference_sql._ENRICHED) + "SELECT * FROM enriched"
    assert got == duck_rows(duckdb_over(d), sql)


def test_enriched_fields_are_text_or_null(spark):
    e = datasets.incidents_enriched(spark, tables(D))
    assert dict(e.select("extracted_fields.*").dtypes) == {
        "road": "string", "direction": "string", "severity": "string", "involves_emergency_vehicles": "string"
    }
    flags = {r[0] for r in e.select("extracted_fields.involves_emergency_vehicles").distinct().collect()}
    assert flags <= {"true", "false"}


def test_preview_rows_are_typed_rows(spark):
    d = tables(D)
    typed = Counter(tuple(norm(x) for x in r) for r in datasets.incidents_typed(spark, d).collect())
    for n in (5, 0, 3):
        got = Counter(tuple(norm(x) for x in r) for r in datasets.preview_rows(spark, d, n).collect())
        assert sum(got.values()) == n
        assert not (got - typed)


def test_template_alerts_cover_exactly_the_top_eight(spark):
    d = tables(D)
    alerts = {r["corridor"]: r for r in datasets.risk_alerts(spark, d).collect()}
    top = {r["corridor"]: r for r in datasets.top_risk_corridors(spark, d).collect()}
    assert set(alerts) == set(top) and len(alerts) == min(8, datasets.corridor_risk(spark, d).count())
    for c, r in alerts.items():
        assert (r["road"], r["risk_score"]) == (top[c]["road"], top[c]["risk_score"])
        assert r["ai_alert"] is None or r["ai_alert"].startswith(f"{c} scores {r['risk_score']}/100")


def test_corridor_risk_does_not_depend_on_partitioning(spark):
    d = tables(D)
    readings, priors = inputs.readings(spark, d), inputs.priors(spark, d)
    a = spark_rows(corridor_risk(readings, priors))
    b = spark_rows(corridor_risk(readings.repartition(13), priors.repartition(5, F.col("road"))))
    c = spark_rows(corridor_risk(readings.coalesce(1), priors.coalesce(1)))
    assert a == b == c
