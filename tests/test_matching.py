"""Road matching: the equi-join containment equals a brute-force nested loop."""

from pyspark.sql import functions as F

from roadcast.operators.latest import latest_per_corridor
from roadcast.operators.matching import best_road_match, containment_join

# Made-up corridor and road names with substring traps.
CORRIDORS = ["SR-180", "I-84 (Eastport)", "MD-75", "Tunnel 3 (Lakeside)", "US-50 (Annapolis)", "I-695 (Beltway)"]
ROADS = [
    ("SR-18", 10), ("SR-180", 3), ("I-84", 50), ("84", 99), ("I-84 WEST", 7), ("EASTPORT", 5), ("MD-7", 8),
    ("US 50", 16), ("US-50", 9), ("I-95", 40), ("I-695", 28), ("LAKESIDE", 6), ("", 5), ("I8", 5), ("I-8", 4),
]


def _key(s):
    return "".join(ch for ch in s.upper() if "A" <= ch <= "Z" or "0" <= ch <= "9")


def test_containment_equals_nested_loop(spark):
    corr = spark.createDataFrame([(c,) for c in CORRIDORS], "corridor string")
    pri = spark.createDataFrame(ROADS, "road string, incident_count long")
    got = {(r["corridor"], r["road"]) for r in containment_join(corr, pri).collect()}
    want = {(c, r) for c in CORRIDORS for r, _ in ROADS if len(_key(r)) >= 3 and _key(r) in _key(c)}
    assert got == want
    assert ("SR-180", "SR-18") in got and ("I-84 (Eastport)", "EASTPORT") in got


def test_best_match_prefers_longest_text_then_count(spark):
    corr = spark.createDataFrame([(c,) for c in CORRIDORS], "corridor string")
    pri = spark.createDataFrame(ROADS, "road string, incident_count long")
    best = {r["corridor"]: r["road"] for r in best_road_match(corr, pri).collect()}
    assert best["SR-180"] == "SR-180"
    assert best["I-84 (Eastport)"] == "EASTPORT"
    assert best["US-50 (Annapolis)"] == "US 50"
    assert best["MD-75"] == "MD-7"
    kept = best_road_match(corr, pri, keep_unmatched=True)
    assert kept.count() == len(CORRIDORS)


def test_containment_plan_has_no_nested_loop(spark):
    corr = spark.createDataFrame([(c,) for c in CORRIDORS], "corridor string")
    pri = spark.createDataFrame(ROADS, "road string, incident_count long")
    plan = containment_join(corr, pri)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan


def test_latest_reading_ignores_late_and_breaks_ties(spark):
    cols = "ts string, corridor string, lat double, lon double, temp_c double, precip_mm double, wind_kmh double, weather_code int"
    rows = [
        ("2024-10-01T10:00:00.000001", "A", 1.0, 1.0, 5.0, 0.0, 1.0, 1),
        ("2024-10-01T09:00:00.000000", "A", 1.0, 1.0, 9.0, 0.0, 1.0, 1),
        ("2024-10-01T10:00:00.000001", "A", 1.0, 1.0, None, 0.0, 1.0, 1),
        ("2024-10-01T08:00:00", "B", 1.0, 1.0, 1.0, 0.0, 1.0, 1),
        (None, "B", 1.0, 1.0, 99.0, 0.0, 1.0, 1),
        ("2024-10-01T11:00:00", None, 1.0, 1.0, 1.0, 0.0, 1.0, 1),
    ]
    df = spark.createDataFrame(rows, cols)
    got = {r["corridor"]: (r["ts"], r["temp_c"]) for r in latest_per_corridor(df).collect()}
    assert got == {"A": ("2024-10-01T10:00:00.000001", 5.0), "B": ("2024-10-01T08:00:00", 1.0)}


def test_results_do_not_depend_on_partitioning(spark):
    corr = spark.createDataFrame([(c,) for c in CORRIDORS], "corridor string")
    pri = spark.createDataFrame(ROADS, "road string, incident_count long")
    a = {tuple(r) for r in best_road_match(corr, pri).collect()}
    b = {tuple(r) for r in best_road_match(corr.repartition(5), pri.repartition(3, F.col("road"))).collect()}
    assert a == b


def test_a_very_long_corridor_name_matches_as_usual(spark):
    name = "Old Mill Road " * 300 + "SR-18"
    corridors = spark.createDataFrame([(name,), ("SR-180",), ("AB",)], "corridor string")
    priors = spark.createDataFrame([("SR-18", 5), ("MILL ROAD OLD MILL", 6), ("SR-181", 7), ("ab", 9)], "road string, incident_count long")
    pairs = containment_join(corridors, priors).select("corridor", "road").collect()
    assert sorted(map(tuple, pairs)) == sorted([(name, "SR-18"), (name, "MILL ROAD OLD MILL"), ("SR-180", "SR-18")])
    best = {r["corridor"]: r["road"] for r in best_road_match(corridors, priors, keep_unmatched=True).collect()}
    assert best == {name: "MILL ROAD OLD MILL", "SR-180": "SR-18", "AB": None}
