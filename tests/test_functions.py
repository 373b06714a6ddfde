"""Edge cases of the column functions, on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadcast.functions.keys import key_parts, road_key
from roadcast.functions.numbers import plain_number_text, rounded_mean_1dp
from roadcast.functions.rules import keyword_category
from roadcast.functions.scoring import risk_score
from roadcast.functions.times import parse_iso_utc
from roadcast.operators.incidents import type_incidents
from roadcast.operators.quality import landing_lag
from roadcast.sources.readings import flatten_responses

RAW_COLS = "incident_id string, n_tmc string, direction string, road_inc string, road_tmc string, start_time string, end_time string, description string, weather string"


def typed_row(spark, start, end):
    df = spark.createDataFrame([("1", None, None, None, None, start, end, "x", None)], RAW_COLS)
    r = type_incidents(df).first()
    return r["duration_min"], r["hour"], r["dow"]


@pytest.mark.parametrize(
    "start,end,want",
    [
        ("1/3/2016 7:05", "1/3/2016 7:35", (30.0, 7, 1)),
        ("12/31/2016 23:50", "1/1/2017 0:10", (20.0, 23, 7)),
        ("1/4/2016 9:00", "1/4/2016 8:45", (-15.0, 9, 2)),
        ("1/4/2016 9:00", None, (None, 9, 2)),
        ("2/30/2016 9:00", "3/1/2016 9:00", (None, None, None)),
        ("3/13/2016 1:30", "3/13/2016 3:30", (120.0, 1, 1)),
        ("13/1/2016 9:00", "1/1/2016 9:00", (None, None, None)),
        (" 1/3/2016 7:05", "1/3/2016 7:35", (None, None, None)),
        ("1/3/16 7:05", "1/3/2016 7:35", (None, None, None)),
        ("1/3/2016 7:05:00", "1/3/2016 7:35", (None, None, None)),
        ("2016-01-03 07:05", "1/3/2016 7:35", (None, None, None)),
        ("n/a", "", (None, None, None)),
        ("01/03/2016 07:05", "1/3/2016 7:35", (30.0, 7, 1)),
    ],
)
def test_incident_time_typing(spark, start, end, want):
    assert typed_row(spark, start, end) == want


@pytest.mark.parametrize(
    "text,label",
    [
        ("CRASH in snow", "Collision"),
        ("stalled in construction zone", "Disabled Vehicle"),
        ("roadwork debris", "Roadwork"),
        ("debris and fog", "Debris"),
        ("police activity", "Weather Event"),
        ("Service vehicle", "Weather Event"),
        ("", "Other"),
        (None, "Other"),
        ("Colisión con camión", "Other"),
        ("DISABLED VEHICLE", "Disabled Vehicle"),
    ],
)
def test_keyword_rules(spark, text, label):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(keyword_category("d")).first()[0] == label


@pytest.mark.parametrize(
    "count,code,wind,precip,temp,score",
    [
        (49, 0, 40.0, 5.0, 0.0, 0),
        (99, 3, 0.0, 0.0, 10.0, 1),
        (5000, 0, 0.0, 0.0, 10.0, 40),
        (100, 65, 0.0, 0.0, 10.0, 32),
        (100, 45, 0.0, 0.0, 10.0, 27),
        (100, 63, 0.0, 0.0, 10.0, 22),
        (100, 51, 0.0, 0.0, 10.0, 12),
        (100, 66, 0.0, 0.0, 10.0, 2),
        (100, None, None, None, None, 2),
        (None, 95, 0.0, 0.0, 10.0, 40),
        (2000, 99, 40.1, 5.1, -0.1, 100),
    ],
)
def test_risk_score(spark, count, code, wind, precip, temp, score):
    df = spark.createDataFrame([(count, code, wind, precip, temp)], "c long, code int, w double, p double, t double")
    assert df.select(risk_score("c", "code", "w", "p", "t")).first()[0] == score


def test_score_never_falls_as_history_grows(spark):
    df = spark.range(0, 5000, 7).select(F.col("id").alias("c"))
    scored = df.select("c", risk_score("c", F.lit(61), F.lit(50.0), F.lit(0.0), F.lit(-3.0)).alias("s")).orderBy("c").collect()
    scores = [r["s"] for r in scored]
    assert all(0 <= s <= 100 for s in scores)
    assert scores == sorted(scores)


@pytest.mark.parametrize(
    "total,n,want",
    [(161, 10, 16.1), (1625, 100, 16.3), (-15, 10, -1.5), (-25, 100, -0.3), (1, 3, 0.3), (2, 3, 0.7), (0, 0, None), (5, 2, 2.5), (1, 20, 0.1)],
)
def test_rounded_mean_half_away_from_zero(spark, total, n, want):
    df = spark.createDataFrame([(total, n)], "s long, n long")
    assert df.select(rounded_mean_1dp("s", "n")).first()[0] == want


@pytest.mark.parametrize("v,text", [(5.0, "5.0"), (0.4, "0.4"), (12.35, "12.35"), (1e7, "10000000.0"), (0.0001, "0.0001"), (0.0, "0.0"), (0.000123456789012345, "0.000123456789012345"), (-2e-11, "-0.00000000002"), (1.25e20, "125000000000000000000.0"), (12345678.25, "12345678.25")])
def test_plain_number_text(spark, v, text):
    df = spark.createDataFrame([(v,)], "v double")
    assert df.select(plain_number_text("v")).first()[0] == text


def test_road_key_laws(spark):
    names = ["US 31", "us-31", " US 31", "SR-7 (Côte Blanche)", "I-84 WEST", "", "--"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    keys = [r[0] for r in df.select(road_key("n")).collect()]
    assert keys[:3] == ["US31"] * 3
    assert keys[3] == "SR7CTEBLANCHE"
    assert keys[5] == "" and keys[6] == ""
    again = df.select(road_key(road_key("n"))).collect()
    assert [r[0] for r in again] == keys


def test_key_parts_equal_brute_force(spark):
    words = ["SR180", "I84EASTPORT", "AB", "ABC", "AAAA", ""]
    df = spark.createDataFrame([(w,) for w in words], "k string")
    got = {r["k"]: [tuple(part) for part in r["s"]] for r in df.select("k", key_parts("k", 3).alias("s")).collect()}
    assert got == {w: [(i + 1, w[i : i + 3]) for i in range(len(w) - 2)] for w in words}


def test_flatten_responses_defaults(spark):
    # Made-up provider bodies covering each documented case.
    rows = [
        (1, '{"current": {}}'),
        (2, '{"current": {"temperature_2m": null, "precipitation": null, "wind_speed_10m": null, "weather_code": null}}'),
        (3, '{"current": {"temperature_2m": 1.5, "precipitation": 0, "wind_speed_10m": 3, "weather_code": 61.0}}'),
        (4, '{"current": {"temperature_2m": -2.0, "weather_code": 95}}'),
        (5, '{"latitude": 1}'),
        (6, '{"current": {"temperature_2m": 1'),
        (7, "<html>503</html>"),
        (8, None),
        (9, '{"current": null}'),
    ]
    df = spark.createDataFrame(
        [(i, "2024-10-01T00:00:00.000001", "C", 1.0, 2.0, 200, b, None) for i, b in rows],
        "response_id long, fetched_at string, corridor string, lat double, lon double, status int, body string, error string",
    )
    got = {r["response_id"]: (r["temp_c"], r["precip_mm"], r["wind_kmh"], r["weather_code"]) for r in flatten_responses(df).collect()}
    assert got == {
        1: (None, 0.0, 0.0, 0),
        2: (None, 0.0, 0.0, None),
        3: (1.5, 0.0, 3.0, None),
        4: (-2.0, 0.0, 0.0, 95),
    }


def test_typed_times_are_utc(spark):
    df = spark.createDataFrame([("1", None, None, None, None, "3/13/2016 1:30", "3/13/2016 3:30", "x", None)], RAW_COLS)
    r = type_incidents(df).first()
    assert r["start_time"] == dt.datetime(2016, 3, 13, 1, 30)


def test_iso_times_take_fractions_of_any_length(spark):
    texts = ["2024-10-01T10:00:00", "2024-10-01T10:00:00.5", "2024-10-01T10:00:00.123456789012"]
    df = spark.createDataFrame([(text,) for text in texts], "t string")
    assert [r[0] for r in df.select(F.date_format(parse_iso_utc("t"), "HH:mm:ss.SSSSSS")).collect()] == ["10:00:00.000000", "10:00:00.500000", "10:00:00.123456"]


def test_landing_lag_without_a_write_time_in_the_name(spark):
    rows = [("weather_1727776800.json", "2024-10-01T09:59:50"), ("part-0001.txt", "2024-10-01T09:59:50"), ("weather_x.json", None)]
    got = landing_lag(spark.createDataFrame(rows, "landed_file string, ts string")).collect()
    assert {r["landed_file"]: r["lag_seconds"] for r in got} == {"weather_1727776800.json": 10.0, "part-0001.txt": None, "weather_x.json": None}
