"""Weather fetching with fake transports, flattening and the landing round trip."""

import json

from roadcast.sources.fetch import fetch_current_weather, recorded_body, with_response_ids
from roadcast.sources.landing import read_landing, write_landing
from roadcast.sources.readings import flatten_responses

# Made-up monitored locations for the fake provider.
LOCATIONS = [("I-84 (Eastport)", 41.6, -88.3), ("SR-180", 41.5, -88.1), ("SR-27", 41.8, -88.5), ("US-31 (Bayview)", 41.3, -88.0)]


def fake_transport(row, timeout):
    """Made-up provider: one location times out, one gets a 503 page, the rest answer."""
    if row["corridor"] == "SR-180":
        raise TimeoutError(f"no answer within {timeout}s")
    if row["corridor"] == "SR-27":
        return 503, "<html>503 Service Unavailable</html>"
    return 200, json.dumps({"current": {"temperature_2m": row["lat"] - 40, "precipitation": None, "wind_speed_10m": 12.5, "weather_code": 61}})


def test_fetch_isolates_failures_and_flattens(spark):
    locs = spark.createDataFrame(LOCATIONS, "corridor string, lat double, lon double")
    got = with_response_ids(fetch_current_weather(locs, fake_transport, timeout=0.5, parallelism=3,
                                                   clock=lambda row: "2024-10-01T10:00:00.000000"))
    rows = {r["corridor"]: r for r in got.collect()}
    assert len(rows) == 4
    assert rows["SR-180"]["status"] is None and rows["SR-180"]["error"].startswith("TimeoutError")
    assert rows["SR-27"]["status"] == 503 and rows["SR-27"]["error"] == "HTTPError: 503"
    assert rows["I-84 (Eastport)"]["status"] == 200 and rows["I-84 (Eastport)"]["error"] is None
    flat = {r["corridor"]: r for r in flatten_responses(got).collect()}
    assert set(flat) == {"I-84 (Eastport)", "US-31 (Bayview)"}
    r = flat["I-84 (Eastport)"]
    assert (r["precip_mm"], r["wind_kmh"], r["weather_code"], r["ts"]) == (0.0, 12.5, 61, "2024-10-01T10:00:00.000000")


def test_landing_round_trip_keeps_nulls_and_appends(spark, scratch):
    rows = [
        ("2024-10-01T10:00:00.000001", "I-84 (Eastport)", 41.6, -88.3, None, 0.0, 12.5, None),
        ("2024-10-01T10:00:01", "Côte Blanche", 41.2, -88.7, -3.5, 1.25, 0.0, 95),
    ]
    df = spark.createDataFrame(rows, "ts string, corridor string, lat double, lon double, temp_c double, precip_mm double, wind_kmh double, weather_code int")
    folder = f"{scratch}/landing"
    write_landing(df, folder)
    write_landing(df, folder)
    back = sorted(tuple(r) for r in read_landing(spark, folder).collect())
    assert back == sorted([tuple(r) for r in rows] * 2)
    lines = spark.read.text(folder).collect()
    assert all('"temp_c"' in r["value"] and '"weather_code"' in r["value"] for r in lines)


def test_recorded_body_shape():
    body = json.loads(recorded_body({"temperature_2m": 1.5, "weather_code": 3}))
    assert body["current"]["temperature_2m"] == 1.5 and body["current"]["precipitation"] is None


def test_poll_once_logs_responses_and_lands_readings_once(spark, scratch):
    import uuid

    from roadcast.plans.jobs import poll_once
    from roadcast.sources.tables import TableStore
    from roadcast.streaming.ingest import drain, ingest_readings

    calls = spark.sparkContext.accumulator(0)

    def counting(row, timeout):
        calls.add(1)
        return fake_transport(row, timeout)

    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    locs = spark.createDataFrame(LOCATIONS, "corridor string, lat double, lon double")
    first = poll_once(spark, locs, f"{scratch}/landing", store, counting, timeout=0.5)
    assert first.responses.count() == 4 and first.readings.count() == 2
    assert calls.value == 4
    second = poll_once(spark, locs, f"{scratch}/landing", store, counting, timeout=0.5)
    assert second.responses.count() == 4 and calls.value == 8
    assert store.read(spark, "weather_responses").count() == 8
    drain(ingest_readings(spark, f"{scratch}/landing", store, f"{scratch}/chk"))
    assert store.read(spark, "weather_live").count() == 4


def test_default_transport_records_connection_failures(spark):
    from roadcast.sources.fetch import HttpTransport

    # Made-up endpoint on a reserved name that never resolves; every request fails fast.
    transport = HttpTransport(endpoint="http://weather.invalid/v1/forecast")
    locs = spark.createDataFrame(LOCATIONS[:2], "corridor string, lat double, lon double")
    fetched = with_response_ids(fetch_current_weather(locs, transport, timeout=1.0, parallelism=2)).checkpoint()
    rows = fetched.collect()
    assert len(rows) == 2
    assert all(r["status"] is None and r["body"] is None and r["error"] for r in rows)
    assert flatten_responses(fetched).count() == 0
