"""Stored tables, CSV loading, history rebuilds and the risk view, on small made-up rows."""

import os
import uuid

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from roadcast.plans.jobs import PRIORS_TABLE, READINGS_TABLE, build_incident_history, define_corridor_risk_view, run_traffic_risk
from roadcast.operators.risk import corridor_risk
from roadcast.operators.text_models import model_enrich
from roadcast.session import configure_session
from roadcast.sources.readings import READING_COLUMNS
from roadcast.sources.tables import TableStore, read_incident_csv

HEADER = "incident_id,n_tmc,direction,road_inc,road_tmc,start_time,end_time,description,weather,county"
# Made-up export lines: quoting, empty fields, leading spaces, a repeated row and a bad time.
CSV_LINES = [
    '1,2,North,I-84, I-84,1/3/2023 7:05,1/3/2023 7:35,"Crash on I-84, police on scene",Rain,Nash',
    '2,,South, SR-412,SR-412,n/a,1/3/2023 8:00,Stalled truck,,Rook',
    '3,1,East,I-84,I-84,1/4/2023 9:00,1/4/2023 8:45,"",Clear,',
    '1,2,North,I-84, I-84,1/3/2023 7:05,1/3/2023 7:35,"Crash on I-84, police on scene",Rain,Nash',
]


def write_csv(folder, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, "export.csv"), "w", encoding="utf-8") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")
    return folder


def store_in(scratch):
    return TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")


def test_csv_reads_quotes_and_unicode(spark, scratch):
    # Made-up line: doubled quotes inside a quoted field, a non-breaking space, an en dash, trailing space.
    line = '9,1,West,US 31,US 31,1/5/2023 6:00,1/5/2023 7:00,"Truck ""jackknifed"",\u00a0lanes 2\u20133","Rain ",Côte'
    r = read_incident_csv(spark, write_csv(f"{scratch}/csv", [line])).first()
    assert r["description"] == 'Truck "jackknifed",\u00a0lanes 2\u20133'
    assert r["weather"] == "Rain " and r["county"] == "Côte"


def test_csv_reads_text_keeps_spaces_and_nulls_empty(spark, scratch):
    df = read_incident_csv(spark, write_csv(f"{scratch}/csv", CSV_LINES))
    assert df.columns == HEADER.split(",")
    assert all(t == "string" for _, t in df.dtypes)
    rows = df.collect()
    assert len(rows) == 4
    assert rows[0]["road_tmc"] == " I-84" and rows[1]["road_inc"] == " SR-412"
    assert rows[0]["description"] == "Crash on I-84, police on scene"
    assert rows[1]["n_tmc"] is None and rows[2]["description"] is None and rows[2]["county"] is None


def test_overwrite_replaces_columns_and_may_read_the_table(spark, scratch):
    store = store_in(scratch)
    store.overwrite(spark.range(5).withColumn("x", F.lit(1)), "t")
    store.overwrite(spark.range(2).withColumn("y", F.lit("a")), "t")
    t = store.read(spark, "t")
    assert t.columns == ["id", "y"] and t.count() == 2
    replaced = store.overwrite(t.withColumn("z", F.col("id") * 10), "t")
    assert sorted(r["z"] for r in replaced.collect()) == [0, 10]
    assert store.read(spark, "t").columns == ["id", "y", "z"]
    # What was read before the replacements still reads.
    assert t.count() == 2 and t.columns == ["id", "y"]


def test_results_outlive_a_rerun_and_failures_leave_the_table(spark, scratch):
    store = store_in(scratch)
    first = store.overwrite(spark.range(5), "t")
    second = store.overwrite(spark.range(3), "t")
    assert (first.count(), second.count(), store.read(spark, "t").count()) == (5, 3, 3)
    with pytest.raises(PySparkException):
        store.overwrite(spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long").alias("id")), "t")
    assert store.read(spark, "t").count() == 3
    assert store.append(spark.range(2), "t").count() == 5


def test_history_build_reruns_to_equal_tables(spark, scratch):
    store = store_in(scratch)
    csv = write_csv(f"{scratch}/csv", CSV_LINES * 3)
    first = build_incident_history(spark, csv, store)
    counts = dict(first.row_counts)
    priors = sorted(tuple(r[:4]) for r in first.priors.collect())
    second = build_incident_history(spark, csv, store)
    assert second.row_counts == counts == {"raw": 12, "typed": 12, "enriched": 9, "priors": 1}
    assert sorted(tuple(r[:4]) for r in store.read(spark, PRIORS_TABLE).collect()) == priors
    fallback = build_incident_history(spark, csv, store, rules_fallback=True)
    assert "dow" in fallback.enriched.columns and fallback.row_counts["enriched"] == 12


def test_view_reflects_appended_readings(spark, scratch):
    store = store_in(scratch)
    priors = spark.createDataFrame([("I-84", 120, 30.0, 7, ["Collision"])],
                                   "road string, incident_count long, avg_duration_min double, busiest_hour int, observed_categories array<string>")
    store.overwrite(priors, PRIORS_TABLE)
    cols = "ts string, corridor string, lat double, lon double, temp_c double, precip_mm double, wind_kmh double, weather_code int"
    store.overwrite(spark.createDataFrame([("2024-10-01T10:00:00", "I-84 (Eastport)", 1.0, 1.0, 5.0, 0.0, 1.0, 0)], cols), READINGS_TABLE)
    view = define_corridor_risk_view(spark, store)
    assert [r["risk_score"] for r in view.collect()] == [2]
    store.append(spark.createDataFrame([("2024-10-01T11:00:00", "I-84 (Eastport)", 1.0, 1.0, -1.0, 6.0, 50.0, 95)], cols), READINGS_TABLE)
    again = spark.table(store.name("corridor_risk_view"))
    want = corridor_risk(store.read(spark, READINGS_TABLE), priors)
    assert sorted(again.collect()) == sorted(want.collect())
    assert [r["risk_score"] for r in again.collect()] == [72]


def test_end_to_end_rerun_adds_no_readings(spark, scratch):
    store = store_in(scratch)
    csv = write_csv(f"{scratch}/csv", CSV_LINES * 3)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    with open(f"{landing}/weather_1.json", "w") as f:
        f.write('{"ts": "2024-10-01T10:00:00", "corridor": "I-84 (Eastport)", "lat": 1, "lon": 2, "temp_c": 1, "precip_mm": 0, "wind_kmh": 3, "weather_code": 95}\n')
    run = run_traffic_risk(spark, csv, landing, store, f"{scratch}/chk")
    alerts = run.alerts.collect()
    assert [r["corridor"] for r in alerts] == ["I-84 (Eastport)"] and alerts[0]["risk_score"] == 40
    run2 = run_traffic_risk(spark, csv, landing, store, f"{scratch}/chk")
    assert run2.readings.count() == 1
    assert sorted(run2.alerts.collect()) == sorted(alerts)
    assert run2.readings.columns == list(READING_COLUMNS)


def test_whole_job_keeps_failed_model_calls_visible(spark, scratch):
    csv, store, landing = f"{scratch}/incidents.csv", store_in(scratch), f"{scratch}/landing"
    os.makedirs(landing)
    with open(csv, "w") as f:
        f.write("\n".join([HEADER, *CSV_LINES]) + "\n")

    # Made-up models: one fails on a single text, the other returns fields of the caller's choice.
    def classify(texts):
        if texts.str.contains("Stalled").any():
            raise ValueError("no answer")
        return texts.map(lambda text: "Collision")

    def extract(texts):
        return texts.map(lambda text: {"lanes": len(text)})

    run = run_traffic_risk(spark, csv, landing, store, f"{scratch}/chk", enrich=model_enrich(classify, extract, ["lanes"]))
    rows = {r["description"]: r for r in run.history.enriched.collect()}
    failed = rows["Stalled truck"]
    assert failed["incident_category"] is None and "no answer" in failed["model_error"] and failed["extract_error"] is None
    crash = rows["Crash on I-84, police on scene"]
    assert (crash["incident_category"], crash["model_error"], crash["extracted_fields"].asDict()) == ("Collision", None, {"lanes": "30"})


def test_overwrite_leaves_foreign_files_alone(spark, scratch):
    store = store_in(scratch)
    os.makedirs(store.path("t"))
    with open(os.path.join(store.path("t"), "keep.txt"), "w") as f:
        f.write("not a table")
    assert store.overwrite(spark.range(1), "t").count() == 1
    assert os.path.exists(os.path.join(store.path("t"), "keep.txt"))


def test_shuffle_partitions_are_an_explicit_argument(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        configure_session(spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        configure_session(spark, shuffle_partitions=5)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_quarantine_lines_stores_text_and_reason(spark, scratch):
    from roadcast.operators.quality import quarantine_lines

    store = store_in(scratch)
    corridors = spark.createDataFrame([("SR-180", 1.0, 2.0)], "corridor string, lat double, lon double")
    # Made-up landed lines: one valid, one cut off, one unknown corridor.
    lines = spark.createDataFrame(
        [("weather_1.json", 1, '{"ts": "2024-10-01T10:00:00", "corridor": "SR-180"}'),
         ("weather_1.json", 2, '{"ts": "2024-10-01T10:0'),
         ("weather_2.json", 1, '{"ts": "2024-10-01T10:00:00", "corridor": "sr-180"}')],
        "landed_file string, line_no int, line string",
    )
    stored = quarantine_lines(lines, corridors, store)
    got = sorted((r["landed_file"], r["line_no"], r["reason"]) for r in stored.collect())
    assert got == [("weather_1.json", 2, "malformed"), ("weather_2.json", 1, "unknown_corridor")]
    assert store.read(spark, "reading_quarantine").where(F.col("line").isNotNull()).count() == 2


def test_jobs_take_table_names(spark, scratch):
    from roadcast.plans.jobs import TableNames

    store = store_in(scratch)
    names = TableNames(raw="raw_x", typed="typed_x", enriched="enriched_x", priors="priors_x")
    build = build_incident_history(spark, write_csv(f"{scratch}/csv", CSV_LINES * 3), store, names=names)
    assert build.row_counts["priors"] == 1
    assert spark.catalog.tableExists(store.name("priors_x")) and not spark.catalog.tableExists(store.name(PRIORS_TABLE))


def test_quarantine_repair_can_be_repeated(spark, scratch):
    from roadcast.operators.quality import quarantine_lines, repair_quarantine

    store = store_in(scratch)
    corridors = spark.createDataFrame([("I-84 (Eastport)",), ("SR-18",), ("sr-18",)], "corridor string")
    line = lambda corridor, code: f'{{"ts":"2024-10-01T10:00:00","corridor":"{corridor}","weather_code":{code}}}'
    # Made-up lines; the first three can be repaired, the rest are malformed, ambiguous, unknown, no whole number, text, without ts.
    lines = [line("i-84 (eastport) ", 61), line("I-84 (Eastport)", "61.0"), line(" I-84 (EASTPORT)", "6.1e1"), "{", line("Sr-18", 1), line("I-9", 1),
             line("SR-18", 3.5), line("SR-18", '"61.0"'), '{"corridor":"SR-18"}', line("SR-18", "1e300")]
    landed = spark.createDataFrame([("f", at, text) for at, text in enumerate(lines)], "landed_file string, line_no int, line string")
    rejected = quarantine_lines(landed, corridors, store)
    assert rejected.count() == len(lines)
    store.overwrite(spark.createDataFrame([], "landed_file string, line_no int, ts string, corridor string, lat double, lon double, temp_c double, "
                                              "precip_mm double, wind_kmh double, weather_code int, repaired_from string"), "readings")
    want = [(at, "I-84 (Eastport)", 61) for at in range(3)]
    for attempt in range(3):
        if attempt == 1:  # as if the first run had failed before the quarantine was cleared
            store.overwrite(rejected, "reading_quarantine")
        got = repair_quarantine(corridors, store, "readings").select("line_no", "corridor", "weather_code").collect()
        assert sorted(map(tuple, got)) == want
        left = store.read(spark, "reading_quarantine").select("line_no", "reason").collect()
        assert sorted(map(tuple, left)) == list(enumerate(["malformed", "unknown_corridor", "unknown_corridor", "bad_code", "bad_code", "missing_ts", "bad_code"], 3))
