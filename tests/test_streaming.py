"""Stream ingest, restart and stateful views on small made-up landing files."""

import json
import os
import uuid

from pyspark.sql import functions as F

from roadcast.operators.latest import latest_per_corridor
from roadcast.operators.quality import precip_timeseries
from roadcast.operators.risk import corridor_risk
from roadcast.session import LISTING_TASKS, configure_session
from roadcast.sources.landing import read_landing
from roadcast.sources.readings import READING_COLUMNS, parse_reading_lines
from roadcast.sources.tables import TableStore
from roadcast.streaming import state
from roadcast.streaming.ingest import drain, ingest_readings, ingest_with_quarantine, reading_stream


def reading(ts, corridor="I-84 (Eastport)", temp=5.0, precip=0.0, wind=10.0, code=1):
    return {"ts": ts, "corridor": corridor, "lat": 41.6, "lon": -88.3, "temp_c": temp,
            "precip_mm": precip, "wind_kmh": wind, "weather_code": code}


def land(folder, lines):
    """Write one landing file (made-up readings) under a unique name."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, f"weather_{uuid.uuid4().hex}.json")
    with open(path, "w") as f:
        for line in lines:
            f.write((line if isinstance(line, str) else json.dumps(line)) + "\n")


def test_ingest_rerun_late_repeat_and_malformed(spark, scratch):
    landing, store = f"{scratch}/landing", TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    chk = f"{scratch}/chk"

    def run():
        drain(ingest_readings(spark, landing, store, chk))
        spark.catalog.refreshTable(store.name("weather_live"))
        t = store.read(spark, "weather_live")
        latest = {r["corridor"]: r["ts"] for r in latest_per_corridor(t).collect()}
        return t.count(), latest

    new, old = "2024-10-01T10:00:00.000001", "2024-10-01T09:00:00.000000"
    land(landing, [reading(old), reading(new)])
    land(landing, [])
    assert run() == (2, {"I-84 (Eastport)": new})
    assert run() == (2, {"I-84 (Eastport)": new})
    land(landing, [reading("2024-10-01T08:00:00.000000")])
    assert run() == (3, {"I-84 (Eastport)": new})
    land(landing, [reading("2024-10-01T08:00:00.000000")])
    assert run() == (4, {"I-84 (Eastport)": new})
    land(landing, ['{"ts": "2024-10-01T11:00:00.0', '{"ts": "2024-10-01T07:00:00", "corridor": "I-84 (Eastport)", "weather_code": 61.0}'])
    n, latest = run()
    assert n == 6 and latest == {"I-84 (Eastport)": new}
    t = store.read(spark, "weather_live")
    assert t.where(F.col("ts").isNull() & F.col("corridor").isNull()).count() == 1
    assert t.where(F.col("ts") == "2024-10-01T07:00:00").first()["weather_code"] is None


def _lines_df(spark, files):
    rows = [(name, i + 1, line if isinstance(line, str) else json.dumps(line)) for name, lines in files for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "landed_file string, line_no int, line string")


def test_stateful_views_equal_batch_after_every_prefix(spark, scratch):
    # Made-up files: late, repeated and malformed lines across two corridors and hours.
    files = [
        ("weather_1.json", [reading("2024-10-01T10:00:00.000001"), reading("2024-10-01T10:05:00", "SR-180", precip=6.0)]),
        ("weather_2.json", [reading("2024-10-01T09:00:00.000000", precip=2.0), "{\"ts\": \"2024", reading("2024-10-01T11:00:00", "SR-180", code=95)]),
        ("weather_3.json", [reading("2024-10-01T10:00:00.000001"), reading("2024-10-01T12:00:00", "Unknown road", temp=-3.0)]),
    ]
    corridors = spark.createDataFrame([("I-84 (Eastport)", 41.6, -88.3), ("SR-180", 41.5, -88.1)], "corridor string, lat double, lon double")
    priors = spark.createDataFrame([("I-84", 120, 30.5, 7, ["Collision"]), ("SR-18", 60, 12.0, 3, ["Debris"])],
                                   "road string, incident_count long, avg_duration_min double, busiest_hour int, observed_categories array<string>")
    landing = f"{scratch}/landing"
    for k in range(1, len(files) + 1):
        land(landing, files[k - 1][1])
        for label, build, keys in [
            ("latest", state.latest_reading_updates, ["corridor"]),
            ("risk", lambda s: state.corridor_risk_updates(s, state.corridor_matches(corridors, priors)), ["corridor"]),
            ("precip", state.precip_timeseries_updates, ["corridor", "bucket_start"]),
            ("counts", state.readings_per_corridor_updates, ["corridor"]),
        ]:
            drain(state.start_upsert_log(build(reading_stream(spark, landing)), f"{scratch}/{label}", f"{scratch}/chk_{label}", keys, merge_every=2))
        batch = parse_reading_lines(_lines_df(spark, files[:k]))
        got = state.read_upsert_log(spark, f"{scratch}/latest", ["corridor"]).select(*READING_COLUMNS)
        assert sorted(got.collect()) == sorted(latest_per_corridor(batch).collect())
        got = state.read_upsert_log(spark, f"{scratch}/risk", ["corridor"])
        want = corridor_risk(batch, priors).join(corridors.select("corridor"), "corridor")
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
        got = state.read_upsert_log(spark, f"{scratch}/precip", ["corridor", "bucket_start"])
        want = precip_timeseries(batch)
        assert sorted(got.select(*want.columns).collect()) == sorted(want.collect())
        got = state.read_upsert_log(spark, f"{scratch}/counts", ["corridor"])
        want = batch.groupBy("corridor").count().withColumnRenamed("count", "n")
        assert sorted(got.select("corridor", "n").collect(), key=str) == sorted(want.collect(), key=str)


def test_quarantine_splits_valid_and_rejected_lines(spark, scratch):
    corridors = spark.createDataFrame([("I-84 (Eastport)", 41.6, -88.3)], "corridor string, lat double, lon double")
    landing = f"{scratch}/landing"
    land(landing, [
        reading("2024-10-01T10:00:00"),
        "{\"ts\": \"2024",
        json.dumps({"corridor": "I-84 (Eastport)"}),
        reading("2024-10-01T10:00:00", "i-84 (eastport)"),
        reading("2024-10-01T10:00:00", code=61.0),
        reading("2024-10-01T10:00:00", code=None),
    ])
    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")

    def run(folder, checkpoint):
        drain(ingest_with_quarantine(spark, folder, corridors, store, checkpoint))
        spark.catalog.refreshTable(store.name("weather_live"))
        return store.read(spark, "weather_live").count()

    assert run(landing, f"{scratch}/chk") == 2
    rejects = store.read(spark, "reading_quarantine").collect()
    assert sorted(r["reason"] for r in rejects) == ["bad_code", "malformed", "missing_ts", "unknown_corridor"]
    assert {r["landed_file"] for r in rejects} == set(os.listdir(landing))
    assert run(landing, f"{scratch}/chk") == 2
    # Another folder under a new checkpoint starts again at batch 0 and adds its rows.
    land(f"{scratch}/other", [reading("2024-10-01T12:00:00")])
    assert run(f"{scratch}/other", f"{scratch}/chk2") == 3
    # A batch whose commit was lost runs again and replaces itself.
    os.remove(f"{scratch}/chk2/commits/0")
    if os.path.exists(f"{scratch}/chk2/commits/.0.crc"):
        os.remove(f"{scratch}/chk2/commits/.0.crc")
    assert run(f"{scratch}/other", f"{scratch}/chk2") == 3


def test_date_partitioned_ingest_prunes_days(spark, scratch):
    landing, store = f"{scratch}/landing", TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    land(landing, [reading("2024-10-01T10:00:00"), reading("2024-10-02T10:00:00"), reading("not a time")])
    drain(ingest_readings(spark, landing, store, f"{scratch}/chk", partition_by_date=True, max_files_per_trigger=1))
    t = store.read(spark, "weather_live")
    assert t.count() == 3
    day = t.where(F.col("reading_date") == "2024-10-02")
    assert day.count() == 1
    plan = day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(reading_date" in plan


def test_empty_landing_reads_as_empty_view(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    updates = state.latest_reading_updates(reading_stream(spark, landing))
    drain(state.start_upsert_log(updates, f"{scratch}/log", f"{scratch}/chk", ["corridor"]))
    view = state.read_upsert_log(spark, f"{scratch}/log", ["corridor"], updates.schema)
    assert view.count() == 0 and view.columns == updates.columns


def test_risk_stream_keeps_newest_reading_when_priors_change(spark, scratch):
    corridors = spark.createDataFrame([("I-84 (Eastport)", 41.6, -88.3)], "corridor string, lat double, lon double")
    schema = "road string, incident_count long, avg_duration_min double, busiest_hour int, observed_categories array<string>"
    landing = f"{scratch}/landing"

    def drain_with(count):
        priors = spark.createDataFrame([("I-84", count, 30.0, 7, ["Collision"])], schema)
        updates = state.corridor_risk_updates(reading_stream(spark, landing), state.corridor_matches(corridors, priors))
        drain(state.start_upsert_log(updates, f"{scratch}/log", f"{scratch}/chk", ["corridor"]))
        return state.read_upsert_log(spark, f"{scratch}/log", ["corridor"]).collect()

    land(landing, [reading("2024-10-01T11:00:00")])
    first = drain_with(100)
    land(landing, [reading("2024-10-01T09:00:00", code=95)])
    late = drain_with(2000)
    assert [(r["ts"], r["incident_count"]) for r in late] == [(r["ts"], r["incident_count"]) for r in first] == [("2024-10-01T11:00:00", 100)]
    land(landing, [reading("2024-10-01T12:00:00")])
    newer = drain_with(2000)
    assert [(r["ts"], r["incident_count"], r["risk_score"]) for r in newer] == [("2024-10-01T12:00:00", 2000, 40)]


def test_state_partitions_follow_the_argument(spark, scratch):
    landing = f"{scratch}/landing"
    land(landing, [reading("2024-10-01T10:00:00")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for wanted, stores in ((3, 3), (None, int(before))):
        updates = state.readings_per_corridor_updates(reading_stream(spark, landing))
        drain(state.start_upsert_log(updates, f"{scratch}/log{wanted}", f"{scratch}/chk{wanted}", ["corridor"], state_partitions=wanted))
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        assert len([d for d in os.listdir(f"{scratch}/chk{wanted}/state/0") if d.isdigit()]) == stores


def test_new_checkpoint_on_an_existing_log_wins(spark, scratch):
    for part, times in enumerate((["2024-10-01T10:00:00", "2024-10-01T11:00:00"], ["2024-10-01T12:00:00"])):
        for time in times:
            land(f"{scratch}/landing{part}", [reading(time)])
            updates = state.latest_reading_updates(reading_stream(spark, f"{scratch}/landing{part}"))
            drain(state.start_upsert_log(updates, f"{scratch}/log", f"{scratch}/chk{part}", ["corridor"]))
    assert [r["ts"] for r in state.read_upsert_log(spark, f"{scratch}/log", ["corridor"]).collect()] == ["2024-10-01T12:00:00"]


def test_lines_that_are_not_one_json_object_give_nulls(spark, scratch):
    good = json.dumps(reading("2024-10-01T10:00:00"))
    # Deliberately damaged lines, made up for this test.
    bad = [good + " trailing", good + good, f"{good},{good}", good.replace('"', "'"), good.replace("5.0", "NaN"), "", "[1]", f"[{good}]", f"{good}]", f"{good}] junk", f"{good}][{good}", f"{good}}}", "null"]
    batch = parse_reading_lines(_lines_df(spark, [("weather_1.json", [good, *bad])])).orderBy("line_no").collect()
    assert [r["ts"] for r in batch] == ["2024-10-01T10:00:00"] + [None] * len(bad)
    assert all(r[c] is None for r in batch[1:] for c in READING_COLUMNS)
    land(f"{scratch}/landing", [good, *bad])
    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    drain(ingest_readings(spark, f"{scratch}/landing", store, f"{scratch}/chk"))
    assert sorted(str(r["ts"]) for r in store.read(spark, "weather_live").collect()) == ["2024-10-01T10:00:00"] + ["None"] * len(bad)


def test_reading_a_view_costs_no_more_as_batches_pile_up(spark, scratch):
    newest, files = {}, []
    for batch in range(9):
        # Each batch changes one of three corridors, so the others' rows come from earlier batches.
        corridor = f"I-{batch % 3}"
        newest[corridor] = f"2024-10-01T{batch:02}:00:00"
        land(f"{scratch}/landing", [reading(newest[corridor], corridor)])
        updates = state.latest_reading_updates(reading_stream(spark, f"{scratch}/landing"))

        def run():
            drain(state.start_upsert_log(updates, f"{scratch}/log", f"{scratch}/chk", ["corridor"], state_partitions=1, merge_every=3))

        run()
        if batch == 5:  # a merged batch whose commit was lost runs again
            for name in ("5", ".5.crc"):
                os.remove(f"{scratch}/chk/commits/{name}")
            run()
        view = state.read_upsert_log(spark, f"{scratch}/log", ["corridor"])
        assert {row["corridor"]: row["ts"] for row in view.collect()} == newest
        files.append(len({os.path.dirname(path) for path in view.inputFiles()}))
    assert max(files) <= 3 and files[8] == 1


def test_many_landed_files_take_few_listing_tasks(spark, scratch):
    n_files = LISTING_TASKS + 50
    for n in range(n_files):
        land(f"{scratch}/landing", [reading(f"2024-10-01T10:00:00.{n:06}")])
    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    query = drain(ingest_readings(spark, f"{scratch}/landing", store, f"{scratch}/chk"))
    assert store.read(spark, "weather_live").count() == n_files
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(str(query.runId)) for stage in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= LISTING_TASKS


def test_a_task_reads_many_landed_files(spark, scratch):
    for n in range(600):
        land(f"{scratch}/landing", [reading(f"2024-10-01T10:00:00.{n:06}")])
    configure_session(spark)
    landed = read_landing(spark, f"{scratch}/landing")
    assert landed.count() == 600 and landed.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism + 1
