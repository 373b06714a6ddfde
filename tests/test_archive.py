"""The readings archive, on made-up readings."""

import os
import random
import uuid

from roadcast.sources.readings import READING_SCHEMA
from roadcast.sources.tables import TableStore
from roadcast.streaming.archive import add_to_archive, archive_landing
from roadcast.streaming.ingest import drain


def made_up(days=4):
    draw = random.Random(1)
    rows = [(f"2024-10-0{1 + n % days}T10:{n % 60:02}:00", f"I-{n % 7}", 1.0, 2.0, draw.choice([None, 5.0]), 0.0, 1.0, n % 3) for n in range(300)]
    odd = [(None,) * 8, ("no time", "I-1", 1.0, 2.0, None, 0.0, 1.0, None), ("2024-10-01T23:59:59.999999", "I-1", None, None, None, -0.0, None, None)]
    return [*rows, *odd, *odd, *rows[:50]]


def files_of(store):
    return {os.path.join(at, name): os.stat(os.path.join(at, name)).st_mtime_ns for at, _, names in os.walk(store.base_path) for name in names}


def test_archive_gains_only_new_readings_and_days(spark, scratch):
    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    rows = made_up()
    frame = lambda some: spark.createDataFrame(some, READING_SCHEMA.replace(":", "")).repartition(5)
    add_to_archive(frame(rows[:200]), store)
    earlier = store.read(spark, "readings_archive")
    before, files = sorted(map(str, earlier.collect())), files_of(store)
    assert add_to_archive(frame(rows[:150]), store) == [] and files_of(store) == files
    # A late reading goes to its own day, and the other days keep their files.
    late = ("2024-10-02T00:00:00", "I-9", 1.0, 2.0, 3.0, 0.0, 1.0, 0)
    assert [str(day) for day in add_to_archive(frame([late, rows[0]]), store)] == ["2024-10-02"]
    add_to_archive(frame(rows[150:]), store)
    stored = store.read(spark, "readings_archive")
    want = {tuple(row) for row in [*rows, late]}
    got = [tuple(row)[:-1] for row in stored.collect()]
    assert len(got) == len(want) and set(got) == want
    assert all(str(row["day"]) == (row["ts"] or "None")[:10] if row["ts"] != "no time" else row["day"] is None for row in stored.collect())
    assert sorted(map(str, earlier.collect())) == before
    assert len(stored.where("day = '2024-10-02'").inputFiles()) <= 2


def test_archive_of_many_landed_files(spark, scratch):
    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    rows = spark.createDataFrame(made_up(), READING_SCHEMA.replace(":", ""))
    rows.repartition(40).write.mode("append").option("ignoreNullFields", False).json(f"{scratch}/landing")
    for _ in range(2):
        drain(archive_landing(spark, f"{scratch}/landing", store, f"{scratch}/chk"))
        files = files_of(store)
    stored = store.read(spark, "readings_archive")
    assert stored.count() == len(set(made_up())) and len(stored.inputFiles()) <= 10
    drain(archive_landing(spark, f"{scratch}/landing", store, f"{scratch}/chk"))
    assert files_of(store) == files
