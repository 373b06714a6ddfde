"""Weather in force, score backtest and duration forecast, on small made-up rows and the input tables."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from roadcast.operators.asof import latest_before
from roadcast.operators.durations import USUAL_MIN, forecast_durations
from roadcast.operators.risk import score_backtest
from roadcast.plans import inputs
from tests.conftest import tables

START = datetime(2024, 9, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("minutes", [1, 60, 1440])
def test_latest_before_equals_brute_force(spark, minutes):
    draw = random.Random(minutes)
    begin, max_age = datetime(1969, 12, 31, 20), timedelta(minutes=minutes)
    moment = lambda: begin + timedelta(seconds=30 * draw.randrange(5 * minutes))
    events = [(n, draw.choice("abc"), moment()) for n in range(200)] + [(900, None, begin), (901, "a", None), (902, "nobody", begin)]
    # Ties in time, and states exactly at an event and exactly max_age before it.
    states = [(draw.choice("ab"), moment(), draw.choice([None, 1, 2])) for _ in range(60)] + [(None, begin, 7), ("a", None, 7)]
    states += [(key, at - max_age, 3) for _, key, at in events[:20]] + [(key, at, 4) for _, key, at in events[20:40]]
    got = latest_before(spark.createDataFrame(events, "n int, k string, at timestamp_ntz").withColumn("at", F.col("at").cast("timestamp")),
                        spark.createDataFrame(states, "k string, taken timestamp_ntz, v int").withColumn("taken", F.col("taken").cast("timestamp")),
                        "k", "at", "taken", max_age)
    want = {}
    for n, key, at in events:
        fits = [(taken, v is not None, v) for k, taken, v in states if k == key and None not in (k, at, taken) and at - max_age <= taken <= at]
        want[n] = max(fits, default=(None, None, None))[::2]
    shown = got.select("n", F.col("state.taken").cast("timestamp_ntz"), "state.v").collect()
    assert len(shown) == len(events) and {row[0]: (row[1], row[2]) for row in shown} == want


def test_later_incidents_change_no_score(spark):
    readings, incidents = inputs.readings(spark, tables("sf0.001")), inputs.enriched_incidents(spark, tables("sf0.001"))
    before = score_backtest(readings, incidents, START).select("score_band", "corridor_hours").collect()
    later = incidents.where(F.col("start_time") >= F.lit(START)).withColumn("incident_id", F.concat("incident_id", F.lit("x")))
    more = incidents
    for _ in range(4):
        more = more.unionByName(later)
    after = score_backtest(readings, more, START).select("score_band", "corridor_hours").collect()
    assert before and sorted(before) == sorted(after)


def test_forecast_beats_category_medians_and_ignores_the_end(spark):
    cutoff = datetime(2024, 7, 1, tzinfo=timezone.utc)
    incidents = inputs.enriched_incidents(spark, tables("sf0.01")).persist()
    got = forecast_durations(incidents, cutoff)
    rows = got.toPandas()
    known = incidents.where("duration_min > 0").select("start_time", "duration_min", "incident_category").toPandas()
    past, later = known[known.start_time < "2024-07-01"], known[known.start_time >= "2024-07-01"]
    medians = later.incident_category.map(past.groupby("incident_category").duration_min.median())
    scored = rows[rows.duration_min > 0]
    assert (scored.duration_min - scored.predicted_min).abs().mean() < 0.95 * (later.duration_min - medians).abs().mean()
    assert len(rows) == incidents.where(F.col("start_time") >= F.lit(cutoff)).count() and (rows.predicted_min > 0).all()

    open_ended = F.when(F.col("start_time") < F.lit(cutoff), F.col("duration_min"))
    again = forecast_durations(incidents.withColumn("duration_min", open_ended).withColumn("end_time", F.lit(None).cast("timestamp")), cutoff).toPandas()
    order = ["incident_id", "start_time", "predicted_min"]
    left, right = (frame.sort_values(order).reset_index(drop=True) for frame in (rows, again))
    assert (left.incident_id == right.incident_id).all() and (left.predicted_min - right.predicted_min).abs().max() < 1e-6
    incidents.unpersist()


def test_forecast_with_little_history(spark):
    schema = StructType([StructField(field.name, field.dataType) for field in inputs.enriched_incidents(spark, tables("sf0.001")).schema])
    row = dict.fromkeys(schema.names) | {"incident_id": "1", "start_time": START}  # made up: nothing known but the start
    assert [r["predicted_min"] for r in forecast_durations(spark.createDataFrame([row], schema), START).collect()] == [USUAL_MIN]
    past = row | {"start_time": START - timedelta(days=1), "duration_min": 12.0}
    assert [r["predicted_min"] for r in forecast_durations(spark.createDataFrame([past, past, row], schema), START).collect()] == [12.0]
