"""Joins to the latest earlier row, split by time."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, states: DataFrame, key: str, event_time: str, state_time: str, max_age: timedelta) -> DataFrame:
    """Each event with `state`, a struct of the key's latest state row that is not after it and at most `max_age` old, or NULL.

    Time is cut into spans of `max_age`, so the state in force lies in the event's
    own span or is the newest one of the span before.  Events and states of a key
    and span are sorted together with those newest ones: no task holds all rows of
    a key, and no event is paired with states that are not in force.  Of states
    with equal times the one with the greatest remaining columns counts (compared
    in their order, NULL lowest).  Events without key or time keep a NULL state.
    """
    span = int(max_age / timedelta(microseconds=1))
    values = [name for name in states.columns if name != key]
    ordered = [state_time, *(name for name in values if name != state_time)]
    dated = states.where(F.col(key).isNotNull() & F.col(state_time).isNotNull())
    one_each = dated.groupBy(key, F.col(state_time).alias("_at")).agg(F.max(F.struct(*ordered)).alias("state"))
    own = one_each.withColumn("_span", F.floor(F.unix_micros("_at") / span))
    newest = own.groupBy(key, "_span").agg(F.max(F.struct("_at", "state")).alias("_last"))
    handed_on = newest.select(key, F.col("_last._at").alias("_at"), F.col("_last.state").alias("state"), (F.col("_span") + 1).alias("_span"))

    event = F.struct(*events.columns).alias("_event")
    asked = events.select(F.col(key), F.col(event_time).alias("_at"), F.floor(F.unix_micros(event_time) / span).alias("_span"), event)
    together = asked.unionByName(own.unionByName(handed_on), allowMissingColumns=True)
    # At one time states come before events.
    until_now = Window.partitionBy(key, "_span").orderBy("_at", F.col("_event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = together.withColumn("state", F.last("state", ignorenulls=True).over(until_now)).where(F.col("_event").isNotNull())
    in_force = F.unix_micros("_at") - F.unix_micros(F.col("state")[state_time]) <= span
    return found.select("_event.*", F.when(in_force, F.col("state")).alias("state"))
