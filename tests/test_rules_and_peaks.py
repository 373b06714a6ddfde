"""Trial scoring rules and open-incident peaks on small made-up rows with results worked out by hand."""

import os
from datetime import datetime

from roadcast.functions.scoring import DEFAULT_RULES
from roadcast.operators.incidents import open_incidents_peak
from roadcast.plans import datasets

TABLES = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_open_incidents_peak(spark):
    rows = [
        ("A", "1", "1/1/2024 10:00", "1/1/2024 11:00"),
        ("A", "1", "1/1/2024 10:00", "1/1/2024 11:00"),  # a repeat
        ("A", "2", "1/1/2024 11:00", "1/1/2024 12:00"),  # begins as the first ends
        ("A", "3", "1/1/2024 23:30", "1/3/2024 0:30"),
        ("A", "4", "1/2/2024 23:50", "1/3/2024 0:10"),
        ("A", "5", "1/4/2024 5:00", "1/4/2024 5:10"),
        ("A", "5", "1/4/2024 5:05", "1/4/2024 5:30"),  # a revision
        ("A", "6", "1/4/2024 5:20", "1/4/2024 5:25"),
        ("A", "7", "1/4/2024 6:00", "1/4/2024 6:00"),
        ("A", "8", "soon", "1/4/2024 6:00"),
        (None, "1", "1/1/2024 10:00", "1/1/2024 10:01"),
        ("B", "9", None, None),
    ]
    raw = spark.createDataFrame(rows, "county string, incident_id string, start_time string, end_time string")
    got = {tuple(row) for row in open_incidents_peak(raw).collect()}
    assert got == {("A", 6, 2, datetime(2024, 1, 2, 23, 50), 25), (None, 1, 1, datetime(2024, 1, 1, 10, 0), 1)}


def test_trial_under_default_rules_changes_nothing(spark):
    rows = datasets.risk_rule_trial(spark, TABLES, DEFAULT_RULES).collect()
    assert rows and all((row["trial_score"], row["trial_rank"]) == (row["risk_score"], row["rank"]) for row in rows)


def test_trial_scores_by_the_given_rules(spark):
    rules = datasets.WINTER_RULES
    inputs = {row["corridor"]: row for row in datasets.corridor_risk(spark, TABLES).collect()}
    rows = datasets.risk_rule_trial(spark, TABLES).collect()
    for row in rows:
        own = inputs[row["corridor"]]
        points = next((points for points, codes in rules.code_bands if own["weather_code"] in codes), 0)
        points += 15 * ((own["wind_kmh"] or 0) > 30) + 15 * ((own["precip_mm"] or 0) > 2)
        points += 20 * (own["temp_c"] is not None and own["temp_c"] < 0) + min(30, own["incident_count"] // 100)
        assert row["trial_score"] == min(90, points)
    assert [row["trial_rank"] for row in sorted(rows, key=lambda row: (-row["trial_score"], row["corridor"]))] == list(range(1, len(inputs) + 1))
