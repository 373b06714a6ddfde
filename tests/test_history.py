"""Updates of the stored incident history, on the input tables and made-up exports."""

import random
import uuid

from pyspark.sql import functions as F

from roadcast.operators.incidents import rule_enrich
from roadcast.plans import inputs, reference_sql
from roadcast.plans.history import update_history
from roadcast.sources.tables import TableStore
from tests.compare import duck_rows, duckdb_over, spark_rows
from tests.conftest import tables


def test_history_does_not_depend_on_the_spread_of_exports(spark, scratch):
    raw = inputs.raw_incidents(spark, tables("sf0.001"))
    sql = "WITH " + ",".join([reference_sql._TYPED, reference_sql._ENRICHED, reference_sql._NEWEST]) + " SELECT * EXCLUDE (rn) FROM newest"
    want = duck_rows(duckdb_over(tables("sf0.001")), sql)
    late = F.coalesce(F.col("description").contains("(revised)"), F.lit(False)) | F.coalesce(F.col("start_time").startswith("12/"), F.lit(False))
    asked = spark.sparkContext.accumulator(0)

    def counted(typed):
        asked.add(typed.count())
        return rule_enrich(typed)

    for name, exports in {"in_order": [raw.where(~late), raw.where(late), raw.where(late)], "reversed": [raw.where(late), raw.where(~late), raw]}.items():
        store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/{name}")
        before = asked.value
        updates = [update_history(export, store, counted) for export in exports]
        assert spark_rows(updates[-1].history.drop("extracted_fields")) == want
        assert sum(update.added for update in updates) == sum(want.values()) and updates[0].replaced == 0
        assert (updates[2].added, updates[2].replaced) == (0, 0)
        # Each description was classified once, in whatever export it came.
        assert asked.value - before == raw.where("description IS NOT NULL").select("description").distinct().count()
        assert updates[-1].priors.agg(F.min("incident_count")).first()[0] >= 5


def test_versions_replace_only_older_ones(spark, scratch):
    columns = "incident_id string, n_tmc string, direction string, road_inc string, road_tmc string, start_time string, end_time string, description string, weather string"
    # Made-up versions of one incident, and one without a description.
    version = lambda end, text, road="I-84": ("7", None, None, road, None, "1/3/2024 7:00", end, text, None)
    versions = [version(None, "Crash"), version("1/3/2024 7:30", "Crash"), version("1/3/2024 8:00", "Crash (revised)"), version("1/3/2024 8:00", "Crash (revised)", "I-9"), version("1/4/2024 8:00", None)]
    random.Random(3).shuffle(versions)
    store = TableStore(f"t_{uuid.uuid4().hex[:8]}", f"{scratch}/tables")
    for one in versions:
        last = update_history(spark.createDataFrame([one], columns), store)
    (row,) = last.history.collect()
    assert (str(row["end_time"]), row["description"], row["road_inc"], row["incident_category"]) == ("2024-01-03 08:00:00", "Crash (revised)", "I-9", "Collision")
