"""The incident history kept current from export to export: one row per incident, its newest version.

Exports repeat incidents and send revised ones again.  An update types the export,
keeps each incident's newest version of all that were ever sent, asks the text model
only about descriptions it has not seen, and derives the road priors from the result.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.operators.incidents import ENRICHED_COLUMNS, newest_versions, road_priors, rule_enrich, type_incidents
from roadcast.plans.jobs import PRIORS_TABLE
from roadcast.sources.tables import TableStore

HISTORY_TABLE = "incident_history"
TEXTS_TABLE = "incident_texts"
# What a text model says of a description.
ANSWERS = ("incident_category", "extracted_fields")
# The history is stored in so many parts by incident id; an update rewrites those it changes.
PARTS = 32


@dataclass
class HistoryUpdate:
    """The history after an update and what the update did to it."""

    history: DataFrame
    priors: DataFrame
    added: int
    replaced: int


def update_history(export: DataFrame, store: TableStore, enrich: Callable[[DataFrame], DataFrame] = rule_enrich) -> HistoryUpdate:
    """Apply an incident export (all columns text) to the stored history; the first one creates it.

    Rows without a description are skipped.  An older version never replaces a newer
    one, so exports may come in any order, and again.  ``enrich`` is called with one
    typed row for each new description (see ``enrich_incidents``).  Answers are stored
    before the history, and the history before the priors: a run that fails leaves
    the earlier history readable, and can be repeated.
    """
    spark = export.sparkSession
    sent = newest_versions(type_incidents(export).where(F.col("description").isNotNull()).withColumnRenamed("weather", "weather_raw")).persist()
    try:
        _answer_new_texts(sent, store, enrich)
        answers = store.read(spark, TEXTS_TABLE)
        part = F.pmod(F.xxhash64("incident_id"), F.lit(PARTS)).cast("int").alias("part")
        new = sent.join(answers, "description", "left").select(*ENRICHED_COLUMNS, part, F.lit(False).alias("_stored"))
        if not spark.catalog.tableExists(store.name(HISTORY_TABLE)):
            added, replaced = sent.count(), 0
            store.replace_partitions(new.drop("_stored"), HISTORY_TABLE, "part")
        else:
            known = store.read(spark, HISTORY_TABLE)
            both = known.withColumn("_stored", F.lit(True)).unionByName(new)
            # Of equal versions the stored one stays.
            merged = newest_versions(both, also=("_stored",)).persist()
            before = known.select("incident_id").withColumn("_known", F.lit(True))
            changes = merged.where(~F.col("_stored")).join(before, "incident_id", "left").groupBy("part").agg(F.count("*").alias("n"), F.count("_known").alias("known")).collect()
            replaced = sum(row["known"] for row in changes)
            added = sum(row["n"] for row in changes) - replaced
            if changes:
                store.replace_partitions(merged.where(F.col("part").isin([row["part"] for row in changes])).drop("_stored"), HISTORY_TABLE, "part")
            merged.unpersist()
    finally:
        sent.unpersist()
    history = store.read(spark, HISTORY_TABLE).select(*ENRICHED_COLUMNS)
    return HistoryUpdate(history, store.overwrite(road_priors(history), PRIORS_TABLE), added, replaced)


def _answer_new_texts(sent: DataFrame, store: TableStore, enrich: Callable[[DataFrame], DataFrame]) -> None:
    """Store the model's answers for descriptions that have none yet."""
    spark = sent.sparkSession
    texts = sent.select("description").distinct()
    if spark.catalog.tableExists(store.name(TEXTS_TABLE)):
        texts = texts.join(store.read(spark, TEXTS_TABLE), "description", "left_anti")
    asked = texts.select(*[F.col(name) if name == "description" else F.lit(None).cast(kind).alias("weather" if name == "weather_raw" else name) for name, kind in sent.dtypes])
    store.append(enrich(asked).select("description", *ANSWERS), TEXTS_TABLE)
