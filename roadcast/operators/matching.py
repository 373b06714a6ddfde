"""Matching monitored corridors to per-road history.

A road matches a corridor when the road's key lies inside the corridor's
key (``roadcast.functions.keys``), ignoring token boundaries: ``SR-18``
lies inside ``SR-180``.  Among a corridor's matches the most specific wins:
longest road text, then most incidents, then the smallest road.

The containment test is run as an equi-join: every stretch of the minimum length
in a corridor key is joined to the road keys that begin with it, and a pair counts
where the whole road key first lies at that place.  That is exact, needs no
nested-loop join and no candidate cap, grows with the length of a name and not its
square, and lets the optimizer pick a broadcast or shuffle join from sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.functions.keys import MIN_ROAD_KEY_LENGTH, key_parts, road_key


def match_order():
    """Most specific first: longest road text, most incidents, then smallest road."""
    return (F.length("road").desc(), F.col("incident_count").desc(), F.col("road").asc())


def road_keys(raw: DataFrame, road_col: str = "road_inc") -> DataFrame:
    """Each distinct non-NULL road name and its matching key."""
    names = raw.where(F.col(road_col).isNotNull()).select(road_col).distinct()
    return names.select(road_col, road_key(road_col).alias("road_key"))


def containment_join(
    corridors: DataFrame,
    priors: DataFrame,
    corridor_col: str = "corridor",
    road_col: str = "road",
    min_len: int = MIN_ROAD_KEY_LENGTH,
) -> DataFrame:
    """Pairs of corridor and prior road whose key lies inside the corridor key.

    Returns the corridor and prior columns plus ``corridor_key`` and
    ``road_key``.  Roads whose key is shorter than ``min_len`` never match.
    """
    parts = corridors.withColumn("corridor_key", road_key(corridor_col)).select("*", F.inline(key_parts("corridor_key", min_len)))
    keyed = priors.select("*", road_key(road_col).alias("road_key")).where(F.length("road_key") >= min_len)
    return parts.join(keyed, lies_at("corridor_key", "road_key", min_len)).drop("at", "part")


def lies_at(corridor_key: str, road_key: str, min_len: int) -> Column:
    """Join condition: the road key first lies in the corridor key at the place `at`, where the part `part` is."""
    return (F.col("part") == F.substring(road_key, 1, min_len)) & (F.position(road_key, corridor_key) == F.col("at"))


def unmonitored_roads(corridors: DataFrame, priors: DataFrame, min_len: int = MIN_ROAD_KEY_LENGTH) -> DataFrame:
    """Roads with history whose key lies in no corridor's key, ranked by incidents, then key.

    Priors with one key are one road; ``spellings`` holds their texts.  Keys shorter
    than ``min_len``, which no corridor could match, are left out.
    """
    keyed = priors.withColumn("road_key", road_key("road")).where(F.length("road_key") >= min_len)
    roads = keyed.groupBy("road_key").agg(F.sum("incident_count").alias("incidents"), F.array_sort(F.collect_list("road")).alias("spellings"))
    parts = corridors.select(road_key("corridor").alias("_key")).distinct().select("_key", F.inline(key_parts("_key", min_len)))
    unseen = roads.join(parts, lies_at("_key", "road_key", min_len), "left_anti")
    # One row for each road name, so the ranking fits one task.
    return unseen.withColumn("rank", F.row_number().over(Window.orderBy(F.col("incidents").desc(), "road_key")))


def rank_matches(pairs: DataFrame, corridor_col: str = "corridor") -> DataFrame:
    """Number each corridor's candidate roads from 1, most specific first.

    The window partitions by corridor; its rows are that corridor's matching
    roads.
    """
    w = Window.partitionBy(corridor_col).orderBy(*match_order())
    return pairs.withColumn("match_rank", F.row_number().over(w))


def best_road_match(
    corridors: DataFrame,
    priors: DataFrame,
    corridor_col: str = "corridor",
    keep_unmatched: bool = False,
    min_len: int = MIN_ROAD_KEY_LENGTH,
) -> DataFrame:
    """Each corridor row with its most specific prior road and the prior's columns.

    One pass: the parts of every corridor row's key (an empty one for a key
    that is too short) are left-joined to the prior road keys and ranked per
    corridor, matched roads first.  The corridor rows' own columns are carried
    through, so the newest readings can be matched directly.  With
    ``keep_unmatched`` corridors without a match keep NULL prior columns;
    otherwise they are dropped.
    """
    prior_cols = [c for c in priors.columns if c not in corridors.columns]
    parts = corridors.withColumn("_key", road_key(corridor_col)).select("*", F.inline_outer(key_parts("_key", min_len)))
    keyed = priors.select(*prior_cols, road_key("road").alias("_road_key")).where(F.length("_road_key") >= min_len)
    pairs = parts.join(keyed, lies_at("_key", "_road_key", min_len), "left")
    w = Window.partitionBy(corridor_col).orderBy(F.col("road").isNull().asc(), *match_order())
    best = pairs.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
    if not keep_unmatched:
        best = best.where(F.col("road").isNotNull())
    return best.drop("_key", "at", "part", "_road_key", "_rank")
