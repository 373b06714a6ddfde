"""Newest row per key without a full sort or a window over raw rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadcast.sources.readings import READING_COLUMNS

# Order that decides the newest reading: greatest ts as text, then the
# remaining reading columns, each descending with NULL lowest.
READING_ORDER = ("ts", "temp_c", "precip_mm", "wind_kmh", "weather_code", "lat", "lon")


def newest_struct(order: Sequence[str], payload: Sequence[str] = ()) -> Column:
    """``max(struct(order..., payload...))``: the greatest row by ``order``.

    Struct comparison is field by field with NULL lowest, which is exactly
    "greatest first field, ties broken by the next ones".  As an aggregate it
    combines map-side, so a key with a third of all rows is reduced to one
    row per input partition before any shuffle.
    """
    fields = list(order) + [c for c in payload if c not in order]
    return F.max(F.struct(*[F.col(c) for c in fields]))


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the row greatest by ``order`` (NULL lowest)."""
    fields = list(order) + [c for c in payload if c not in order]
    return df.groupBy(*keys).agg(newest_struct(order, payload).alias("_newest")).select(
        *keys, *[F.col(f"_newest.{c}").alias(c) for c in fields]
    )


def latest_per_corridor(readings: DataFrame) -> DataFrame:
    """The newest reading of each non-NULL corridor.

    Greatest ts compared as text, ties broken by temp_c, precip_mm,
    wind_kmh, weather_code, lat and lon.  A late reading never replaces a
    newer one, and an old reading stays latest until a newer one lands.
    """
    latest = latest_per_key(readings.where(F.col("corridor").isNotNull()), ["corridor"], READING_ORDER)
    return latest.select(*READING_COLUMNS)


# Characters of a file name that name its stretch of files; landed files are named by their time in
# seconds, so a stretch is about a day.  Names of another kind make longer or shorter ones.
STRETCH_NAME_LENGTH = 13


def with_greatest_before(per_file: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of the corridor in earlier files, by file name; NULL without any.

    per_file: a row for each corridor and landed_file.  The greatest value of each
    stretch of files is carried on first and then refined within the stretch, so no
    task holds all files of a corridor.
    """
    before = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    rows = per_file.withColumn("_stretch", F.left("landed_file", F.lit(STRETCH_NAME_LENGTH)))
    stretches = rows.groupBy("corridor", "_stretch").agg(F.max(value).alias("_most"))
    carried = stretches.select("corridor", "_stretch", F.max("_most").over(before("corridor").orderBy("_stretch")).alias("_carried"))
    within = F.max(value).over(before("corridor", "_stretch").orderBy("landed_file"))
    joined = rows.withColumn("_within", within).join(carried, ["corridor", "_stretch"])
    return joined.withColumn(name, F.greatest("_within", "_carried")).drop("_stretch", "_within", "_carried")
