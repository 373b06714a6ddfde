"""Road and corridor matching keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col

# Characters kept in a matching key after upper-casing.
KEY_DROP_PATTERN = "[^A-Z0-9]"
# Road keys shorter than this never match a corridor.
MIN_ROAD_KEY_LENGTH = 3


def road_key(name: ColumnOrName) -> Column:
    """Upper-case the name, then drop every character but A-Z and 0-9.

    Letter case, spacing and punctuation never change the key, and accented
    letters are dropped after upper-casing.  The rule is idempotent.
    """
    return F.regexp_replace(F.upper(col(name)), KEY_DROP_PATTERN, "")


def key_parts(key: ColumnOrName, size: int = MIN_ROAD_KEY_LENGTH) -> Column:
    """Every stretch of `size` characters of the key as an array of (at, part); empty for a shorter key.

    A road key that lies inside a corridor key starts with one of these parts, at
    the place where it lies.  Joining on the part leaves few pairs to compare in
    full, and the array grows with the key's length alone.
    """
    k = col(key)
    places = F.when(F.length(k) >= size, F.sequence(F.lit(1), F.length(k) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda at: F.struct(at.alias("at"), F.substring(k, at, F.lit(size)).alias("part")))
