"""Time parsing for incident exports and reading clocks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col

# Incident exports write local times as month/day/year hour:minute, e.g. 1/3/2016 7:05.
INCIDENT_TIME_FORMAT = "M/d/yyyy H:mm"
# The exact text shape accepted: 1-2 digit month, day and hour, 4-digit year,
# 2-digit minutes, nothing around it.  Anything else reads as NULL.
INCIDENT_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"

# Reading clocks are ISO 8601 in UTC without offset, with an optional fraction.
ISO_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def parse_incident_time(text: ColumnOrName) -> Column:
    """Timestamp from ``M/d/yyyy H:mm`` text; NULL for any other text.

    Impossible dates (30 February, month 13, hour 24) also give NULL.  The
    shape test keeps the parser from accepting leading spaces, two-digit
    years or trailing seconds.
    """
    t = col(text)
    return F.when(t.rlike(INCIDENT_TIME_SHAPE), F.try_to_timestamp(t, F.lit(INCIDENT_TIME_FORMAT)))


def time_text_fails(text: ColumnOrName) -> Column:
    """True when text is present but does not parse as an incident time."""
    t = col(text)
    return t.isNotNull() & parse_incident_time(t).isNull()


def duration_minutes(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole minutes from start to end as a double; negative allowed.

    Both times are minute-aligned, so the difference of epoch seconds is an
    exact multiple of 60.
    """
    secs = F.unix_seconds(col(end)) - F.unix_seconds(col(start))
    return (secs / F.lit(60)).cast("double")


def parse_iso_utc(text: ColumnOrName) -> Column:
    """Timestamp from ISO ``yyyy-MM-ddTHH:mm:ss[.fraction]`` text, else NULL.

    A fraction may have any length; digits beyond microseconds are dropped.
    """
    t = col(text)
    return F.when(t.rlike(ISO_TIME_SHAPE), F.try_to_timestamp(F.regexp_replace(t, r"(\.[0-9]{6})[0-9]+$", "$1")))


def minutes_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Minutes from ``earlier`` to ``later`` as a double, at microsecond precision."""
    micros = F.unix_micros(col(later)) - F.unix_micros(col(earlier))
    return micros.cast("double") / F.lit(60_000_000.0)
