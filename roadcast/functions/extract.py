"""Rule-based field extraction from incident descriptions.

These patterns are the offline default of the text-extraction operator; a
user-supplied model can replace them (see ``roadcast.operators.text_models``).
Each field is the first match in the lower-cased description, or NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col

# Field names of the extracted record, in order.
EXTRACTED_FIELDS = ("road", "direction", "severity", "involves_emergency_vehicles")

# Numbered routes: interstate, US, state, county and similar prefixes.
ROAD_PATTERN = r"\b((?:i|us|sr|cr|md|rt|route)[- ]?[0-9]+)\b"
# Named streets: one or two words followed by a street-type suffix.
STREET_PATTERN = (
    r"\b(?:on|at|near)\s+((?:[a-z]+\s){1,2}(?:st|street|ave|avenue|blvd|ln|lane|rd|road|dr|drive|way|pkwy|hwy|ct|pl))\b"
)
# Compass direction, with or without the "bound" suffix.
DIRECTION_PATTERN = r"\b(north|south|east|west)(?:bound)?\b"
SEVERITY_PATTERN = r"\b(minor|moderate|major|severe|fatal)\b"
EMERGENCY_PATTERN = r"\b(police|fire|medic|medics|ambulance|ems|trooper|troopers)\b"


def _first(text: Column, pattern: str) -> Column:
    found = F.regexp_extract(text, pattern, 1)
    return F.when(found != "", found)


def extract_fields(description: ColumnOrName) -> Column:
    """Record of road, direction, severity and emergency involvement.

    road is a numbered route upper-cased with a hyphen between prefix and
    number (``I-84``), else a named street after "on", "at" or "near"
    (``Birch St``);
    direction is capitalised (``North``); severity is lower case;
    involves_emergency_vehicles is ``true``/``false`` text, NULL for NULL text.
    """
    d = F.lower(col(description))
    route = F.upper(F.regexp_replace(_first(d, ROAD_PATTERN), r"^([a-z]+)[- ]?([0-9]+)$", "$1-$2"))
    street = F.initcap(F.regexp_replace(_first(d, STREET_PATTERN), r"\s+", " "))
    road = F.coalesce(route, street)
    direction = F.initcap(_first(d, DIRECTION_PATTERN))
    severity = _first(d, SEVERITY_PATTERN)
    emergency = F.when(d.isNotNull(), F.when(d.rlike(EMERGENCY_PATTERN), F.lit("true")).otherwise(F.lit("false")))
    return F.struct(
        road.alias("road"),
        direction.alias("direction"),
        severity.alias("severity"),
        emergency.alias("involves_emergency_vehicles"),
    )
