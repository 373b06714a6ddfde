"""Weather readings: the landed JSON-lines schema and provider responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadcast.functions.common import ColumnOrName, col

# Fixed schema of one landed reading line.
READING_SCHEMA = (
    "ts: string, corridor: string, lat: double, lon: double, "
    "temp_c: double, precip_mm: double, wind_kmh: double, weather_code: int"
)
READING_COLUMNS = ("ts", "corridor", "lat", "lon", "temp_c", "precip_mm", "wind_kmh", "weather_code")

# Only what the JSON standard allows: double quotes, and no NaN or Infinity.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A member that no line or response has; it shows where one ends.
END_MARKER = "_end_of_text"

# Provider response: the fields read from the ``current`` object.
CURRENT_TYPED = "struct<temperature_2m:double,precipitation:double,wind_speed_10m:double,weather_code:int>"


def only_object(text: ColumnOrName, members: str) -> Column:
    """An array of one struct of the named members (as in a schema) if the text is one valid JSON object, else of one NULL.

    A JSON parser stops after the first value of a text and ignores what follows.
    So the text is read as the first element of an array whose second one is a
    marker: anything but a single object moves or hides the marker.  The text is
    parsed once; the checks work on the result.
    """
    marked = F.concat(F.lit("["), col(text), F.lit(f',{{"{END_MARKER}":true}}]'))
    parsed = F.from_json(marked, f"array<struct<{members}, {END_MARKER}: boolean>>", STRICT_JSON)

    def checked(elements: Column) -> Column:
        complete = (F.size(elements) == 2) & F.get(elements, F.lit(1)).getField(END_MARKER)
        return F.when(complete, F.get(elements, F.lit(0)).dropFields(END_MARKER))

    return F.transform(F.array(parsed), checked)


def parse_reading_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("landed_file", "line_no")) -> DataFrame:
    """Landed lines to typed readings, keeping the line's identifying columns.

    The one parser for landed lines, used by batch datasets and streams alike:
    absent or null gives NULL; an integer in a double field is that number; a
    weather code not written as an integer (``61.0``) is NULL while the other
    fields stay; a line that is not exactly one JSON object (blank included)
    gives one row of NULLs.

    Fields come out of a generator, which the optimizer neither repeats for each
    column nor copies into filters, so each line is parsed once.
    """
    kept = [c for c in keep if c in lines.columns]
    return lines.select(*kept, F.inline_outer(only_object(line_col, READING_SCHEMA)))


def flatten_responses(responses: DataFrame) -> DataFrame:
    """Provider responses to typed readings with per-field defaults.

    One reading per response whose body is a JSON object with an object
    member ``current``; every other response (timeout, HTTP error page,
    cut-off body, missing ``current``) gives no row.  Status is not consulted.

    temp_c is NULL when absent or null; precip_mm and wind_kmh are 0 when
    absent or null; weather_code is 0 when absent and NULL when null or not an
    integer.
    """
    zero = F.lit(0.0)
    # Only a response without a typed code is parsed again, to tell an absent code from a null one.
    members = F.from_json("body", "struct<current: map<string,string>>", STRICT_JSON).getField("current")
    out = responses.select(
        "response_id",
        F.col("fetched_at").alias("ts"),
        "corridor",
        "lat",
        "lon",
        "body",
        F.inline_outer(only_object("body", f"current: {CURRENT_TYPED}")),
    ).where(F.col("current").isNotNull())
    return out.select(
        "response_id",
        "ts",
        "corridor",
        "lat",
        "lon",
        F.col("current.temperature_2m").alias("temp_c"),
        F.coalesce(F.col("current.precipitation"), zero).alias("precip_mm"),
        F.coalesce(F.col("current.wind_speed_10m"), zero).alias("wind_kmh"),
        F.when(F.col("current.weather_code").isNotNull(), F.col("current.weather_code"))
        .when(~F.map_contains_key(members, "weather_code"), F.lit(0))
        .alias("weather_code"),
    )


def response_outcome(status: ColumnOrName = "status", body: ColumnOrName = "body") -> Column:
    """``timeout``, ``http_error``, ``unusable`` or ``usable`` for one request.

    A NULL status is a timeout; any status but 200 is an HTTP error; a 200
    whose body is not a JSON object with an object member ``current`` is
    unusable.
    """
    s = col(status)
    has_current = F.get(only_object(body, "current: map<string,string>"), F.lit(0)).getField("current").isNotNull()
    return (
        F.when(s.isNull(), F.lit("timeout"))
        .when(s != 200, F.lit("http_error"))
        .when(has_current, F.lit("usable"))
        .otherwise(F.lit("unusable"))
    )
