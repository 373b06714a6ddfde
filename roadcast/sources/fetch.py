"""Requesting current weather for monitored locations.

The requests run on executors: locations are spread over ``parallelism``
partitions and each partition sends its requests one after another with a
per-request timeout, so at most ``parallelism`` requests are in flight.
A failed request (timeout, connection error, HTTP error) is recorded on its
own row and never affects other locations.  The output has one row per
attempted request, shaped like a provider response log, and feeds
``roadcast.sources.readings.flatten_responses``.
"""

from __future__ import annotations

import datetime as dt
import json
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import ship_package

# Public forecast endpoint and the four current-condition fields requested.
DEFAULT_ENDPOINT = "https://api.open-meteo.com/v1/forecast"
CURRENT_FIELDS = "temperature_2m,precipitation,wind_speed_10m,weather_code"
DEFAULT_TIMEOUT_S = 8.0

RESPONSE_SCHEMA = "corridor string, lat double, lon double, fetched_at string, status int, body string, error string"

# A transport takes one location row (a dict holding at least lat and lon) and
# a timeout in seconds, and returns (HTTP status, body text) or raises.
Transport = Callable[[dict[str, Any], float], tuple[int, str]]


class HttpTransport:
    """HTTP GET against the forecast endpoint, one request per location.

    Each task works on its own copy of the transport, so the connection
    session (``requests`` when installed, else the standard library) is
    opened once per partition and reused for that partition's locations.
    """

    def __init__(self, endpoint: str = DEFAULT_ENDPOINT, fields: str = CURRENT_FIELDS):
        self.endpoint = endpoint
        self.fields = fields
        self._session = None

    def _params(self, row: dict[str, Any]) -> dict[str, Any]:
        return {"latitude": row["lat"], "longitude": row["lon"], "current": self.fields, "timezone": "auto"}

    def __call__(self, row: dict[str, Any], timeout: float) -> tuple[int, str]:
        try:
            import requests
        except ImportError:
            return self._plain(row, timeout)
        if self._session is None:
            self._session = requests.Session()
        resp = self._session.get(self.endpoint, params=self._params(row), timeout=timeout)
        return resp.status_code, resp.text

    def _plain(self, row: dict[str, Any], timeout: float) -> tuple[int, str]:
        query = urllib.parse.urlencode(self._params(row))
        try:
            with urllib.request.urlopen(f"{self.endpoint}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as exc:
            return exc.code, exc.read().decode("utf-8", errors="replace")


def utc_now_text() -> str:
    """Current UTC time as ISO text with microseconds and no offset."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(timespec="microseconds")


def fetch_current_weather(
    locations: DataFrame,
    transport: Transport | None = None,
    timeout: float = DEFAULT_TIMEOUT_S,
    parallelism: int | None = None,
    clock: Callable[[dict[str, Any]], str] | None = None,
) -> DataFrame:
    """One provider request per location row; returns the response log.

    ``locations`` needs ``corridor``, ``lat`` and ``lon``; other columns are
    passed to the transport and clock (useful for replaying recorded
    responses).  ``clock`` stamps each request (default: the executor's UTC
    clock at request time).
    """
    ship_package()
    send = transport or HttpTransport()
    stamp = clock or (lambda _row: utc_now_text())
    n = parallelism or max(1, locations.sparkSession.sparkContext.defaultParallelism)

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                ts = stamp(row)
                status, body, error = None, None, None
                try:
                    status, body = send(row, timeout)
                    status = int(status)
                    if status != 200:
                        error = f"HTTPError: {status}"
                except Exception as exc:  # a failed request only skips its own location
                    error = f"{type(exc).__name__}: {exc}"
                out.append({"corridor": row["corridor"], "lat": row["lat"], "lon": row["lon"],
                            "fetched_at": ts, "status": status, "body": body, "error": error})
            yield pd.DataFrame(out, columns=["corridor", "lat", "lon", "fetched_at", "status", "body", "error"]).astype(
                {"status": "Int32"}
            )

    return locations.repartition(n).mapInPandas(run, RESPONSE_SCHEMA)


def with_response_ids(responses: DataFrame) -> DataFrame:
    """Give each fetched response a unique id (unique within one evaluation)."""
    return responses.withColumn("response_id", F.monotonically_increasing_id())


def recorded_body(row: dict[str, Any]) -> str:
    """Serialise a row's reading fields as a provider body (for offline replays and tests)."""
    return json.dumps({"current": {k: row.get(k) for k in CURRENT_FIELDS.split(",")}})
