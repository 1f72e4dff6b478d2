"""Calling the forecast service once per location, on the executors.

Each location row becomes one request for four daily variables (°F and inches, the place's own
time zone, 14 past and 14 coming days by default) and one landed payload row: status and body,
or the transport error.  Requests run inside ``mapInPandas`` tasks; ``parallelism`` bounds how
many run at once across the cluster.  A task retry would call the service again, so land the
result once (write it) and replay the landed rows, never this DataFrame.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from dataclasses import dataclass
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.schema import DAILY_FIELDS, LOCATION, PAYLOAD_SCHEMA

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"

# (url, timeout seconds) -> (status or None, body or None, error or None)
Transport = Callable[[str, float], tuple]


@dataclass(frozen=True)
class Request:
    """What each call asks for."""

    base_url: str = FORECAST_URL
    past_days: int = 14
    forecast_days: int = 14
    timeout: float = 30.0


def request_url(request: Request, latitude: float, longitude: float) -> str:
    params = {
        "latitude": latitude,
        "longitude": longitude,
        "daily": ",".join(f for f in DAILY_FIELDS if f != "time"),
        "temperature_unit": "fahrenheit",
        "precipitation_unit": "inch",
        "timezone": "auto",
        "past_days": request.past_days,
        "forecast_days": request.forecast_days,
    }
    return f"{request.base_url}?{urllib.parse.urlencode(params)}"


def http_transport(url: str, timeout: float) -> tuple:
    """One GET; an HTTP error keeps its status and body, a transport failure its message."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", "replace"), None
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", "replace"), None
    except Exception as err:  # timeouts, refused connections, DNS failures
        return None, None, f"{type(err).__name__}: {err}"


def fetch_forecasts(
    locations: DataFrame,
    batch_id: int,
    request: Request = Request(),
    transport: Transport = http_transport,
    places_per_task: int = 100,
) -> DataFrame:
    """One payload row per location row: the response status and body, or the error.

    Each task calls the service for about ``places_per_task`` places, so a repeated task repeats
    no more calls than that.
    """
    tasks = max(1, -(-locations.count() // places_per_task))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for loc, lat, lon in zip(pdf[LOCATION], pdf["latitude"], pdf["longitude"]):
                status, body, error = transport(request_url(request, lat, lon), request.timeout)
                out.append((int(loc), status, body, error, pd.Timestamp.now(tz="UTC")))
            yield pd.DataFrame(out, columns=[LOCATION, "status", "body", "error", "fetched_at"]).astype(
                {"status": "Int32"}
            )

    schema = f"{LOCATION} long, status int, body string, error string, fetched_at timestamp"
    fetched = (
        locations.select(LOCATION, "latitude", "longitude")
        .repartition(tasks)
        .mapInPandas(fetch, schema)
    )
    payload_id = F.xxhash64(F.col(LOCATION), F.lit(batch_id), F.col("fetched_at"))
    return fetched.select(
        payload_id.alias("payload_id"),
        LOCATION,
        F.lit(batch_id).cast("long").alias("batch_id"),
        "fetched_at",
        "status",
        "body",
        "error",
    ).select(*[f.name for f in PAYLOAD_SCHEMA.fields])


def land_forecasts(
    locations: DataFrame, batch_id: int, landing: str, request: Request = Request(), transport: Transport = http_transport
) -> None:
    """Fetch every active place once and add the payload rows to the landing folder."""
    active = locations.where(F.coalesce("active", F.lit(True)))
    fetch_forecasts(active, batch_id, request, transport).write.mode("append").parquet(landing)


__all__ = ["land_forecasts", "FORECAST_URL", "Request", "fetch_forecasts", "http_transport", "request_url"]
