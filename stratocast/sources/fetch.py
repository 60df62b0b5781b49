"""Fetching provider payloads for every registered location.

Requests are spread over tasks with ``mapInPandas``; each task issues its
locations' requests through a transport, a few at once, with a timeout, and
records each response or failure as a payload row. Task retries repeat
requests, so callers land the result (``land_payloads``) before using it.

The transport is injected: ``http_transport`` calls the provider over HTTP;
tests and replays pass their own callable taking the request dict
(``url``, ``params``, ``timeout`` and the input row's columns) and returning
``(http_status, body, error)``.
"""

from __future__ import annotations

import datetime as dt
import sys
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratocast.schemas import PAYLOADS_SCHEMA

FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
CURRENT_VARIABLES = "temperature_2m,relative_humidity_2m,apparent_temperature,precipitation,weather_code,wind_speed_10m"
DAILY_VARIABLES = "temperature_2m_max,temperature_2m_min,weather_code"
TIMEOUT_SECONDS = 15.0
REQUESTS_AT_ONCE = 8

Transport = Callable[[dict], tuple]

_FETCHED_SCHEMA = "location string, fetched_at timestamp, http_status int, body string, error string, landed_at timestamp"


def request_for(row: dict, timeout: float = TIMEOUT_SECONDS) -> dict:
    """The provider request for one registered location."""
    params = {
        "latitude": row["latitude"],
        "longitude": row["longitude"],
        "current": CURRENT_VARIABLES,
        "daily": DAILY_VARIABLES,
        "timezone": "auto",
    }
    return {**row, "url": FORECAST_URL, "params": params, "timeout": timeout}


def http_transport(request: dict) -> tuple:
    """GET the request; HTTP errors and timeouts become failures, never exceptions."""
    url = f"{request['url']}?{urllib.parse.urlencode(request['params'])}"
    try:
        with urllib.request.urlopen(url, timeout=request["timeout"]) as response:
            return response.status, response.read().decode("utf-8", errors="replace"), None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", errors="replace") if err.fp else None
        return err.code, body or None, f"HTTP {err.code}: {err.reason}"
    except Exception as err:
        return None, None, f"{type(err).__name__}: {err}"


def _fetch_one(transport: Transport, timeout: float, row: dict) -> tuple:
    fetched_at = dt.datetime.now(dt.timezone.utc)
    try:
        status, body, error = transport(request_for(row, timeout))
    except Exception as err:
        status, body, error = None, None, f"{type(err).__name__}: {err}"
    return row["location"], pd.Timestamp(fetched_at), status, body, error, pd.Timestamp(dt.datetime.now(dt.timezone.utc))


def _fetch_batches(transport: Transport, timeout: float, at_once: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with ThreadPoolExecutor(at_once) as pool:
            for pdf in batches:
                answers = pool.map(partial(_fetch_one, transport, timeout), pdf.to_dict("records"))
                frame = pd.DataFrame(list(answers), columns=["location", "fetched_at", "http_status", "body", "error", "landed_at"])
                frame["http_status"] = frame["http_status"].astype("Int32")
                yield frame

    return run


# Python workers receive these functions by value; executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_payloads(
    locations: DataFrame,
    transport: Transport = http_transport,
    timeout: float = TIMEOUT_SECONDS,
    partitions: int | None = None,
    at_once: int = REQUESTS_AT_ONCE,
) -> DataFrame:
    """One payload row per registered location: response or failure, with the fetch instant.

    ``payload_id`` is a hash of location and fetch instant, so a retried task
    produces new ids, as a real retry would. Each task waits for up to
    ``at_once`` requests at a time. The transport's module is sent along, so
    workers need no copy of it.
    """
    module = sys.modules.get(getattr(transport, "__module__", None))
    if module is not None and module.__name__ != "__main__":
        cloudpickle.register_pickle_by_value(module)
    spark = locations.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fetched = locations.repartition(n).mapInPandas(_fetch_batches(transport, timeout, at_once), _FETCHED_SCHEMA)
    return fetched.select(
        F.xxhash64("location", "fetched_at").alias("payload_id"),
        "location",
        "fetched_at",
        "http_status",
        "body",
        "error",
        "landed_at",
    )


def land_payloads(payloads: DataFrame, path: str) -> DataFrame:
    """Append fetched payloads to the landing table once and return what was landed."""
    spark = payloads.sparkSession
    folder = f"{path.rstrip('/')}"
    payloads.select(*[F.col(f.name).cast(f.dataType) for f in PAYLOADS_SCHEMA.fields]).write.mode("append").parquet(folder)
    return spark.read.schema(PAYLOADS_SCHEMA).parquet(folder)
