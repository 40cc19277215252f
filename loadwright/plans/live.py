"""Loads that start at the API: request, fetch, land, stage and merge in one run.

A run's responses land in a folder named by its run time. When a stopped run is started again
with the same time, requests that were answered are not sent again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadwright.contracts import EZB_FX, WEATHER_DAILY, Contract
from loadwright.functions.casts import wall_time
from loadwright.plans.common import run_time
from loadwright.plans.nightly import store_fx, store_weather
from loadwright.sinks.warehouse import Warehouse
from loadwright.sources.fetch import HttpTransport, RecordedResponses, fetch_payloads, fx_request_url, weather_request_url
from loadwright.sources.weather import weather_requests

Transport = Callable[[str], tuple[int, str]] | RecordedResponses


def landed_payloads(
    wh: Warehouse, requests: DataFrame, url: Column, transport: Transport, contract: Contract, now: dt.datetime, connections: int,
    stop_on_error: bool = False,
) -> DataFrame:
    """Fetch the requests of one run; the result has the columns of a landed payload table."""
    named = requests.withColumn("url", url).withColumn("requested_at", wall_time(now))
    folder = wh.path("landing", f"{contract.final.table}/{now:%Y%m%dT%H%M%S}")
    return fetch_payloads(named, transport, folder, connections, abort_on_error=stop_on_error, key=["payload_id", "url"])


def land_weather(
    wh: Warehouse, sites: DataFrame, transport: Transport, now: dt.datetime, contract: Contract = WEATHER_DAILY, connections: int = 8,
    stop_on_error: bool = False,
) -> DataFrame:
    """Request the wanted days of all active sites and land the responses.

    Payload ids rise with the site id, so of two sites with one city the larger id wins. Sites
    that can't be requested are listed in the audit layer.
    """
    requests, skipped = weather_requests(sites, now.date(), contract)
    wh.write_table(skipped.withColumn("execution_date", wall_time(now)), "audit", "skipped_sites", "append")
    requests = requests.withColumn("payload_id", F.col("site_id"))
    return landed_payloads(wh, requests, weather_request_url(contract), transport, contract, now, connections, stop_on_error)


def land_fx(
    wh: Warehouse, requests: DataFrame, transport: Transport, now: dt.datetime, contract: Contract = EZB_FX, connections: int = 8
) -> DataFrame:
    """Send the rate requests and land the responses; payload ids rise with the period."""
    start, end = F.unix_date("start_period").cast("bigint"), F.unix_date("end_period")
    requests = requests.withColumn("payload_id", start * 10_000_000 + end)
    return landed_payloads(wh, requests, fx_request_url(contract), transport, contract, now, connections)


def load_weather(
    wh: Warehouse,
    sites: DataFrame,
    source_systems: DataFrame,
    transport: Transport = HttpTransport(),
    now: dt.datetime | None = None,
    contract: Contract = WEATHER_DAILY,
    connections: int = 8,
) -> DataFrame:
    """Daily weather of all active sites, from the archive API to the contract's medium.

    Returns the final table, or the CSV export if the medium is ``CSV``. Failed responses are
    quarantined.
    """
    now = run_time(now)
    return store_weather(wh, land_weather(wh, sites, transport, now, contract, connections), source_systems, now, contract)


def load_fx(
    wh: Warehouse,
    requests: DataFrame,
    source_systems: DataFrame,
    transport: Transport = HttpTransport(),
    now: dt.datetime | None = None,
    contract: Contract = EZB_FX,
    connections: int = 8,
) -> DataFrame:
    """Exchange rates of the requested periods, from the API to the contract's medium."""
    now = run_time(now)
    return store_fx(wh, land_fx(wh, requests, transport, now, contract, connections), source_systems, now, contract)
