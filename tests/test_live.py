"""Whole runs from requests to the final tables, with transports in place of the APIs."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import pytest

from loadwright.contracts import WEATHER_DAILY
from loadwright.io import fresh_dir
from loadwright.plans import live
from loadwright.sinks.warehouse import Warehouse
from loadwright.sources.fetch import FetchError
from loadwright.sources.fx import fx_requests
from tests.test_fetch import sites

NOW = dt.datetime(2025, 3, 20, 2, 0)
SOURCES = "source_id int, source_system string, description string, created_date timestamp_ntz"


def recorder(spark, answer):
    """A transport that answers with ``answer(url)`` and notes each call as a file."""
    folder = fresh_dir(spark, "test_calls").removeprefix("file:")
    os.makedirs(folder)

    def transport(url):
        import os
        import uuid

        with open(os.path.join(folder, uuid.uuid4().hex), "w") as f:
            f.write(url)
        return answer(url)

    return transport, lambda: sorted(open(os.path.join(folder, f)).read() for f in os.listdir(folder))


def test_weather_from_sites_to_final_table(spark):
    # Made-up responses: Vienna answers, Berlin is offline at first, the third site is unknown.
    def at_first(url):
        if "latitude=52.52" in url:
            raise TimeoutError("no answer")
        return (200, '{"daily": {"time": ["2025-02-01"], "rain_sum": [1.5]}}') if "latitude=48.2" in url else (404, "{}")

    def later(url):
        return 200, '{"daily": {"time": ["2025-02-01", "2025-02-02"], "rain_sum": [2.5, null]}}'

    wh, sources = Warehouse.fresh(spark, "test_live"), spark.createDataFrame([], SOURCES)
    rows = lambda df: sorted((r["city"], r["date"].day, r["rain_sum"]) for r in df.collect())
    transport, calls = recorder(spark, at_first)
    assert rows(live.load_weather(wh, sites(spark), sources, transport, NOW)) == [("Vienna", 1, 1.5)]
    assert len(calls()) == 3
    everything = [("Berlin", 1, 2.5), ("Berlin", 2, None), ("Vienna", 1, 1.5)]
    transport, calls = recorder(spark, later)
    assert rows(live.load_weather(wh, sites(spark), sources, transport, NOW)) == everything
    assert len(calls()) == 1 and "latitude=52.52" in calls()[0]
    assert rows(live.load_weather(wh, sites(spark), sources, transport, NOW)) == everything
    assert len(calls()) == 1
    fetched = wh.read_table("audit", "fetched_rows")
    assert {(r["site_id"], r["rows"]) for r in fetched.collect()} == {(1, 1), (None, 1), (2, 2), (None, 3)}
    as_csv = live.load_weather(wh, sites(spark), sources, transport, NOW, dataclasses.replace(WEATHER_DAILY, medium="CSV"))
    assert rows(as_csv) == everything and len(calls()) == 1


def test_fx_from_requests_to_final_table(spark):
    # A made-up response with one rate.
    def rates(url):
        return 200, '{"data": {"observations": [{"seriesKey": {"CURRENCY": "USD"}, "obsDimension": "2025-01-02", "obsValue": 1.03}]}}'

    periods = spark.createDataFrame([(dt.date(2025, 1, 1), dt.date(2025, 1, 31))], "start_period date, end_period date")
    transport, calls = recorder(spark, rates)
    wh, sources = Warehouse.fresh(spark, "test_live"), spark.createDataFrame([], SOURCES)
    final = live.load_fx(wh, fx_requests(periods), sources, transport, NOW).collect()
    assert [(r["id"], r["date"], r["currency"], r["exchange_rate"], r["load_dts"]) for r in final] == [(1, dt.date(2025, 1, 2), "USD", 1.03, NOW)]
    assert calls() == ["https://data-api.ecb.europa.eu/service/data/EXR/D..EUR.SP00.A?startPeriod=2025-01-01&endPeriod=2025-01-31&format=jsondata"]


def test_a_rerun_sends_only_requests_without_a_response(spark):
    # Made-up responses: Vienna's server is busy, Berlin gives no answer at first, the third site is broken.
    def busy(url):
        if "latitude=52.52" in url:
            raise TimeoutError("no answer")
        return (429, "slow down") if "latitude=48.2" in url else (503, "broken")

    wh, statuses = Warehouse.fresh(spark, "test_live"), lambda df: {r["site_id"]: r["http_status"] for r in df.collect()}
    transport, calls = recorder(spark, busy)
    assert statuses(live.land_weather(wh, sites(spark), transport, NOW)) == {1: 429, 2: 0, 3: 503}
    assert len(calls()) == 3
    transport, calls = recorder(spark, lambda url: (200, "{}"))
    assert statuses(live.land_weather(wh, sites(spark), transport, NOW)) == {1: 429, 2: 200, 3: 503}
    assert len(calls()) == 1 and "latitude=52.52" in calls()[0]
    with pytest.raises(FetchError):
        live.land_weather(wh, sites(spark), transport, NOW, stop_on_error=True)
    assert len(calls()) == 1
