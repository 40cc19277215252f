"""Each contract goes to the sink its medium names, and only there."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from loadwright.contracts import EZB_FX, WEATHER_DAILY
from loadwright.io import read_table
from loadwright.plans.nightly import medium, nightly_run
from loadwright.sinks.warehouse import Warehouse


def test_medium_names():
    named = lambda m: medium(dataclasses.replace(EZB_FX, medium=m))
    assert [named(m) for m in (None, "db", "csv", "CSV")] == ["DB", "DB", "CSV", "CSV"]
    with pytest.raises(ValueError):
        named("tape")


def test_sinks_follow_the_medium(spark, sf0001):
    wh = Warehouse.fresh(spark, "test_nightly")
    tables = [read_table(spark, sf0001, t) for t in ("weather_payloads", "fx_payloads", "source_systems")]
    swapped = [dataclasses.replace(WEATHER_DAILY, medium="csv"), dataclasses.replace(EZB_FX, medium=None)]
    rows = {r["contract_name"]: r for r in nightly_run(wh, *tables, dt.datetime(2026, 2, 1), *swapped).collect()}
    assert {n: r["medium"] for n, r in rows.items()} == {"weather_daily": "CSV", "ezb_fx": "DB"}
    assert wh.final(EZB_FX).read().count() == rows["ezb_fx"]["row_count"] > 0
    assert wh.final(WEATHER_DAILY).manifest() is None
    assert {r["contract_name"] for r in wh.read_table("audit", "load_log").collect()} == set(rows)
