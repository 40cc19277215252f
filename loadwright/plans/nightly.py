"""Landed payloads into the sink that each contract names: its final table or a CSV export."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwright.contracts import EZB_FX, WEATHER_DAILY, Contract
from loadwright.plans import fx, weather
from loadwright.plans.common import run_time
from loadwright.plans.fact_load import final_rows
from loadwright.sinks.warehouse import Warehouse


def medium(contract: Contract) -> str:
    """``DB`` or ``CSV``; a contract that names none goes to the database table."""
    name = (contract.medium or "DB").strip().upper()
    if name not in ("DB", "CSV"):
        raise ValueError(f"contract {contract.name} names an unknown medium: {contract.medium}")
    return name


def store_weather(
    wh: Warehouse, payloads: DataFrame, source_systems: DataFrame, now: dt.datetime, contract: Contract = WEATHER_DAILY
) -> DataFrame:
    """Load weather payloads into the contract's sink and return all that the sink then holds."""
    if medium(contract) == "CSV":
        return weather.export_payloads_to_csv(wh, payloads, wh.path("export", contract.final.table), now, contract)[0]
    weather.load_payloads_to_fact(wh, payloads, source_systems, now, contract)
    return final_rows(wh, contract)


def store_fx(
    wh: Warehouse, payloads: DataFrame, source_systems: DataFrame, now: dt.datetime, contract: Contract = EZB_FX
) -> DataFrame:
    """Load rate payloads into the contract's sink and return all that the sink then holds."""
    if medium(contract) == "CSV":
        return fx.export_fx_to_csv(wh, payloads, wh.path("export", contract.final.table), now, contract=contract)
    fx.load_fx_to_table(wh, payloads, source_systems, now, contract=contract)
    return final_rows(wh, contract)


def nightly_run(
    wh: Warehouse,
    weather_payloads: DataFrame,
    fx_payloads: DataFrame,
    source_systems: DataFrame,
    now: dt.datetime | None = None,
    weather_contract: Contract = WEATHER_DAILY,
    fx_contract: Contract = EZB_FX,
) -> DataFrame:
    """Load both contracts; one row for each with its medium and the rows in its sink."""
    now = run_time(now)
    sinks = [
        (weather_contract, store_weather(wh, weather_payloads, source_systems, now, weather_contract)),
        (fx_contract, store_fx(wh, fx_payloads, source_systems, now, fx_contract)),
    ]
    counts = [
        rows.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(c.name).alias("contract_name"), F.lit(medium(c)).alias("medium"), "row_count"
        )
        for c, rows in sinks
    ]
    return counts[0].unionByName(counts[1])
