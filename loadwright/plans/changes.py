"""What follows from a load: exports of the changed rows, and summaries of the changed months."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import WEATHER_DAILY, Contract
from loadwright.functions.casts import wall_time
from loadwright.operators.reports import monthly_city_weather
from loadwright.plans.common import run_time
from loadwright.plans.weather import AUDIT_TABLE, load_staging_to_fact
from loadwright.sinks.audit import AuditTrail
from loadwright.sinks.csv import read_csv, write_csv
from loadwright.sinks.months import MonthTable, month_of
from loadwright.sinks.warehouse import Warehouse

SUMMARY = T.StructType(
    [
        T.StructField("month", T.DateType()),
        T.StructField("city", T.StringType()),
        T.StructField("mean_temp", T.DoubleType()),
        T.StructField("precipitation", T.DoubleType()),
        T.StructField("snowfall", T.DoubleType()),
        T.StructField("days", T.LongType()),
        T.StructField("refreshed_at", T.TimestampNTZType()),
    ]
)


# ---- changed rows -------------------------------------------------------------------
def changed_rows(wh: Warehouse, version: int, months: list[int], contract: Contract = WEATHER_DAILY) -> DataFrame:
    """Rows of the final table that are new since ``version`` or hold other values than then.

    Rows are followed by their id. Load time and source don't count as values.
    """
    final, names = wh.final(contract), contract.model.names
    before = final.read(months, version).select("id", F.struct(*names).alias("_before"))
    now = final.read(months).select("id", *names).join(before, "id", "left")
    change = F.when(F.col("_before").isNull(), "insert").when(~F.struct(*names).eqNullSafe(F.col("_before")), "update")
    return now.select(change.alias("change"), "id", *names).where("change is not null")


def load_and_export_changes(
    wh: Warehouse, raw_staging: DataFrame, source_systems: DataFrame, path: str, now: dt.datetime | None = None, contract: Contract = WEATHER_DAILY
) -> DataFrame:
    """Load a staged batch, write what it changed in the final table as CSV and return it read back."""
    now, version = run_time(now), wh.final(contract).version()
    result = load_staging_to_fact(wh, raw_staging, source_systems, now, contract)
    changes, seen = changed_rows(wh, version, result.counts.periods, contract), Observation("changes")
    write_csv(changes.observe(seen, F.count(F.lit(1)).alias("rows")), path)
    audit = AuditTrail(contract.name, contract.source.system, now, contract.final.table)
    audit.step("change_export", seen.get["rows"])
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return read_csv(wh.spark, path, changes.schema)


# ---- monthly summaries --------------------------------------------------------------
def summary_table(wh: Warehouse) -> MonthTable:
    return MonthTable(wh.spark, wh.path("report", "monthly_city_weather"), SUMMARY, "month")


def summarised(fact: DataFrame, refreshed_at: dt.datetime | None) -> DataFrame:
    stamp = F.lit(None).cast("timestamp_ntz") if refreshed_at is None else wall_time(refreshed_at)
    month = F.to_date(F.concat("atr_month", F.lit("-01"))).alias("month")
    return monthly_city_weather(fact).select(month, "city", "mean_temp", "precipitation", "snowfall", "days", stamp.alias("refreshed_at"))


def store_summaries(wh: Warehouse, contract: Contract = WEATHER_DAILY) -> None:
    """Summarise the whole final table once, if that hasn't been done."""
    table, final = summary_table(wh), wh.final(contract).read()
    if table.version() == 0:
        months = [r["m"] for r in final.select(month_of(contract.date_key).alias("m")).distinct().collect() if r["m"]]
        table.commit(table.write(summarised(final, None), sorted(months)))


def refresh_summaries(wh: Warehouse, months: list[int], now: dt.datetime, contract: Contract = WEATHER_DAILY) -> None:
    """Summarise anew the cities and months with days that the load of time ``now`` brought."""
    if not months:
        return
    table, rows = summary_table(wh), wh.final(contract).read(months)
    month = F.trunc("date", "month").alias("month")
    loaded = rows.where(F.col("load_dts") == wall_time(now)).select("city", month).distinct()
    anew = rows.withColumn("month", month).join(loaded, ["city", "month"], "left_semi")
    kept = table.read(months).join(loaded, ["city", "month"], "left_anti").select(SUMMARY.names)
    table.commit(table.write(kept.unionByName(summarised(anew, now)), months))


def load_and_refresh_summaries(
    wh: Warehouse, raw_staging: DataFrame, source_systems: DataFrame, now: dt.datetime | None = None, contract: Contract = WEATHER_DAILY
) -> DataFrame:
    """Load a staged batch and bring the monthly city summaries up to date; ``refreshed`` tells what was summarised anew."""
    now = run_time(now)
    store_summaries(wh, contract)
    result = load_staging_to_fact(wh, raw_staging, source_systems, now, contract)
    refresh_summaries(wh, result.counts.periods, now, contract)
    refreshed = F.coalesce(F.col("refreshed_at") == wall_time(now), F.lit(False)).alias("refreshed")
    return summary_table(wh).read().select("city", F.date_format("month", "yyyy-MM").alias("atr_month"), "mean_temp", "precipitation", "snowfall", "days", refreshed)
