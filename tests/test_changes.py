"""Exports and summaries that follow a load hold just what it changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadwright.contracts import WEATHER_DAILY
from loadwright.io import read_table
from loadwright.operators.reports import monthly_city_weather
from loadwright.plans import changes
from loadwright.plans.fact_load import final_rows
from loadwright.sinks.warehouse import Warehouse

NOW = dt.datetime(2026, 2, 1, 2)


def continued(spark, folder):
    wh, fact = Warehouse.fresh(spark, "test_changes"), read_table(spark, folder, "weather_fact")
    wh.continue_final(fact, WEATHER_DAILY)
    return wh, fact, read_table(spark, folder, "weather_staging"), read_table(spark, folder, "source_systems")


def test_exported_rows_rebuild_the_final_table(spark, odd_dir):
    wh, fact, staged, systems = continued(spark, odd_dir)
    names = ["id", *WEATHER_DAILY.model.names]
    exported = changes.load_and_export_changes(wh, staged, systems, wh.path("export", "first"), NOW)
    kinds = {r["change"]: r["count"] for r in exported.groupBy("change").count().collect()}
    assert kinds["insert"] and kinds["update"]
    rebuilt = fact.select(names).join(exported, "id", "left_anti").unionByName(exported.select(names))
    final = final_rows(wh, WEATHER_DAILY).select(names)
    assert rebuilt.exceptAll(final).isEmpty() and rebuilt.count() == final.count()
    assert changes.load_and_export_changes(wh, staged, systems, wh.path("export", "second"), NOW + dt.timedelta(1)).isEmpty()


def test_summaries_equal_new_ones_after_each_load(spark, odd_dir):
    wh, _, staged, systems = continued(spark, odd_dir)
    part = F.pmod(F.hash("city", "date"), F.lit(40))
    for i, batch in enumerate([staged.where(part == 0), staged.where(part < 3), staged.where(part == 77)]):
        now = NOW + dt.timedelta(i)
        got = changes.load_and_refresh_summaries(wh, batch, systems, now)
        final = final_rows(wh, WEATHER_DAILY)
        want = {(r["city"], r["atr_month"]): r for r in monthly_city_weather(final).collect()}
        loaded = {(r["city"], r["m"]) for r in final.where(F.col("load_dts") == F.lit(now).cast("timestamp_ntz")).select("city", F.date_format("date", "yyyy-MM").alias("m")).collect()}
        found = {(r["city"], r["atr_month"]): r for r in got.collect()}
        assert found.keys() == want.keys() and {k for k, r in found.items() if r["refreshed"]} == loaded
        near = lambda a, b: a == b or abs(a - b) < 1e-9 * max(1, abs(a))
        assert all(near(found[k][c], want[k][c]) for k in want for c in ("mean_temp", "precipitation", "snowfall", "days"))
    assert not loaded  # the last batch had no rows
