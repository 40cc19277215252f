"""Upserts into the final table: golden merge, idempotence, ids and untouched years."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.contracts import WEATHER_DAILY
from loadwright.operators.merge import assign_surrogate_keys, latest_per_key, source_resolve
from loadwright.plans.common import RUN_TIME_VARIABLE, run_time
from loadwright.plans.fact_load import final_rows, merge_into_final
from loadwright.plans.weather import repair_fact_keys
from loadwright.sinks.months import MonthTable
from loadwright.sinks.warehouse import Warehouse, final_schema

OLD = dt.datetime(2025, 1, 1)
NOW = dt.datetime(2025, 3, 1, 2, 0)
COLS = WEATHER_DAILY.model.names


def fact_row(i, city, day, value, year=2025):
    row = {c: None for c in COLS}
    row.update(city=city, date=dt.date(year, 2, day), temperature_2m_max=value)
    return (i, *[row[c] for c in COLS], OLD, 1)


def staged_row(city, day, value):
    row = {c: None for c in COLS}
    row.update(city=city, date=dt.date(2025, 2, day), temperature_2m_max=value)
    return tuple(row[c] for c in COLS)


def test_golden_merge_and_idempotence(spark):
    wh = Warehouse.fresh(spark, "test_merge")
    stored = spark.createDataFrame(
        [fact_row(1, "Berlin", 1, 1.0), fact_row(2, "Vienna", 1, 2.0), fact_row(7, "Oslo", 1, 5.0, year=2023)],
        final_schema(WEATHER_DAILY),
    )
    wh.continue_final(stored, WEATHER_DAILY)
    batch = spark.createDataFrame(
        [staged_row("Vienna", 1, None), staged_row("Vienna", 2, 3.0)], WEATHER_DAILY.model.schema()
    )
    counts = merge_into_final(wh, batch, WEATHER_DAILY, NOW, 1)
    assert (counts.updated, counts.inserted, counts.unchanged) == (1, 1, 1)
    rows = {(r["city"], r["date"].day): r for r in final_rows(wh, WEATHER_DAILY).collect()}
    assert rows[("Berlin", 1)]["id"] == 1 and rows[("Berlin", 1)]["load_dts"] == OLD
    assert rows[("Vienna", 1)]["id"] == 2 and rows[("Vienna", 1)]["temperature_2m_max"] is None
    assert rows[("Vienna", 1)]["load_dts"] == NOW
    assert rows[("Vienna", 2)]["id"] == 8 and rows[("Vienna", 2)]["temperature_2m_max"] == 3.0
    # the untouched month was not written
    assert list(wh.final(WEATHER_DAILY).folders()) == [202502]

    before = final_rows(wh, WEATHER_DAILY).collect()
    merge_into_final(wh, batch, WEATHER_DAILY, NOW, 1)
    after = final_rows(wh, WEATHER_DAILY).collect()
    assert sorted(map(tuple, before)) == sorted(map(tuple, after))


def test_load_stopped_on_either_side_of_the_publish(spark, monkeypatch):
    wh = Warehouse.fresh(spark, "test_stop")
    wh.continue_final(spark.createDataFrame([fact_row(4, "Berlin", 1, 1.0)], final_schema(WEATHER_DAILY)), WEATHER_DAILY)
    load = lambda *rows: merge_into_final(wh, spark.createDataFrame(rows, WEATHER_DAILY.model.schema()), WEATHER_DAILY, NOW, 1)
    ids = lambda: {r["city"]: r["id"] for r in final_rows(wh, WEATHER_DAILY).collect()}
    commit = MonthTable.commit

    def stop(before, *args):
        if not before:
            commit(*args)
        raise InterruptedError

    for before, expected in ((True, {"Berlin": 4}), (False, {"Berlin": 4, "Oslo": 5})):
        monkeypatch.setattr(MonthTable, "commit", lambda *args: stop(before, *args))
        with pytest.raises(InterruptedError):
            load(staged_row("Oslo", 1, 1.0))
        assert ids() == expected
    monkeypatch.setattr(MonthTable, "commit", commit)
    load(staged_row("Vienna", 1, 1.0))
    assert ids() == {"Berlin": 4, "Oslo": 5, "Vienna": 6}


def test_new_sources_are_numbered_in_order(spark):
    known = spark.createDataFrame([(3, "b", None, OLD)], "source_id int, source_system string, description string, created_date timestamp_ntz")
    names = spark.createDataFrame([("d",), ("b",), (None,), ("a",), ("d",), ("c",)], "source_system string")
    got = {r["source_system"]: r["source_id"] for r in source_resolve(known, names, NOW).collect()}
    assert got == {"b": 3, "a": 4, "c": 5, "d": 6}


def test_run_time_is_the_clock_unless_named(monkeypatch):
    monkeypatch.delenv(RUN_TIME_VARIABLE, raising=False)
    first = run_time(None)
    assert first <= run_time(None) and abs(dt.datetime.now() - first) < dt.timedelta(minutes=1)
    monkeypatch.setenv(RUN_TIME_VARIABLE, "2025-03-01T02:00:00")
    assert run_time(None) == NOW and run_time(OLD) == OLD


def test_surrogate_keys_are_dense_and_partitioning_free(spark):
    keys = spark.range(1000).select(F.concat(F.lit("c"), (F.col("id") % 37).cast("string")).alias("city"),
                                    F.date_add(F.lit(dt.date(2024, 1, 1)), (F.col("id") / 37).cast("int")).alias("date"))
    a = assign_surrogate_keys(keys, ["city", "date"], 100, 8)
    b = assign_surrogate_keys(keys.repartition(3), ["city", "date"], 100, 8)
    ids = sorted(r["id"] for r in a.collect())
    assert ids == list(range(101, 1101))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_latest_wins_and_ties_block(spark):
    df = spark.createDataFrame(
        [
            ("A", 1, 10.0, dt.datetime(2025, 1, 1)),
            ("A", 1, 11.0, dt.datetime(2025, 1, 2)),
            ("B", 1, 1.0, dt.datetime(2025, 1, 2)),
            ("B", 1, 2.0, dt.datetime(2025, 1, 2)),
            ("C", 1, 5.0, dt.datetime(2025, 1, 2)),
            ("C", 1, 5.0, dt.datetime(2025, 1, 2)),
            ("C", 1, 9.0, dt.datetime(2025, 1, 1)),
        ],
        "k string, d int, v double, t timestamp_ntz",
    )
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k", "d"], ["t"], ["k", "d", "v"], drop_ties=True).collect()}
    assert got == {"A": 11.0, "C": 5.0}


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    from loadwright.plans import landed

    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    for parts in ("3", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        results.append(
            (
                sorted(map(tuple, landed.staging_latest(spark, sf0001).collect())),
                sorted(map(tuple, landed.surrogate_keys(spark, sf0001).select("city", "date").collect())),
                landed.surrogate_keys(spark, sf0001).agg({"id": "max"}).first()[0],
            )
        )
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_incremental_rerun_repeats_no_work(spark, sf0001):
    from loadwright.io import read_table
    from loadwright.plans.weather import load_new_payloads

    wh = Warehouse.fresh(spark, "test_incremental")
    wh.continue_final(read_table(spark, sf0001, "weather_fact"), WEATHER_DAILY)
    args = (
        read_table(spark, sf0001, "weather_payloads"),
        read_table(spark, sf0001, "source_systems"),
        read_table(spark, sf0001, "load_log"),
    )
    # A run clock after every landing, as in a real nightly run.
    run = dt.datetime(2026, 2, 1, 2, 0)
    first = load_new_payloads(wh, *args, now=run)
    after_first = sorted(map(tuple, final_rows(wh, WEATHER_DAILY).collect()))
    second = load_new_payloads(wh, *args, now=run)
    assert sorted(map(tuple, final_rows(wh, WEATHER_DAILY).collect())) == after_first
    assert first.counts.inserted + first.counts.updated > 0
    assert second.counts.inserted + second.counts.updated == 0


def test_repair_leaves_the_last_loaded_row_of_each_key(spark):
    wh = Warehouse.fresh(spark, "test_repair")
    rows = [fact_row(1, "Oslo", 1, 1.0), fact_row(4, "Oslo", 1, None), fact_row(2, "oslo", 1, 2.0), fact_row(3, "Oslo", 1, 3.0, year=2023)]
    newer = (*fact_row(0, "Oslo", 2, 4.0)[:-2], NOW, 1)
    wh.continue_final(spark.createDataFrame([*rows, newer, fact_row(9, "Oslo", 2, 5.0)], final_schema(WEATHER_DAILY)), WEATHER_DAILY)
    assert repair_fact_keys(wh, NOW) == 2
    assert {(r["id"], r["temperature_2m_max"]) for r in final_rows(wh, WEATHER_DAILY).collect()} == {(0, 4.0), (4, None), (2, 2.0), (3, 3.0)}
    assert {r["id"] for r in wh.read_table("quarantine", "repeated_keys").collect()} == {1, 9}
    assert repair_fact_keys(wh, NOW) == 0 and wh.final(WEATHER_DAILY).largest_id() == 9
