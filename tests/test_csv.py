"""CSV exports round-trip text exactly, in overwrite and append mode."""

from __future__ import annotations

import datetime as dt

from loadwright.contracts import WEATHER_DAILY
from loadwright.io import fresh_dir
from loadwright.operators.align import export_layout
from loadwright.plans.weather import export_schema
from loadwright.sinks.csv import read_csv, write_csv

DTS = dt.datetime(2025, 3, 1, 2, 0, 0, 123456)


def batch(spark, cities):
    blank = {c: None for c in WEATHER_DAILY.model.names}
    rows = []
    for i, city in enumerate(cities):
        r = dict(blank, city=city, date=dt.date(2025, 2, 1 + i), temperature_2m_max=-0.0 if i == 0 else 1.25,
                 sunrise=dt.datetime(2025, 2, 1, 7, 21, 0, 654321), weather_code=i)
        rows.append(tuple(r[c] for c in WEATHER_DAILY.model.names))
    return export_layout(spark.createDataFrame(rows, WEATHER_DAILY.model.schema()), WEATHER_DAILY, DTS)


# Made-up city names chosen to stress quoting, padding, Unicode and empty text.
TRICKY = ["Graz, Styria", 'The "Old" Town', "  padded  ", "Zürich – Øst 東京", "", "line\nbreak"]


def test_round_trip_overwrite_and_append(spark):
    path = fresh_dir(spark, "test_csv") + "/export"
    first = batch(spark, TRICKY)
    write_csv(first, path, "append")  # appending to a missing location creates it
    back = read_csv(spark, path, export_schema(WEATHER_DAILY))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, first.collect()))
    write_csv(first, path, "overwrite")
    assert read_csv(spark, path, export_schema(WEATHER_DAILY)).count() == len(TRICKY)
    second = batch(spark, ["Linz"])
    write_csv(second, path, "append")
    back = read_csv(spark, path, export_schema(WEATHER_DAILY))
    want = sorted(map(tuple, first.unionByName(second).collect()))
    assert sorted(map(tuple, back.collect())) == want
    row = [r for r in back.collect() if r["city"] == "Graz, Styria"][0]
    assert row["dts"] == DTS and row["sunrise"].microsecond == 654321
    assert str(row["temperature_2m_max"]) == "-0.0"
    assert [r for r in back.collect() if r["city"] == ""][0]["city"] == ""


def test_each_part_of_an_export_is_a_csv_with_one_header(spark):
    path = fresh_dir(spark, "test_csv") + "/export"
    rows = batch(spark, ["Graz", "Linz", "Wels"] * 3)
    write_csv(rows.repartition(4), path)
    parts = spark.read.text(path, wholetext=True).collect()
    header = ",".join(rows.columns)
    assert len(parts) == 4 and all(p["value"].startswith(header + "\n") and p["value"].count(header) == 1 for p in parts)
    assert sorted(map(tuple, read_csv(spark, path, export_schema(WEATHER_DAILY)).collect())) == sorted(map(tuple, rows.collect()))


def test_export_manifest_counts_what_was_written(spark, sf0001):
    from loadwright.io import read_table
    from loadwright.operators.align import contract_align
    from loadwright.plans import landed
    from loadwright.sources.fx import fx_flatten

    manifest = {r["file"]: r["rows"] for r in landed.export_manifest(spark, sf0001).collect()}
    assert len(manifest) == 2
    fx_rows = fx_flatten(read_table(spark, sf0001, "fx_payloads")).count()
    weather_rows = contract_align(read_table(spark, sf0001, "weather_staging"), WEATHER_DAILY).count()
    by_kind = {("fx" if "ezb_fx" in path else "weather"): n for path, n in manifest.items()}
    assert by_kind == {"fx": fx_rows, "weather": weather_rows}
    for path, n in manifest.items():
        assert spark.read.option("header", "true").csv(path).count() == n
