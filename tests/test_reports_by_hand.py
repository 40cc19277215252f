"""Results that SQL doesn't state, compared with plain versions over all rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from loadwright.io import read_table
from loadwright.operators import climate, names, places
from loadwright.plans import landed

FACT = "city string, date date, " + ", ".join(f"{m} double" for m in climate.measures())


def plain_days_around(date: dt.date) -> set[str]:
    return {(date + dt.timedelta(i)).strftime("%m-%d") for i in range(-15, 16)}


def check_usual_weather(rows, got) -> None:
    """Counts are exact; quantiles are values within a hundredth of their rank."""
    values = defaultdict(list)
    for r in rows:
        for m in climate.measures():
            if r[m] is not None and not math.isnan(r[m]):
                for day in plain_days_around(r["date"]):
                    values[r["city"], m, day].append(r[m])
    assert len(got) == len(values)
    for r in got:
        all_ = values[r["city"], r["measure"], r["month_day"]]
        assert r["days"] == len(all_) and r["low"] <= r["middle"] <= r["high"]
        for name, q in climate.QUANTILES.items():
            assert r[name] in all_
            assert sum(v < r[name] for v in all_) <= (q + 0.01) * len(all_) and sum(v <= r[name] for v in all_) >= (q - 0.01) * len(all_)


def test_usual_weather(spark, odd_dir):
    few = read_table(spark, odd_dir, "weather_fact").where("length(city) < 7 or city = 'Velmora'")
    check_usual_weather(few.collect(), climate.usual_weather(few).collect())
    assert landed.usual_weather(spark, odd_dir).columns == ["city", "measure", "month_day", "days", "low", "middle", "high"]


def test_usual_weather_of_many_values(spark):
    rng, blank = random.Random(1), [None] * (len(climate.measures()) - 2)
    dates = [dt.date(2020, 2, 10) + dt.timedelta(rng.randint(0, 40)) for _ in range(9000)]
    rows = [("Town", d, rng.gauss(0, 1), math.nan, *blank) for d in dates]
    fact = spark.createDataFrame(rows, FACT)
    got = climate.usual_weather(fact).where("month_day in ('02-29', '03-01', '02-01')")
    want = defaultdict(int)
    for d in dates:
        for day in plain_days_around(d):
            want[day] += 1
    found = {r["month_day"]: r for r in got.collect()}
    assert {k: r["days"] for k, r in found.items()} == {k: want[k] for k in found} and len(found) == 3
    for day, r in found.items():
        near = sorted(v for _, d, v, *_ in rows if day in plain_days_around(d))
        assert all(abs(near.index(r[name]) / len(near) - q) < 0.01 for name, q in climate.QUANTILES.items())


def test_usual_weather_is_exact_up_to_crowded_cities(spark, monkeypatch):
    monkeypatch.setattr(climate, "CROWDED", 6000)
    rng, blank = random.Random(2), [None] * (len(climate.measures()) - 1)
    sizes = {"Many": 5000, "Crowded": 7000} | {f"Small {i}": 3 for i in range(climate.CITIES + 20)}
    rows = [(city, dt.date(2020, 2, 20) + dt.timedelta(rng.randint(-60, 20)), rng.gauss(0, 1), *blank) for city, n in sizes.items() for _ in range(n)]
    got = climate.usual_weather(spark.createDataFrame(rows, FACT)).collect()
    near = defaultdict(list)
    for city, date, value, *_ in rows:
        for day in plain_days_around(date):
            near[city, day].append(value)
    assert len(got) == len(near)
    for r in got:
        all_ = sorted(near[r["city"], r["month_day"]])
        assert r["days"] == len(all_)
        for name, percent in (("low", 10), ("middle", 50), ("high", 90)):
            if r["city"] == "Crowded":
                assert abs(all_.index(r[name]) / len(all_) - percent / 100) < 0.01 + 1 / len(all_)
            else:
                assert r[name] == all_[-(-percent * len(all_) // 100) - 1]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_city_match_misses_nothing(spark):
    rng = random.Random(7)
    base = ["", "a", "ab", "Oslo", "São Tomé", "Velmora", "x" * 300] + ["".join(rng.choice("abcé ") for _ in range(rng.randint(1, 14))) for _ in range(60)]
    wrong = []
    for name in base * 4:
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "q", "a"]) + name[at + rng.randint(0, 1) :]
        wrong.append(rng.choice(["", " ", "\n"]) + name.upper() + rng.choice(["", "\t"]))
    sites = spark.createDataFrame(list(enumerate(base + ["OSLO "])), "site_id long, city string")
    staged = spark.createDataFrame([(w,) for w in wrong + [None, wrong[0]]], "city string")
    plain, want = lambda s: s.strip(" \t\r\n").lower(), {}
    for w in set(wrong):
        d, i, c = min((edits(plain(w), plain(c)), i, c) for i, c in enumerate(base + ["OSLO "]))
        want[w] = (i, c, d) if d <= 2 else (None, None, None)
    got = names.staged_city_match(staged, sites).collect()
    assert {r["staged_city"]: (r["site_id"], r["site_city"], r["distance"]) for r in got} == want and len(got) == len(want)
    assert sum(r["staged_rows"] for r in got) == len(wrong) + 1


def test_staged_cities_of_a_folder(spark, odd_dir):
    got = {r["staged_city"]: r for r in landed.staged_city_match(spark, odd_dir).collect()}
    sites = [(r["site_id"], r["city"]) for r in read_table(spark, odd_dir, "sites").collect()]
    plain = lambda s: s.strip(" \t\r\n").lower()
    for city, r in got.items():
        near = [(edits(plain(city), plain(c)), i) for i, c in sites if abs(len(plain(c)) - len(plain(city))) <= 2]
        best = min(near, default=(3, None))
        assert (r["distance"], r["site_id"]) == (best if best[0] <= 2 else (None, None))


@pytest.mark.parametrize("crowd", [0, 400])
def test_nearest_sites_on_the_whole_globe(spark, crowd):
    rng = random.Random(3)
    spots = [(0.0, 179.95), (0.0, -179.95), (89.99, 10.0), (89.99, -170.0), (-90.0, 0.0), (-90.0, 77.0), (12.5, 12.5), (12.5, 12.5), (12.5, 12.5), (12.500001, 12.5)]
    spots += [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(30)] + [(40 + rng.random() / 100, 5 + rng.random() / 100) for _ in range(crowd)]
    rows = [(i, *s) for i, s in enumerate(spots)] + [(9001, math.nan, 1.0), (9002, 91.0, 1.0), (9003, None, 1.0), (9004, 1.0, -180.5)]

    def metres(a, b):
        (p, q), (r, s) = ((math.radians(x) for x in v) for v in (a, b))
        h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
        return math.floor(2 * 6371000 * math.asin(min(1, math.sqrt(h))) + 0.5)

    want = {i: min((metres(a, b), j) for j, b in enumerate(spots) if i != j) for i, a in enumerate(spots)}
    got = places.nearest_sites(spark.createDataFrame(rows, "site_id long, latitude double, longitude double")).collect()
    assert {r["site_id"]: (r["distance_m"], r["nearest_site_id"]) for r in got} == want | {i: (None, None) for i in range(9001, 9005)}


def test_nearest_sites_broadcasts_nothing(spark, monkeypatch, capsys):
    write = places.written
    monkeypatch.setattr(places, "written", lambda df: df.explain() or write(df))
    sites = spark.createDataFrame([(i, i / 7, i / 3) for i in range(20)], "site_id long, latitude double, longitude double")
    places.nearest_sites(write(sites)).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_a_single_site_has_no_neighbour(spark):
    one = spark.createDataFrame([(5, 1.0, 2.0)], "site_id long, latitude double, longitude double")
    assert [tuple(r) for r in places.nearest_sites(one).collect()] == [(5, None, None)]
    assert places.nearest_sites(one.limit(0)).collect() == []


def test_rain_counts_days_and_not_rows(spark):
    blank = [None] * len(climate.measures())
    rows = [(city, dt.date(2025, 1, 1) + dt.timedelta(d), *blank) for city, d in [("A", 0), ("A", 29), ("A", 30), ("A", 90), ("B", 0)]]
    rain = F.when(F.col("date") == "2025-01-31", math.nan).when(F.col("date") < "2025-03-01", 1.5)
    got = climate.running_rain(spark.createDataFrame(rows, FACT).withColumn("rain_sum", rain)).orderBy("city", "date").collect()
    assert [(r["rain_30"], r["days"]) for r in got] == [(1.5, 1), (3.0, 2), (1.5, 1), (None, 0), (1.5, 1)]
