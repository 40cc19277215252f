"""Silent cities are the same for any batches, order and restart."""

from __future__ import annotations

import datetime as dt
import random

from loadwright.io import fresh_dir
from loadwright.sinks.warehouse import Warehouse
from loadwright.streaming.silence import watch_silence

STAGED = "city string, received_at timestamp_ntz"


def plain_silences(rows, days=7):
    found, gap = set(), dt.timedelta(days=days)
    latest = max(t for _, t in rows)
    for city in {c for c, _ in rows if c is not None}:
        times = sorted({t for c, t in rows if c == city})
        found |= {(city, a, b) for a, b in zip(times, times[1:]) if b - a > gap}
        found |= {(city, times[-1], None)} if latest - times[-1] > gap else set()
    return found


def test_batches_order_and_restart(spark):
    rng, start = random.Random(6), dt.datetime(2025, 3, 20)
    rows = [(rng.choice(["A", "a", "B ", None]), start + dt.timedelta(hours=rng.choice([0, 12, 168, 169, 24 * rng.randint(0, 200)]))) for _ in range(80)]
    rows += [("C", start), ("C", start + dt.timedelta(days=7)), ("D", start), ("D", start + dt.timedelta(days=7, microseconds=1)), rows[0], (None, start + dt.timedelta(days=300))]
    want = plain_silences(rows)
    for order in range(2):
        rng.shuffle(rows)
        folder, wh = fresh_dir(spark, "test_silence"), Warehouse.fresh(spark, "test_silence")
        source = lambda: spark.readStream.schema(STAGED).option("maxFilesPerTrigger", 1).parquet(folder)
        for stop in (30, 60, len(rows)):  # the job is started anew after each delivery of several files
            spark.createDataFrame(rows[max(0, stop - 30) : stop], STAGED).repartition(3).write.mode("append").parquet(folder)
            got = watch_silence(Warehouse(spark, wh.root), source())
            assert {tuple(r) for r in got.collect()} == plain_silences(rows[:stop])
        assert {tuple(r) for r in watch_silence(wh, source()).collect()} == want and got.count() == len(want)
