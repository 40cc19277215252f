"""The weather history is the same however payloads arrive, and gives any past state."""

from __future__ import annotations

import datetime as dt

from loadwright.io import read_table
from loadwright.operators import history
from loadwright.plans.weather import payload_winners
from loadwright.sinks.warehouse import Warehouse

PAYLOAD = "payload_id long, site_id long, city string, requested_at timestamp_ntz, http_status int, body string"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def built(spark, *batches):
    wh = Warehouse.fresh(spark, "test_history")
    for batch in batches:
        history.add_to_history(wh, batch)
    return history.stored_history(wh)


def test_order_and_number_of_runs_change_nothing(spark, odd_dir):
    payloads = read_table(spark, odd_dir, "weather_payloads")
    late, early, rest = (payloads.where(f"payload_id % 3 = {i}") for i in range(3))
    whole = rows(built(spark, payloads))
    assert whole and rows(built(spark, late, rest, early, late)) == whole


def test_a_late_payload_splits_a_version(spark):
    # Made-up responses: rain of one day, asked for on four days; the second answer arrives last.
    at = lambda d: dt.datetime(2025, 3, d)
    payload = lambda i, d, rain: (i, 1, "Graz", at(d), 200, '{"daily": {"time": ["2025-02-01"], "rain_sum": [%s]}}' % rain)
    first = spark.createDataFrame([payload(1, 1, 5), payload(3, 3, 5), payload(4, 4, "null")], PAYLOAD)
    second = spark.createDataFrame([payload(2, 2, 7)], PAYLOAD)
    spells = lambda df: [(r["rain_sum"], r["valid_from"], r["valid_to"]) for r in df.orderBy("valid_from").collect()]
    assert spells(built(spark, first)) == [(5.0, at(1), at(4)), (None, at(4), None)]
    assert spells(built(spark, first, second)) == [(5.0, at(1), at(2)), (7.0, at(2), at(3)), (5.0, at(3), at(4)), (None, at(4), None)]


def test_any_day_gives_what_a_load_would_have_stored(spark, sf0001):
    payloads = read_table(spark, sf0001, "weather_payloads")
    whole = built(spark, payloads)
    times = sorted(r[0] for r in payloads.select("requested_at").distinct().collect())
    for t in (times[len(times) // 3], times[-1]):
        then = whole.where(f"valid_from <= timestamp_ntz'{t}' and (valid_to > timestamp_ntz'{t}' or valid_to is null)").drop("valid_from", "valid_to")
        assert rows(then) == rows(payload_winners(payloads.where(f"requested_at <= timestamp_ntz'{t}'")))


def test_nothing_landed(spark):
    assert built(spark, spark.createDataFrame([], PAYLOAD)).collect() == []
