"""Flattening landed payloads: good bodies give rows, failed ones give reasons and no rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loadwright.plans.fx import fx_rows
from loadwright.sources.fx import fx_flatten, fx_payload_quarantine, fx_series_grid
from loadwright.sources.weather import numbers_quoted, payload_quarantine, weather_flatten

# Made-up payload bodies in the archive API's daily layout.
GOOD = (
    '{"daily": {"time": ["2025-02-01", "2025-02-02"], "weather_code": [3, 61],'
    ' "temperature_2m_max": [4.5, null], "sunrise": ["2025-02-01T07:21", "2025-02-02T07:20"]}}'
)
UNEQUAL = '{"daily": {"time": ["2025-02-01", "2025-02-02"], "weather_code": [3]}}'
EMPTY = '{"daily": {"time": []}}'
NO_DAILY = '{"latitude": 1.0}'
ERROR = '{"error": true, "reason": "rejected"}'


def payloads(spark, rows):
    return spark.createDataFrame(
        [(i + 1, 10, "Vienna", dt.datetime(2025, 3, 1), status, body) for i, (status, body) in enumerate(rows)],
        "payload_id bigint, site_id bigint, city string, requested_at timestamp_ntz, http_status int, body string",
    )


def test_good_payload_flattens_positionally(spark):
    rows = weather_flatten(payloads(spark, [(200, GOOD)])).orderBy("date").collect()
    assert [r["date"] for r in rows] == ["2025-02-01", "2025-02-02"]
    assert [r["weather_code"] for r in rows] == ["3", "61"]
    assert [r["temperature_2m_max"] for r in rows] == ["4.5", None]
    assert rows[0]["sunrise"] == "2025-02-01T07:21"
    assert rows[0]["rain_sum"] is None  # absent variable


def test_failed_payloads_give_reasons_and_no_rows(spark):
    df = payloads(spark, [(200, UNEQUAL), (200, EMPTY), (200, NO_DAILY), (500, ERROR), (200, "not json"), (200, GOOD)])
    assert weather_flatten(df).count() == 2
    reasons = {r["payload_id"]: (r["reason"], r["rows"]) for r in payload_quarantine(df).collect()}
    assert reasons == {
        1: ("length_mismatch", 0),
        2: ("empty", 0),
        3: ("no_daily", 0),
        4: ("http_status", 0),
        5: ("bad_json", 0),
        6: (None, 2),
    }


# Made-up rate bodies in the observation layout, plus one in the other layout.
FX_GOOD = (
    '{"data": {"observations": ['
    '{"seriesKey": {"CURRENCY": "USD"}, "obsDimension": "2025-01-02", "obsValue": 1.03},'
    '{"seriesKey": {"CURRENCY": "GBP"}, "obsDimension": "2025-01-02", "obsValue": null},'
    '{"seriesKey": {"CURRENCY": "JPY"}, "obsDimension": "2025-01-02", "obsValue": 162.0},'
    '{"seriesKey": {"CURRENCY": "usd"}, "obsDimension": "2025-01-03", "obsValue": 1.04}]}}'
)
FX_OTHER = '{"dataSets": [{"series": {}}]}'


def fx_payloads(spark, rows):
    return spark.createDataFrame(
        [(i + 1, dt.datetime(2025, 2, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 31), "D..EUR.SP00.A", s, b)
         for i, (s, b) in enumerate(rows)],
        "payload_id bigint, requested_at timestamp_ntz, start_period date, end_period date, "
        "series_key string, http_status int, body string",
    )


def test_fx_flatten_and_filter(spark):
    df = fx_payloads(spark, [(200, FX_GOOD), (200, FX_OTHER), (429, FX_GOOD), (200, '{"data": {"observations": []}}')])
    flat = fx_flatten(df)
    assert flat.count() == 4
    kept = {(r["currency"], r["exchange_rate"]) for r in fx_rows(df).collect()}
    assert kept == {("USD", 1.03), ("GBP", None)}
    reasons = {r["payload_id"]: (r["reason"], r["observations"]) for r in fx_payload_quarantine(df).collect()}
    assert reasons == {1: (None, 4), 2: ("wrong_shape", 0), 3: ("http_status", 0), 4: ("empty", 0)}


def test_series_grid(spark):
    grid = fx_series_grid(spark, dt.date(2025, 1, 1), dt.date(2025, 1, 31), ("USD", "GBP"))
    assert grid.count() == 62
    rates = grid.where(F.col("currency") == "USD").orderBy("date").collect()
    assert rates[0]["exchange_rate"] == 0.8 and rates[-1]["exchange_rate"] == 0.83
    assert fx_series_grid(spark, dt.date(2025, 2, 1), dt.date(2025, 1, 1)).count() == 0


def test_row_source_id_is_repeatable_and_distinguishing(spark, sf001):
    from loadwright.plans import landed

    first = landed.row_source_id(spark, sf001)
    again = landed.row_source_id(spark, sf001)
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    per_value = first.groupBy("date", "currency", "exchange_rate").agg(F.countDistinct("source_id").alias("n"))
    assert per_value.where("n > 1").count() == 0
    values = first.select("date", "currency", "exchange_rate").distinct().count()
    assert first.select("source_id").distinct().count() == values
    assert first.where("source_id IS NULL").count() == 0


def test_fx_winner_order_requested_at_then_payload_then_position(spark):
    from loadwright.plans.fx import fx_winners

    def body(*obs):
        items = ",".join(
            '{"seriesKey": {"CURRENCY": "%s"}, "obsDimension": "%s", "obsValue": %s}' % o for o in obs
        )
        return '{"data": {"observations": [%s]}}' % items

    # Made-up refetches of one month with revised rates.
    rows = [
        (1, dt.datetime(2025, 2, 1), body(("USD", "2025-01-02", "1.00"), ("GBP", "2025-01-02", "0.80"))),
        (2, dt.datetime(2025, 2, 3), body(("USD", "2025-01-02", "1.01"), ("USD", "2025-01-02", "1.02"))),
        (3, dt.datetime(2025, 2, 3), body(("GBP", "2025-01-02", "0.81"))),
        (4, dt.datetime(2025, 2, 2), body(("GBP", "2025-01-02", "0.79"), ("USD", "2025-01-03", "null"))),
    ]
    df = spark.createDataFrame(
        [(pid, at, dt.date(2025, 1, 1), dt.date(2025, 1, 31), "D..EUR.SP00.A", 200, b) for pid, at, b in rows],
        "payload_id bigint, requested_at timestamp_ntz, start_period date, end_period date, "
        "series_key string, http_status int, body string",
    )
    got = {(r["currency"], r["date"].day): r["exchange_rate"] for r in fx_winners(df).collect()}
    assert got == {("USD", 2): 1.02, ("GBP", 2): 0.81, ("USD", 3): None}


def test_flattened_numbers_stay_as_written(spark):
    body = '{"latitude": 1.50, "daily": {"time": ["2025-01-01", "2025-01-02"], "rain_sum": [1.10, 1e2], "snowfall_sum": [null, -0.0]}}'
    rows = spark.createDataFrame([(1, 1, "A", None, 200, body)], "payload_id long, site_id long, city string, requested_at timestamp_ntz, http_status int, body string")
    flat = weather_flatten(rows.withColumn("body", numbers_quoted(F.col("body"))))
    assert [tuple(r) for r in flat.select("date", "rain_sum", "snowfall_sum").collect()] == [("2025-01-01", "1.10", None), ("2025-01-02", "1e2", "-0.0")]
