"""Lenient casts of staged text: each value fails on its own, never its neighbours."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import WEATHER_DAILY
from loadwright.functions.casts import lenient_cast, text_to_date
from loadwright.operators.align import contract_align


def cast_values(spark, values, target):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(lenient_cast(F.col("v"), T.StringType(), target).alias("c"))
    return [r["c"] for r in out.collect()]


def test_int_casts(spark):
    got = cast_values(spark, ["3", "3.0", "1e2", " 61", "3.7", "abc", "", "NaN", "3000000000", None, "-", "1,5"], T.IntegerType())
    assert got == [3, 3, 100, 61, None, None, None, None, None, None, None, None]


def test_float_casts(spark):
    got = cast_values(spark, ["3.7", "1e2", "NaN", "1,5", "", "-", "n/a", "1d", "Infinity", " 2.5 "], T.DoubleType())
    assert got == [3.7, 100.0, None, None, None, None, None, None, None, 2.5]


def test_date_casts(spark):
    got = cast_values(spark, ["2025-02-01", "2025-02-01T07:21", "2025-02-30", "02/01/2025", "2025"], T.DateType())
    assert got == [dt.date(2025, 2, 1), dt.date(2025, 2, 1), None, None, None]


def test_datetime_keeps_wall_time_in_a_dst_gap(spark):
    got = cast_values(spark, ["2025-03-30T02:30", "2025-02-01T07:21", "07:21"], T.TimestampNTZType())
    assert got == [dt.datetime(2025, 3, 30, 2, 30), dt.datetime(2025, 2, 1, 7, 21), None]


def test_align_orders_fills_and_drops(spark):
    # Made-up staged rows: one column missing, one extra, columns out of order.
    df = spark.createDataFrame(
        [("x", "2025-02-01", "Vienna", "3.0"), ("y", "bad", "Berlin", "abc")],
        "extra string, date string, city string, weather_code string",
    )
    out = contract_align(df, WEATHER_DAILY)
    assert out.columns == WEATHER_DAILY.model.names
    rows = out.collect()
    assert rows[0]["city"] == "Vienna" and rows[0]["weather_code"] == 3
    assert rows[0]["date"] == dt.date(2025, 2, 1) and rows[0]["temperature_2m_max"] is None
    assert rows[1]["date"] is None and rows[1]["weather_code"] is None and rows[1]["city"] == "Berlin"


def test_align_is_idempotent(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/weather_staging.parquet")
    once = contract_align(raw, WEATHER_DAILY)
    twice = contract_align(once, WEATHER_DAILY)
    assert once.schema == twice.schema
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def python_number(text):
    """Plain-Python statement of the number rule: decimal text, optional exponent, blanks around."""
    import re

    if text is None or not re.fullmatch(r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*", text):
        return None
    value = float(text)
    return value if value == value and abs(value) != float("inf") else None


def python_int(text):
    value = python_number(text)
    if value is None or value % 1 != 0 or not (-(2**31) <= value <= 2**31 - 1):
        return None
    return int(value)


def test_number_casts_match_a_plain_python_statement(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    pieces = st.sampled_from(["", " ", "-", "+", "1", "0", "3", ".", "5", "e", "E", "2", "9", ",", "a", "x", "NaN", "00", "7e-3"])
    texts = st.lists(pieces, min_size=0, max_size=8).map("".join)

    @settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(texts, min_size=200, max_size=200))
    def check(values):
        got_d = cast_values(spark, values, T.DoubleType())
        got_i = cast_values(spark, values, T.IntegerType())
        for v, d, i in zip(values, got_d, got_i):
            want_d = python_number(v)
            assert (d is None and want_d is None) or (d is not None and want_d is not None and abs(d - want_d) <= 1e-12 * max(1.0, abs(want_d))), v
            assert i == python_int(v), v

    for _ in range(5):
        check()


def test_dates_with_blanks_time_parts_and_trailing_text(spark):
    cases = {
        "\t2025-01-15": "2025-01-15", "\n2025-01-15 ": "2025-01-15", "2025-01-15T07:21": "2025-01-15",
        "2025-01-15 07:21:03.5Z": "2025-01-15", "2025-01-15 garbage": None, "2025-01-15T": None, "2025-02-30": None,
    }
    rows = spark.createDataFrame([(k,) for k in cases], "text string")
    got = {r[0]: r[1] and str(r[1]) for r in rows.select("text", text_to_date(F.col("text"))).collect()}
    assert got == cases
