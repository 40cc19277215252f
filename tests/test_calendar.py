"""Calendar generation: golden rows, row counts, week starts and the stored defects."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loadwright.functions.calendar import CALENDAR_COLUMNS, calendar_attributes
from loadwright.operators.calendar import calendar_dimension, calendar_extend, date_spine

GOLDEN = {
    # DateID: (DaySuffix, DayOfWeek, Week, ISOWeek, Has53Weeks, FirstOfWeek, atr_week, atr_week_ISO)
    dt.date(2000, 12, 31): ("st", 1, 54, 52, False, dt.date(2000, 12, 31), "2000-12-W54", "2000-IW52"),
    dt.date(2021, 1, 1): ("st", 6, 1, 53, True, dt.date(2020, 12, 27), "2021-01-W01", "2020-IW53"),
    dt.date(2024, 2, 29): ("th", 5, 9, 9, True, dt.date(2024, 2, 25), "2024-02-W09", "2024-IW09"),
    dt.date(2024, 12, 30): ("th", 2, 53, 1, True, dt.date(2024, 12, 29), "2024-12-W53", "2025-IW01"),
    dt.date(2025, 2, 2): ("nd", 1, 6, 5, True, dt.date(2025, 2, 2), "2025-02-W06", "2025-IW05"),
    dt.date(2025, 3, 11): ("th", 3, 11, 11, True, dt.date(2025, 3, 9), "2025-03-W11", "2025-IW11"),
    dt.date(2025, 3, 23): ("rd", 1, 13, 12, True, dt.date(2025, 3, 23), "2025-03-W13", "2025-IW12"),
}
SHIPPED = {
    # DateID: (DaySuffix, atr_week_ISO) as the stored calendar carries them
    dt.date(2000, 12, 31): ("th", "2000-IW52"),
    dt.date(2021, 1, 1): ("th", "2021-IW53"),
    dt.date(2024, 2, 29): ("st", "2024-IW09"),
    dt.date(2024, 12, 30): ("st", "2024-IW01"),
    dt.date(2025, 2, 2): ("rd", "2025-IW05"),
    dt.date(2025, 3, 11): ("th", "2025-IW11"),
    dt.date(2025, 3, 23): ("nd", "2025-IW12"),
}
FIELDS = ["DaySuffix", "DayOfWeek", "Week", "ISOWeek", "Has53Weeks", "FirstOfWeek", "atr_week", "atr_week_ISO"]


def attributes(spark, days, f=7, as_shipped=False):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    return {r["DateID"]: r for r in df.select(*calendar_attributes(F.col("d"), f, as_shipped)).collect()}


def test_golden_rows(spark):
    rows = attributes(spark, list(GOLDEN))
    for day, want in GOLDEN.items():
        assert tuple(rows[day][c] for c in FIELDS) == want, day


def test_golden_rows_as_shipped(spark):
    rows = attributes(spark, list(SHIPPED), as_shipped=True)
    for day, want in SHIPPED.items():
        assert (rows[day]["DaySuffix"], rows[day]["atr_week_ISO"]) == want, day


@pytest.mark.parametrize("years,count", [((2020, 2025), 2192), ((2014, 2028), 5479), ((2000, 2030), 11323), ((1995, 2001), 2557), ((2025, 2020), 0)])
def test_row_counts_have_no_cap(spark, years, count):
    cal = calendar_dimension(spark, *years)
    assert cal.count() == count
    assert cal.columns == CALENDAR_COLUMNS
    if count:
        assert cal.select(F.countDistinct("DateID")).first()[0] == count


def test_spine_has_no_gaps(spark):
    spine = date_spine(spark, 1999, 2001).orderBy("DateID").collect()
    days = [r["DateID"] for r in spine]
    assert days[0] == dt.date(1999, 1, 1) and days[-1] == dt.date(2001, 12, 31)
    assert all((b - a).days == 1 for a, b in zip(days, days[1:]))


def test_week_start_parameter(spark):
    monday_start = attributes(spark, [dt.date(2025, 3, 10), dt.date(2025, 3, 16)], f=1)
    assert monday_start[dt.date(2025, 3, 10)]["DayOfWeek"] == 1
    assert monday_start[dt.date(2025, 3, 16)]["DayOfWeek"] == 7
    wednesday_start = attributes(spark, [dt.date(2025, 3, 15), dt.date(2025, 3, 11)], f=3)
    assert wednesday_start[dt.date(2025, 3, 15)]["IsWeekend"] is True
    shipped = attributes(spark, [dt.date(2025, 3, 15), dt.date(2025, 3, 11)], f=3, as_shipped=True)
    assert shipped[dt.date(2025, 3, 15)]["IsWeekend"] is False
    assert shipped[dt.date(2025, 3, 11)]["IsWeekend"] is True


def test_extend_adds_only_edges(spark):
    stored = calendar_dimension(spark, 2018, 2025)
    grown = calendar_extend(spark, stored, 2014, 2028)
    years = sorted(r[0] for r in grown.select(F.year("DateID")).distinct().collect())
    assert years == list(range(2014, 2029))
    assert grown.count() == calendar_dimension(spark, 2014, 2028).count()
    wide = calendar_dimension(spark, 2010, 2030)
    assert calendar_extend(spark, wide, 2014, 2028).count() == wide.count()
    empty = stored.limit(0)
    assert calendar_extend(spark, empty, 2014, 2028).count() == 5479
