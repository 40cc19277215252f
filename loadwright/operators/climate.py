"""What weather is usual, and running totals, from a table of daily weather."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.contracts import WEATHER_DAILY, Contract, base_logical_type

SKETCH_SIZE = 1000  # ranks are then off by about 0.3 percent; up to so many values, they are exact
QUANTILES = {"low": 0.1, "middle": 0.5, "high": 0.9}
GROUP_ROWS = 20_000  # of whole cities that are ranked together
CROWDED = 50_000  # rows of a city, over 130 years of days
CALENDAR = [f"{dt.date(2024, 1, 1) + dt.timedelta(i):%m-%d}" for i in range(366)]
FIRST_DAYS = np.array([i for i, day in enumerate(CALENDAR) if day.endswith("-01")])  # of the months
CITIES = 2**16 // len(CALENDAR)  # so many cities' calendar days have numbers of 16 bits


def present(column: str) -> Column:
    """The value of a column, null if it isn't a number."""
    return F.when(~F.isnan(column), F.col(column))


def measures(contract: Contract = WEATHER_DAILY) -> list[str]:
    return [c.name for c in contract.model.measures if base_logical_type(c.logical_type) == "float"]


def days_around(dates: pa.Array, around: int) -> np.ndarray:
    """The calendar days (see ``CALENDAR``) up to ``around`` days away from each date, one row for each date."""
    near = dates.to_numpy(zero_copy_only=False).astype("datetime64[D]")[:, None] + np.arange(-around, around + 1)
    months = near.astype("datetime64[M]")
    return (FIRST_DAYS[months.astype(np.int64) % 12] + (near - months).astype(np.int64)).astype(np.uint16)


def usual_values(rows: pa.Table, columns: Sequence[str], around: int) -> pa.Table:
    """Exact results of ``usual_weather`` for the cities of ``rows``."""
    cities = rows["city"].combine_chunks().dictionary_encode()
    city, near = cities.indices.to_numpy(), days_around(rows["date"].combine_chunks(), around)
    order = np.argsort(city, kind="stable")
    bounds = np.searchsorted(city[order], np.arange(0, len(cities.dictionary) + CITIES, CITIES))
    values = [rows[c].combine_chunks().fill_null(np.nan).to_numpy(zero_copy_only=False) for c in columns]
    found = []
    for k, some in enumerate(np.split(order, bounds[1:-1])):
        # One number for each city and calendar day, small enough for numpy to sort by counting.
        places = near[some] + ((city[some] - k * CITIES) * len(CALENDAR)).astype(np.uint16)[:, None]
        for m, column in enumerate(values):
            by_value = np.argsort(column[some])  # NaNs come last
            by_value = by_value[: len(some) - np.count_nonzero(np.isnan(column[some]))]
            held = places[by_value].ravel()
            sorted_ = np.argsort(held, kind="stable")  # by place, then by value
            counts = np.bincount(held)
            place = np.flatnonzero(counts)
            days, first = counts[place], (np.cumsum(counts) - counts)[place]
            ranks = [np.ceil(np.round(q * days, 7)).astype(np.int64) - 1 for q in QUANTILES.values()]
            picked = [column[some[by_value[sorted_[first + r] // near.shape[1]]]] for r in ranks]
            found.append((place // len(CALENDAR) + k * CITIES, np.full(len(place), m), place % len(CALENDAR), days, *picked))
    city, measure, day, days, *picked = map(np.concatenate, zip(*found))
    return pa.table({
        "city": cities.dictionary.take(pa.array(city)), "measure": pa.array(columns, pa.string()).take(pa.array(measure)),
        "month_day": pa.array(CALENDAR).take(pa.array(day)), "days": days, **dict(zip(QUANTILES, picked)),
    })


def usual_weather(fact: DataFrame, columns: Sequence[str] | None = None, around: int = 15) -> DataFrame:
    """Count, low, middle and high of each measure by city and day of the year, over ``around`` days to both sides.

    Cities are dealt into groups of about ``GROUP_ROWS`` rows, where the values are ranked exactly.
    Cities with more than ``CROWDED`` rows don't go there: their values become quantile sketches.
    """
    columns = list(columns or measures())
    known = fact.where(F.col("city").isNotNull() & F.col("date").isNotNull())
    crowded = F.broadcast(known.groupBy("city").count().where(F.col("count") > CROWDED).select("city"))
    few = known.join(crowded, "city", "left_anti").select("city", "date", *[F.col(c).cast("double").alias(c) for c in columns])
    group = F.pmod(F.xxhash64("city"), F.lit(fact.count() // GROUP_ROWS + 1))
    out = "city string, measure string, month_day string, days long, low double, middle double, high double"
    exact = few.groupBy(group).applyInArrow(lambda rows: usual_values(rows, columns, around), out)
    return exact.unionByName(sketched_weather(known.join(crowded, "city", "left_semi"), columns, around))


def sketched_weather(known: DataFrame, columns: Sequence[str], around: int) -> DataFrame:
    """``usual_weather`` for cities with any number of rows.

    The values of one calendar day of all years become one quantile sketch for each city.
    These sketches, not the values, are then sent to the days around theirs and merged. Leap
    years are kept apart until then, as their days have other neighbours.
    """
    leap = (F.dayofmonth(F.last_day(F.make_date(F.year("date"), F.lit(2), F.lit(1)))) == 29).alias("leap")
    days = known.groupBy("city", leap, F.date_format("date", "MM-dd").alias("day")).agg(
        *[F.count(present(c)).alias(f"n_{c}") for c in columns],
        *[F.kll_sketch_agg_double(present(c), SKETCH_SIZE).alias(c) for c in columns],
    )
    # Any year of the same kind has the same neighbours.
    date = F.to_date(F.concat(F.when(F.col("leap"), "2024-").otherwise("2023-"), F.col("day")))
    near = F.explode(F.transform(F.sequence(F.lit(-around), F.lit(around)), lambda i: F.date_format(F.date_add(date, i), "MM-dd")))
    merged = days.withColumn("month_day", near).groupBy("city", "month_day").agg(
        *[F.sum(f"n_{c}").alias(f"n_{c}") for c in columns],
        *[F.kll_merge_agg_double(F.when(F.col(f"n_{c}") > 0, F.col(c)), SKETCH_SIZE).alias(c) for c in columns],
    )
    each = [F.struct(F.lit(c).alias("measure"), F.col(f"n_{c}").alias("days"), F.col(c).alias("sketch")) for c in columns]
    found = merged.select("city", "month_day", F.inline(F.array(*each))).where("days > 0")
    quantiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    return found.select("city", "measure", "month_day", "days", *quantiles)


def running_rain(fact: DataFrame, days: int = 30) -> DataFrame:
    """Rain of each city over the last ``days`` calendar days, for every stored day.

    ``fact`` has one row for each city and date. ``days`` counts the days with a value.
    """
    day = F.datediff("date", F.lit(dt.date(1970, 1, 1)))
    last = Window.partitionBy("city").orderBy(day).rangeBetween(1 - days, 0)
    rain = present("rain_sum")
    return fact.select("city", "date", F.sum(rain).over(last).alias("rain_30"), F.count(rain).over(last).alias("days"))
