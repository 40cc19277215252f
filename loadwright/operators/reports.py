"""Reports over the final tables: weekly and monthly climate, rates, gaps and repeats.

All are grouped aggregates with map-side partial aggregation; a hot city only adds
rows to its own pre-aggregated groups. Gap finding expands each entity's own date span
(bounded by the calendar, not by data volume) and anti-joins the stored days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadwright.functions.calendar import DEFAULT_FIRST_DAY, period_labels


def weekly_city_weather(fact: DataFrame, f: int = DEFAULT_FIRST_DAY) -> DataFrame:
    """Weekly high, low, rainfall and row count per city, weeks labelled like the calendar."""
    week = period_labels(F.col("date"), f)["atr_week"]
    return (
        fact.where(F.col("city").isNotNull())
        .groupBy("city", week.alias("atr_week"))
        .agg(
            F.max("temperature_2m_max").alias("high"),
            F.min("temperature_2m_min").alias("low"),
            F.sum("rain_sum").alias("rain"),
            F.count(F.lit(1)).alias("days"),
        )
    )


def monthly_city_weather(fact: DataFrame) -> DataFrame:
    """Monthly mean temperature, precipitation, snowfall and days with data per city."""
    return (
        fact.where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .groupBy("city", F.date_format("date", "yyyy-MM").alias("atr_month"))
        .agg(
            F.avg("temperature_2m_mean").alias("mean_temp"),
            F.sum("precipitation_sum").alias("precipitation"),
            F.sum("snowfall_sum").alias("snowfall"),
            F.count_distinct("date").alias("days"),
        )
    )


def fx_monthly_average(rates: DataFrame) -> DataFrame:
    """Monthly average, minimum and maximum rate per currency; days = rows with a rate."""
    return rates.groupBy("currency", F.date_format("date", "yyyy-MM").alias("atr_month")).agg(
        F.avg("exchange_rate").alias("avg_rate"),
        F.min("exchange_rate").alias("min_rate"),
        F.max("exchange_rate").alias("max_rate"),
        F.count("exchange_rate").alias("days"),
    )


def fx_cross_rates(rates: DataFrame) -> DataFrame:
    """Rates between two currencies other than EUR, from their EUR rates of the same day.

    ``exchange_rate`` is the amount of ``currency`` for one ``base_currency``.
    """
    usable = rates.where((F.col("exchange_rate") > 0) & (F.col("currency") != "EUR"))
    base = usable.select("date", F.col("currency").alias("base_currency"), F.col("exchange_rate").alias("_base"))
    pairs = usable.select("date", "currency", "exchange_rate").join(base, "date").where("currency != base_currency")
    return pairs.select("date", "base_currency", "currency", (F.col("exchange_rate") / F.col("_base")).alias("exchange_rate"))


def fx_latest_rates(rates: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest non-NULL rate per currency on or before ``as_of``."""
    latest = (
        rates.where(F.col("exchange_rate").isNotNull() & (F.col("date") <= F.lit(as_of)))
        .groupBy("currency")
        .agg(F.max(F.struct("date", "exchange_rate")).alias("m"))
    )
    return latest.select("currency", F.col("m.date").alias("rate_date"), F.col("m.exchange_rate").alias("exchange_rate"))


def weather_with_calendar(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact row with the stored calendar's Year, atr_week and IsWeekend (NULL if absent).

    The calendar has one row per day; adaptive execution broadcasts it by its measured size.
    """
    dim = calendar.select("DateID", "Year", "atr_week", "IsWeekend")
    joined = fact.select("id", "city", "date", "temperature_2m_max").join(
        dim, F.col("date") == F.col("DateID"), "left"
    )
    return joined.select("id", "city", "date", "temperature_2m_max", "Year", "atr_week", "IsWeekend")


def missing_days(rows: DataFrame, entity: str, present: DataFrame | None = None, weekdays_only: bool = False) -> DataFrame:
    """Days between each entity's first and last date that have no row in ``present``."""
    present = rows if present is None else present
    spans = rows.groupBy(entity).agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = spans.select(entity, F.explode(F.sequence("lo", "hi")).alias("date"))
    if weekdays_only:
        days = days.where(F.weekday("date") < 5)
    return days.join(present.select(entity, "date").distinct(), [entity, "date"], "left_anti")


def weather_day_gaps(fact: DataFrame) -> DataFrame:
    rows = fact.where(F.col("city").isNotNull() & F.col("date").isNotNull()).select("city", "date")
    return missing_days(rows, "city")


def fx_day_gaps(rates: DataFrame) -> DataFrame:
    """Weekdays without a rate (no row, or only a NULL rate) inside each currency's span."""
    rows = rates.where(F.col("date").isNotNull() & F.col("currency").isNotNull()).select(
        "currency", "date", "exchange_rate"
    )
    with_rate = rows.where(F.col("exchange_rate").isNotNull())
    return missing_days(rows, "currency", with_rate, weekdays_only=True)


def fact_key_repeats(fact: DataFrame) -> DataFrame:
    """Business keys held by more than one final-table row, with their ids ascending.

    Rows per key are counted first (combined map-side); ids are gathered only for the
    keys that repeat, so no list is built for the vast majority of unique keys.
    """
    rows = fact.where(F.col("city").isNotNull() & F.col("date").isNotNull()).select("city", "date", "id")
    repeated = rows.groupBy("city", "date").count().where(F.col("count") > 1)
    return (
        rows.join(repeated, ["city", "date"], "left_semi")
        .groupBy("city", "date")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("id")).alias("ids"))
    )


def provisional_rows(typed: DataFrame, lag_days: int = 5) -> DataFrame:
    """Staged rows received within ``lag_days`` of their date (not yet final upstream)."""
    return typed.where(
        F.col("date").isNotNull()
        & (F.col("date") > F.date_sub(F.to_date("received_at"), lag_days))
    ).select("city", "date", "received_at")


def fact_source_orphans(fact: DataFrame, source_systems: DataFrame) -> DataFrame:
    """Final rows whose source_id is not registered in the source dimension, per source_id.

    Adaptive execution broadcasts the dimension by its measured size.
    """
    dim = source_systems.select("source_id").distinct()
    return (
        fact.join(dim, "source_id", "left_anti")
        .groupBy("source_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def late_arrivals(typed: DataFrame) -> DataFrame:
    """How late staged rows arrive: rows per city and month by days between date and receipt."""
    lag = F.datediff(F.to_date("received_at"), F.col("date"))
    bucket = (
        F.when(lag < 0, F.lit("before_date"))
        .when(lag <= 5, F.lit("0-5"))
        .when(lag <= 30, F.lit("6-30"))
        .when(lag <= 365, F.lit("31-365"))
        .otherwise(F.lit("over_365"))
    )
    return (
        typed.where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .groupBy("city", F.date_format("date", "yyyy-MM").alias("atr_month"), bucket.alias("lag_days"))
        .agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag"))
    )


def fx_daily_rates(rates: DataFrame) -> DataFrame:
    """The rate that applies on each day: that of the day, else the last one before it.

    A currency starts with its first rate; all end on the latest day that has any rate.
    """
    known = rates.where(F.col("exchange_rate").isNotNull())
    last = known.agg(F.max("date")).first()[0]
    following = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(last).cast("date"))
    held = known.select("currency", "base_currency", "exchange_rate", F.col("date").alias("rate_date"), until.alias("until"))
    return held.select(F.explode(F.sequence("rate_date", "until")).alias("date"), "currency", "base_currency", "exchange_rate", "rate_date")


def fetch_failures(request_log: DataFrame) -> DataFrame:
    """Failed and unanswered calls by day and status, beside all calls of the day.

    Log rows with the same ``request_id`` are one call.
    """
    calls = request_log.dropDuplicates(["request_id"]).withColumn("day", F.to_date("requested_at"))
    counted = calls.groupBy("day", "http_status").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("site_id").alias("sites"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    whole_day = counted.withColumn("day_calls", F.sum("calls").over(Window.partitionBy("day")))
    return whole_day.where(~F.col("http_status").eqNullSafe(F.lit(200)))
