"""Weather archive source: site checks, request rows and flattening of daily payloads.

A good payload body holds ``daily``: parallel arrays keyed by variable name, one entry per
day in ``daily.time``. Bodies are parsed once with ``from_json`` into a
``map<string, array<string>>``; rows are built per payload with ``transform`` and
expanded with ``inline`` -- no Python on the executors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadwright.contracts import (
    MAX_STRING_LENGTH,
    WEATHER_DAILY,
    Contract,
    weather_request_variables,
)
from loadwright.functions.casts import text_to_date

DAILY_SCHEMA = "struct<daily: map<string, array<string>>>"
LAG_DAYS = 5


def parsed_daily(body: Column) -> Column:
    """The ``daily`` object of a payload body as a map of text arrays (NULL if absent)."""
    return F.from_json(body, DAILY_SCHEMA).getField("daily")


def is_json_object(body: Column) -> Column:
    return F.json_object_keys(body).isNotNull()


def payload_reason(http_status: Column, body: Column, daily: Column) -> Column:
    """First failure of a weather payload, or NULL when it is loadable."""
    times = daily.getItem("time")
    same_length = F.forall(
        F.map_values(daily), lambda a: F.coalesce(F.size(a) == F.size(times), F.lit(False))
    )
    return (
        F.when(http_status != 200, F.lit("http_status"))
        .when(~is_json_object(body), F.lit("bad_json"))
        .when(daily.isNull(), F.lit("no_daily"))
        .when(times.isNull() | ~same_length, F.lit("length_mismatch"))
        .when(F.size(times) == 0, F.lit("empty"))
    )


def with_parsed_daily(payloads: DataFrame) -> DataFrame:
    """Add the parsed ``daily`` map and the payload's failure ``reason`` (parsed once)."""
    parsed = payloads.withColumn("_daily", parsed_daily(F.col("body")))
    return parsed.withColumn(
        "_reason", payload_reason(F.col("http_status"), F.col("body"), F.col("_daily"))
    )


def payload_quarantine(payloads: DataFrame) -> DataFrame:
    """Classify every landed payload row as loadable (reason NULL) or failed, with its row count."""
    parsed = with_parsed_daily(payloads)
    return parsed.select(
        "payload_id",
        "http_status",
        F.col("_reason").alias("reason"),
        F.when(F.col("_reason").isNull(), F.size(F.col("_daily").getItem("time")))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("rows"),
    )


def numbers_quoted(body: Column) -> Column:
    """JSON text with every number as a string, so that parsing keeps ``1.10`` and ``1e2`` as written.

    The pattern skips what is no number and whole strings, then takes one number.
    """
    return F.regexp_replace(body, r'\G((?:[^"0-9-]++|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"')


def day_rows(payloads: DataFrame, contract: Contract, place: bool = False) -> Column:
    """The days of a parsed body as an array of structs of text.

    Payloads that carry the window they were requested for (``start_date``, ``end_date``)
    give only the days inside it. With ``place``, each day also has its place in the body.
    """
    daily = F.col("_daily")
    days = F.transform(
        daily.getItem("time"),
        lambda t, i: F.struct(
            t.alias("date"), *[F.get(daily.getItem(v), i).alias(v) for v in weather_request_variables(contract)],
            *([i.alias("place")] if place else []),
        ),
    )
    if not {"start_date", "end_date"} <= set(payloads.columns):
        return days
    return F.filter(days, lambda d: text_to_date(d["date"]).between(F.col("start_date"), F.col("end_date")))


def weather_flatten(
    payloads: DataFrame,
    contract: Contract = WEATHER_DAILY,
    carry: tuple[str, ...] = ("payload_id", "site_id", "city", "requested_at"),
    place: bool = False,
) -> DataFrame:
    """One text row per payload and day; failed payloads give no rows.

    Each variable is taken at the day's position; absent variables are NULL.
    """
    # No row filter here: a filter would be pushed below the parse and repeat it.
    # A failed payload expands a NULL array, which yields no rows.
    parsed = with_parsed_daily(payloads)
    return parsed.select(*carry, F.inline(F.when(F.col("_reason").isNull(), day_rows(payloads, contract, place))))


def flatten_with_outcome(
    payloads: DataFrame,
    contract: Contract = WEATHER_DAILY,
    carry: tuple[str, ...] = ("payload_id", "site_id", "city", "requested_at", "http_status"),
) -> DataFrame:
    """Day rows of loadable payloads plus one row per failed payload, from a single parse.

    ``reason`` is NULL on day rows and names the failure on the (value-less) rows of
    failed payloads, so one write lands both the rows to load and the quarantine.
    """
    variables = weather_request_variables(contract)
    failed = F.array(
        F.struct(*[F.lit(None).cast("string").alias(c) for c in ["date", *variables]])
    )
    parsed = with_parsed_daily(payloads)
    return parsed.select(
        *carry,
        F.col("_reason").alias("reason"),
        F.inline(F.when(F.col("_reason").isNull(), day_rows(payloads, contract)).otherwise(failed)),
    )


def landed_payload_dedup(payloads: DataFrame) -> DataFrame:
    """Keep each landed payload once; copies share payload_id and are identical."""
    return payloads.dropDuplicates(["payload_id"]).select(
        "payload_id", "site_id", "requested_at", "http_status", "body"
    )


def strict_iso_date(c: Column) -> Column:
    """A date written exactly as ISO yyyy-MM-dd; anything else is NULL."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), c.try_cast("date"))


def site_reason(sites: DataFrame) -> Column:
    start, end = strict_iso_date(F.col("date_start")), strict_iso_date(F.col("date_end"))
    tz = F.trim(F.col("timezone"))
    return (
        F.when(tz.isNull() | (tz == ""), F.lit("no_timezone"))
        .when(start.isNull() | end.isNull(), F.lit("bad_window"))
        .when(end < start, F.lit("reversed_window"))
        .when(F.length("city") > MAX_STRING_LENGTH, F.lit("long_city"))
    )


def site_quarantine(sites: DataFrame) -> DataFrame:
    """One row per site with the first reason it cannot be requested, or NULL."""
    return sites.select("site_id", "city", site_reason(sites).alias("reason"))


def clamp_window(sites: DataFrame, as_of: dt.date, lag_days: int = LAG_DAYS) -> DataFrame:
    """Cap each window's end at ``as_of - lag_days``; drop unparsable or empty windows."""
    start, end = strict_iso_date(F.col("date_start")), strict_iso_date(F.col("date_end"))
    # least() skips NULLs, so the raw end date is checked before capping.
    capped = F.when(end.isNotNull(), F.least(end, F.date_sub(F.lit(as_of), lag_days)))
    return (
        sites.select("site_id", start.alias("start_date"), capped.alias("end_date"))
        .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .where(F.col("end_date") >= F.col("start_date"))
    )


def weather_requests(
    sites: DataFrame, as_of: dt.date, contract: Contract = WEATHER_DAILY, lag_days: int = LAG_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Request rows for active sites, and the sites skipped with their reason.

    ``daily`` is the comma-joined list of contract variables the API should return.
    """
    start, end = strict_iso_date(F.col("date_start")), strict_iso_date(F.col("date_end"))
    capped = F.least(end, F.date_sub(F.lit(as_of), lag_days))
    tz = F.trim(F.col("timezone"))
    reason = (
        F.when(tz.isNull() | (tz == ""), F.lit("no_timezone"))
        .when(start.isNull() | end.isNull(), F.lit("bad_window"))
        .when(capped < start, F.lit("empty_window"))
    )
    active = sites.where(F.col("active")).withColumn("skip_reason", reason)
    requests = active.where(F.col("skip_reason").isNull()).select(
        "site_id",
        "city",
        "latitude",
        "longitude",
        start.alias("start_date"),
        capped.alias("end_date"),
        "timezone",
        F.lit(",".join(weather_request_variables(contract))).alias("daily"),
    )
    skipped = active.where(F.col("skip_reason").isNotNull()).select(
        "site_id", "city", F.col("skip_reason").alias("reason")
    )
    return requests, skipped


def backfill_requests(requests: DataFrame, fact: DataFrame) -> DataFrame:
    """The requested days that the final table lacks, as one row for each unbroken run of days.

    A day is held when any row has exactly the site's city and that date.
    """
    site = ["site_id", "city", "latitude", "longitude", "timezone"]
    wanted = requests.select(*site, F.explode(F.sequence("start_date", "end_date")).alias("date"))
    missing = wanted.join(fact.select("city", "date"), ["city", "date"], "left_anti")
    # Days of one run lie as far from their position among the site's missing days as each other.
    position = F.row_number().over(Window.partitionBy("site_id").orderBy("date"))
    runs = missing.withColumn("_run", F.date_sub("date", position)).groupBy(*site, "_run")
    days = runs.agg(F.min("date").alias("start_date"), F.max("date").alias("end_date"), F.count(F.lit(1)).alias("days"))
    return days.drop("_run")


def latest_windows(sites: DataFrame, payloads: DataFrame) -> DataFrame:
    """Each site's latest usable payload (by window end, then time of request) and the days it covers."""
    times = F.transform(F.col("_daily").getItem("time"), strict_iso_date)
    covered = F.array_distinct(F.filter(times, lambda d: d.isNotNull()))
    # The reason is checked inside the aggregate: as a row filter it would repeat the parse.
    measured = with_parsed_daily(payloads).withColumn("_days", F.when(F.col("_reason").isNull(), covered))
    version = F.struct(
        "window_end", "requested_at", "payload_id", "window_start",
        F.array_min("_days").alias("first_day"), F.array_max("_days").alias("last_day"), F.size("_days").alias("days"),
    )
    latest = measured.groupBy("site_id").agg(F.max(F.when(F.col("_days").isNotNull(), version)).alias("w"))
    return sites.select("site_id").distinct().join(latest, "site_id", "left").select(
        "site_id", "w.payload_id", "w.requested_at", "w.window_start", "w.window_end", "w.first_day", "w.last_day",
        F.coalesce("w.days", F.lit(0)).cast("bigint").alias("days"),
    )


def duplicate_site_cities(sites: DataFrame) -> DataFrame:
    """Cities (exact text) requested under two or more sites."""
    return (
        sites.groupBy("city")
        .agg(F.count("site_id").alias("sites"), F.sort_array(F.collect_list("site_id")).alias("site_ids"))
        .where(F.col("sites") > 1)
    )


def fetch_counts(flat: DataFrame) -> DataFrame:
    """Rows per site with first and last date, plus a grand-total row (site_id NULL)."""
    d = text_to_date(F.col("date"))
    return flat.select("site_id", d.alias("d")).rollup("site_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("d").alias("first_date"),
        F.max("d").alias("last_date"),
    )
