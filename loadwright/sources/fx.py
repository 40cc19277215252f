"""Reference-rate source: wildcard requests, payload checks, flattening and a stand-in grid.

The parser reads the observation layout ``data.observations[]`` with
``seriesKey.CURRENCY``, ``obsDimension`` and ``obsValue``; any other layout (such as one
with ``dataSets``) yields no rows and is reported as 'wrong_shape'.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contracts import EZB_FX, Contract
from loadwright.functions.casts import text_to_date, text_to_double

OBSERVATIONS_SCHEMA = (
    "struct<data: struct<observations: array<struct<"
    "seriesKey: map<string, string>, obsDimension: string, obsValue: string>>>>"
)
SERIES_SUFFIX = "SP00.A"


def parsed_observations(body: Column) -> Column:
    return F.from_json(body, OBSERVATIONS_SCHEMA).getField("data").getField("observations")


def fx_payload_reason(http_status: Column, body: Column) -> Column:
    obs = parsed_observations(body)
    return (
        F.when(http_status != 200, F.lit("http_status"))
        .when(F.json_object_keys(body).isNull(), F.lit("bad_json"))
        .when(obs.isNull(), F.lit("wrong_shape"))
        .when(F.size(obs) == 0, F.lit("empty"))
    )


def fx_payload_quarantine(payloads: DataFrame) -> DataFrame:
    """One row per landed FX payload: failure reason (NULL if loadable) and observation count."""
    reason = fx_payload_reason(F.col("http_status"), F.col("body"))
    return payloads.select(
        "payload_id",
        "http_status",
        reason.alias("reason"),
        F.when(reason.isNull(), F.size(parsed_observations(F.col("body"))))
        .otherwise(F.lit(0))
        .cast("int")
        .alias("observations"),
    )


def fx_flatten(payloads: DataFrame, contract: Contract = EZB_FX, with_position: bool = False) -> DataFrame:
    """One row per observation of every loadable payload.

    ``with_position`` adds ``obs_pos``, the observation's place in its body, used to
    break ties between observations of one payload.
    """
    base = contract.source.parameters.get("base_currency", "EUR")
    obs = parsed_observations(F.col("body"))
    # Failed payloads expand a NULL array (no rows); the body is parsed once.
    exploded = payloads.select(
        "payload_id",
        "requested_at",
        F.posexplode(F.when(F.col("http_status") == 200, obs)).alias("obs_pos", "o"),
    )
    cols = [
        "payload_id",
        "requested_at",
        text_to_date(F.col("o.obsDimension")).alias("date"),
        F.col("o.seriesKey").getItem("CURRENCY").alias("currency"),
        F.lit(base).alias("base_currency"),
        text_to_double(F.col("o.obsValue")).alias("exchange_rate"),
        F.lit(contract.source.system).alias("source"),
    ]
    if with_position:
        cols.append("obs_pos")
    return exploded.select(*cols)


def fx_requests(
    payloads: DataFrame, base_currency: str | None = "EUR", frequency: str | None = None
) -> DataFrame:
    """One wildcard request per distinct landed (start_period, end_period) window."""
    if base_currency is None:
        raise ValueError("the FX request needs a base currency")
    freq = frequency or "D"
    return (
        payloads.select("start_period", "end_period")
        .distinct()
        .select(
            F.lit(f"{freq}..{base_currency}.{SERIES_SUFFIX}").alias("series_key"),
            "start_period",
            "end_period",
            F.lit("jsondata").alias("format"),
        )
    )


def span_bounds(payloads: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    row = payloads.agg(F.min("start_period"), F.max("end_period")).first()
    return row[0], row[1]


def fx_series_grid(
    spark: SparkSession,
    start: dt.date | None,
    end: dt.date | None,
    currencies: Sequence[str] = ("USD", "GBP"),
    base: str = "EUR",
    source: str = "ECB",
) -> DataFrame:
    """Dense stand-in series: every currency on every day of [start, end], weekends included.

    rate = round(0.8 + 0.001 * i, 4) on day offset i. The currency list is a small
    parameter, so each day row is expanded by ``explode`` of a literal array (no join).
    """
    days = 0 if start is None or end is None or end < start else (end - start).days + 1
    day_rows = spark.range(days).select(
        F.col("id").cast("int").alias("i"),
        F.date_add(F.lit(start or dt.date(1970, 1, 1)), F.col("id").cast("int")).alias("date"),
    )
    return day_rows.select(
        "date",
        F.explode(F.array(*[F.lit(c) for c in currencies])).alias("currency"),
        F.lit(base).alias("base_currency"),
        F.round(F.lit(0.8) + F.lit(0.001) * F.col("i"), 4).alias("exchange_rate"),
        F.lit(source).alias("source"),
    )
