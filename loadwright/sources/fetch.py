"""Fetching request rows over HTTP on the executors, landing each response once.

``fetch_payloads`` spreads request rows over ``partitions`` tasks (which bounds the
number of concurrent connections) and calls a *transport* for each row inside
``mapInPandas``. The responses are written to a landing folder in the same action, so later
reads never repeat a GET. Connection failures land as rows with status 0. A rerun on the same
landing folder calls only what has no response yet: what was never landed or failed to
connect. An error status is a response.

A transport is any picklable callable ``transport(url) -> (status, body)``.
``HttpTransport`` does live GETs with a timeout; ``FolderTransport`` answers from files
(one folder of text files per value of a request column), for replays and tests.
``RecordedResponses`` answers all requests at once from a table of recorded responses.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from http.client import HTTPException

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import EZB_FX, WEATHER_DAILY, Contract
from loadwright.io import path_exists

NO_CONNECTION = 0

RESPONSE_FIELDS = [
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
]


class FetchError(RuntimeError):
    """Raised when a landed batch of responses holds HTTP error statuses."""


@dataclass(frozen=True)
class HttpTransport:
    timeout_seconds: float = 30.0

    def __call__(self, url: str) -> tuple[int, str]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")


@dataclass(frozen=True)
class FolderTransport:
    """Answer a request from ``<folder>/<key>=<value>/*.txt``; 404 when there is none.

    ``key`` names a query parameter of the request URL whose value selects the folder.
    """

    folder: str
    key: str

    def __post_init__(self) -> None:
        # Read with plain file access: accept a local folder given as a file: URI too.
        if self.folder.startswith("file:"):
            object.__setattr__(self, "folder", "/" + self.folder[len("file:"):].lstrip("/"))

    def __call__(self, url: str) -> tuple[int, str]:
        query = url.split("?", 1)[1] if "?" in url else ""
        params = dict(p.split("=", 1) for p in query.split("&") if "=" in p)
        value = urllib.request.unquote(params.get(self.key, ""))
        files = sorted(glob.glob(os.path.join(self.folder, f"{self.key}={value}", "*.txt")))
        text = "".join(open(f, encoding="utf-8").read() for f in files).strip()
        return (200, text) if text else (404, '{"error": true, "reason": "not found"}')


@dataclass(frozen=True)
class RecordedResponses:
    """Answer requests from a table with ``http_status`` and ``body``, joined on a key.

    ``request_key`` is computed from the request row and has to equal the table's column
    ``key``. A request without a recorded response stays unanswered.
    """

    table: DataFrame
    key: str
    request_key: Column

    def answers(self, requests: DataFrame) -> DataFrame:
        recorded = self.table.select(F.col(self.key).alias("_key"), "http_status", "body")
        found = requests.withColumn("_key", self.request_key).join(recorded, "_key", "left")
        status = F.coalesce("http_status", F.lit(NO_CONNECTION)).alias("http_status")
        return found.select(*requests.columns, status, "body", F.localtimestamp().alias("fetched_at"))


def answered() -> Column:
    """Whether a landed row holds a response, of whatever status."""
    return F.col("http_status") != NO_CONNECTION


def landed_responses(landed: DataFrame, key: Sequence[str] = ("url",)) -> DataFrame:
    """One response for each request: its answer, else one of its failures."""
    answers = landed.where(answered())
    failures = landed.where(~answered()).dropDuplicates(list(key))
    return answers.unionByName(failures.join(answers.select(*key), list(key), "left_anti").select(landed.columns))


def weather_request_url(contract: Contract = WEATHER_DAILY, extra: dict[str, Column] | None = None) -> Column:
    """Archive API URL of a request row (coordinates, window, variables, time zone)."""
    params = {
        "latitude": F.col("latitude").cast("string"),
        "longitude": F.col("longitude").cast("string"),
        "start_date": F.col("start_date").cast("string"),
        "end_date": F.col("end_date").cast("string"),
        "daily": F.col("daily"),
        "timezone": F.col("timezone"),
    }
    params.update(extra or {})
    parts = []
    for i, (name, value) in enumerate(params.items()):
        parts += [F.lit(("?" if i == 0 else "&") + name + "="), F.url_encode(F.coalesce(value, F.lit("")))]
    return F.concat(F.lit(contract.source.url), *parts)


def fx_request_url(contract: Contract = EZB_FX) -> Column:
    """URL of an exchange-rate request row (series, period, format)."""
    period = [F.lit("?startPeriod="), F.col("start_period").cast("string"), F.lit("&endPeriod="), F.col("end_period").cast("string")]
    return F.concat(F.lit(contract.source.url + "/"), F.col("series_key"), *period, F.lit("&format="), F.col("format"))


def fetch_payloads(
    requests: DataFrame,
    transport: Callable[[str], tuple[int, str]] | RecordedResponses,
    landing_path: str,
    partitions: int = 8,
    abort_on_error: bool = True,
    key: Sequence[str] = ("url",),
) -> DataFrame:
    """GET every unanswered request's ``url``, land (request columns + status + body), return the landing.

    ``key`` names the request columns that tell one request from another.
    Raises ``FetchError`` after landing when any request failed or got an error status
    and ``abort_on_error`` is set.
    """
    out_schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)
    # Ship this module's transports by value, so Python workers need not have the
    # library installed to run the fetch.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for url in batch["url"]:
                try:
                    status, body = transport(url)
                except (OSError, HTTPException) as err:
                    status, body = NO_CONNECTION, str(err)
                statuses.append(int(status))
                bodies.append(body)
                times.append(pd.Timestamp(dt.datetime.now()))
            yield batch.assign(http_status=statuses, body=bodies, fetched_at=times)

    spark = requests.sparkSession
    landing = lambda: spark.read.schema(out_schema).parquet(landing_path)
    if path_exists(spark, landing_path):
        requests = requests.join(landing().where(answered()).select(*key), list(key), "left_anti").select(requests.columns)
    if isinstance(transport, RecordedResponses):
        responses = transport.answers(requests)
    else:
        responses = requests.repartition(partitions).mapInPandas(call, out_schema)
    responses.write.mode("append").parquet(landing_path)
    landed = landed_responses(landing(), key)
    if abort_on_error:
        errors = landed.where((F.col("http_status") >= 400) | (F.col("http_status") == NO_CONNECTION)).count()
        if errors:
            raise FetchError(f"{errors} request(s) failed or returned an HTTP error status; responses landed at {landing_path}")
    return landed
