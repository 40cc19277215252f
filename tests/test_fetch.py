"""Fetching: one call per request, responses landed once, error statuses abort."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loadwright.io import fresh_dir
from loadwright.sources.fetch import FetchError, FolderTransport, fetch_payloads, weather_request_url
from loadwright.sources.weather import weather_requests


def sites(spark):
    # Made-up weather sites; the last one has no archived response.
    return spark.createDataFrame(
        [
            (1, "Vienna", 48.2082, 16.3738, "Europe/Vienna", "2025-02-01", "2025-03-31", True, "weather_daily"),
            (2, "Berlin", 52.52, 13.405, "Europe/Berlin", "2025-02-01", "2025-03-31", True, "weather_daily"),
            (3, "Nowhere", 0.0, 0.0, "UTC", "2025-02-01", "2025-03-31", True, "weather_daily"),
        ],
        "site_id bigint, city string, latitude double, longitude double, timezone string, date_start string, "
        "date_end string, active boolean, contract_name string",
    )


def archive(spark, site_ids):
    folder = fresh_dir(spark, "test_archive")
    for sid in site_ids:
        os.makedirs(f"{folder}/site_id={sid}")
        with open(f"{folder}/site_id={sid}/part-0.txt", "w") as fh:
            fh.write('{"daily": {"time": ["2025-02-01"], "weather_code": [%d]}}' % sid)
    return folder


def test_requests_carry_window_and_variables(spark):
    req, skipped = weather_requests(sites(spark), dt.date(2025, 3, 20))
    rows = {r["site_id"]: r for r in req.collect()}
    assert rows[1]["end_date"] == dt.date(2025, 3, 15) and rows[1]["start_date"] == dt.date(2025, 2, 1)
    assert rows[1]["daily"].startswith("weather_code,temperature_2m_max")
    assert skipped.count() == 0


def test_fetch_lands_each_request_once_and_aborts_on_errors(spark):
    req, _ = weather_requests(sites(spark), dt.date(2025, 3, 20))
    req = req.withColumn("url", weather_request_url(extra={"site_id": F.col("site_id").cast("string")}))
    transport = FolderTransport(archive(spark, [1, 2]), "site_id")
    landing = fresh_dir(spark, "test_landing")
    with pytest.raises(FetchError):
        fetch_payloads(req, transport, landing, partitions=2)
    landed = spark.read.parquet(landing)
    assert landed.count() == 3
    assert {r["site_id"]: r["http_status"] for r in landed.collect()} == {1: 200, 2: 200, 3: 404}
    ok = fetch_payloads(req.where("site_id < 3"), transport, fresh_dir(spark, "test_landing"), partitions=2)
    assert ok.where("http_status = 200").count() == 2
