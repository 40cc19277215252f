"""Streaming loads end where the batch loads end, whatever the batches and their order."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from loadwright.contracts import WEATHER_DAILY
from loadwright.io import fresh_dir, read_table
from loadwright.plans import landed
from loadwright.plans.fact_load import final_rows
from loadwright.sinks.warehouse import Warehouse
from loadwright.streaming import loads
from loadwright.streaming.loads import stream_payloads_to_fact, stream_staging_to_fact
from loadwright.streaming.upsert import run_stream

WITHOUT_ID = [
    "city", "date", "weather_code", "temperature_2m_max", "temperature_2m_min", "temperature_2m_mean",
    "precipitation_sum", "rain_sum", "snowfall_sum", "sunrise", "sunset", "daylight_duration",
    "wind_speed_10m_max", "wind_gusts_10m_max", "load_dts", "source_id",
]


def split_newest_first(spark, df, order_col, parts, folder):
    """Write ``df`` as ``parts`` files so that newer rows arrive first."""
    # A global ordering is fine here: the test tables are tiny.
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col(order_col).desc())))
    for p in range(1, parts + 1):
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def same_rows(a, b):
    return sorted(map(tuple, a.select(WITHOUT_ID).collect())) == sorted(map(tuple, b.select(WITHOUT_ID).collect()))


def test_staged_stream_in_reverse_batches_equals_batch_load(spark, sf0001):
    staging = read_table(spark, sf0001, "weather_staging")
    folder = fresh_dir(spark, "test_stream") + "/staging"
    split_newest_first(spark, staging, "received_at", 4, folder)
    wh = Warehouse.fresh(spark, "test_stream_staging")
    streamed = stream_staging_to_fact(
        wh, stream_of(spark, folder, staging.schema), read_table(spark, sf0001, "weather_fact"),
        read_table(spark, sf0001, "source_systems"),
    )
    batch = landed.staging_to_fact(spark, sf0001)
    assert same_rows(streamed, batch)
    assert streamed.select("id").distinct().count() == streamed.count()


def test_payload_stream_equals_batch_and_restart_repeats_nothing(spark, sf0001):
    payloads = read_table(spark, sf0001, "weather_payloads")
    folder = fresh_dir(spark, "test_stream") + "/payloads"
    split_newest_first(spark, payloads, "requested_at", 3, folder)
    wh = Warehouse.fresh(spark, "test_stream_payloads")
    streamed = stream_payloads_to_fact(
        wh, stream_of(spark, folder, payloads.schema), read_table(spark, sf0001, "weather_fact"),
        read_table(spark, sf0001, "source_systems"),
    )
    before = sorted(map(tuple, streamed.collect()))
    assert same_rows(streamed, landed.weather_to_table(spark, sf0001))
    # A restart on the same checkpoint finds no new files and leaves the table alone.
    calls = []
    run_stream(stream_of(spark, folder, payloads.schema), lambda b: calls.append(1) or b, None,
               wh.path("checkpoints", "weather_payloads"))
    assert calls == []
    stored = final_rows(wh, WEATHER_DAILY)
    assert sorted(map(tuple, stored.collect())) == before


def test_folder_of_part_files_restart_and_new_file(spark, sf0001):
    source, folder = read_table(spark, sf0001, "weather_payloads"), fresh_dir(spark, "test_stream")
    for table in ("weather_fact", "source_systems"):
        read_table(spark, sf0001, table).write.parquet(f"{folder}/{table}.parquet")
    later = F.col("payload_id") % 3 == 0
    source.where(~later).repartition(2).write.parquet(f"{folder}/weather_payloads.parquet")
    root = fresh_dir(spark, "test_stream_restart")
    first = sorted(map(tuple, loads.weather_stream_load(spark, folder, warehouse=root).collect()))
    assert sorted(map(tuple, loads.weather_stream_load(spark, folder, warehouse=root).collect())) == first
    source.where(later).coalesce(1).write.mode("append").parquet(f"{folder}/weather_payloads.parquet")
    last = loads.weather_stream_load(spark, folder, warehouse=root)
    assert same_rows(last, landed.weather_to_table(spark, sf0001))
    assert last.select("id").distinct().count() == last.count()


def test_many_small_files_write_each_month_once(spark, sf001):
    payloads = read_table(spark, sf001, "weather_payloads")
    folder = fresh_dir(spark, "test_stream") + "/payloads"
    payloads.repartition(50).write.parquet(folder)
    source = spark.readStream.schema(payloads.schema).option("maxFilesPerTrigger", 10).parquet(folder)
    wh = Warehouse.fresh(spark, "test_stream_files")
    streamed = stream_payloads_to_fact(wh, source, read_table(spark, sf001, "weather_fact"), read_table(spark, sf001, "source_systems"))
    assert same_rows(streamed, landed.weather_to_table(spark, sf001))
    writes = wh.final(WEATHER_DAILY).manifest().where("month is not null").groupBy("month").count()
    assert {r["count"] for r in writes.collect()} == {1}
    assert spark.read.parquet(wh.path("state", f"{WEATHER_DAILY.final.table}_partials")).select("batch").distinct().count() == 5
