"""Streaming versions of the weather and FX loads (one function of (spark, base_dir) each).

The landed table is read as a file stream; each micro-batch is typed exactly like the
batch jobs and folded into the final table, so the end state equals the batch load over
the whole table, however the rows were split into batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.contracts import EZB_FX, MAX_STRING_LENGTH, WEATHER_DAILY
from loadwright.io import read_table
from loadwright.plans import fx as fx_jobs
from loadwright.plans import weather as wx
from loadwright.plans.common import run_time
from loadwright.plans.fact_load import final_rows
from loadwright.sinks.warehouse import Warehouse, loadable_key_filter
from loadwright.sources.weather import payload_quarantine
from loadwright.streaming.upsert import StreamUpsert, run_stream

BATCH_BYTES = 64 << 30  # of files in one micro-batch


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the Parquet files of one landed table, about ``batch_bytes`` per micro-batch."""
    schema = read_table(spark, folder, name).schema
    # A file stream needs a folder or a pattern: this pattern matches a table that is one
    # file as well as one that is a folder of part files.
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
    )


def stream_payloads_to_fact(
    wh: Warehouse, source: DataFrame, base: DataFrame, source_systems: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Fold a stream of landed weather payloads into the final weather table."""
    now = run_time(now)
    contract = WEATHER_DAILY
    source_id = wx.resolve_source_id(wh, source_systems, contract.source.system, now)
    upsert = StreamUpsert(wh, contract, ["requested_at", "payload_id"], False, now, source_id)
    wh.continue_final(base, contract)

    def candidates(batch: DataFrame) -> DataFrame:
        typed = wx.typed_payload_rows(batch, contract)
        return typed.where(loadable_key_filter(contract))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        path = wh.path("quarantine", f"weather_payloads/batch={batch_id}")
        payload_quarantine(batch).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(path)

    run_stream(source, candidates, upsert, wh.path("checkpoints", "weather_payloads"), quarantine)
    upsert.publish()
    return final_rows(wh, contract)


def stream_staging_to_fact(
    wh: Warehouse, source: DataFrame, base: DataFrame, source_systems: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Fold a stream of staged weather text rows into the final weather table.

    A key whose latest rows differ at the same ``received_at`` is not loaded, even when
    the tie only appears in a later batch: the final rows are recomputed from the base.
    """
    now = run_time(now)
    contract = WEATHER_DAILY
    source_id = wx.resolve_source_id(wh, source_systems, contract.source.system, now)
    upsert = StreamUpsert(wh, contract, ["received_at"], True, now, source_id)
    wh.continue_final(base, contract)

    def candidates(batch: DataFrame) -> DataFrame:
        return wx.typed_staging(batch, contract).where(loadable_key_filter(contract))

    def quarantine(batch: DataFrame, batch_id: int) -> None:
        typed = wx.typed_staging(batch, contract)
        key_null = F.greatest(*[F.col(k).isNull() for k in contract.model.key_names])
        reason = F.when(key_null, F.lit("null_key")).when(
            F.length("city") > MAX_STRING_LENGTH, F.lit("long_string")
        )
        typed.withColumn("reason", reason).where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(
            wh.path("quarantine", f"{contract.staging.table}/batch={batch_id}")
        )

    run_stream(source, candidates, upsert, wh.path("checkpoints", "weather_staging"), quarantine)
    upsert.publish()
    # Ties are known only once all batches are in: written whole each time, so never twice.
    tied = upsert.tied_keys()
    if tied is not None:
        tied.write.mode("overwrite").parquet(wh.path("quarantine", f"{contract.staging.table}_ties"))
    return final_rows(wh, contract)


def stream_fx_to_table(
    wh: Warehouse, source: DataFrame, source_systems: DataFrame, now: dt.datetime | None = None
) -> DataFrame:
    """Fold a stream of landed FX payloads into the final FX table (one row per date, currency)."""
    now = run_time(now)
    contract = EZB_FX
    source_id = wx.resolve_source_id(wh, source_systems, contract.source.system, now)
    upsert = StreamUpsert(wh, contract, ["requested_at", "payload_id", "obs_pos"], False, now, source_id)

    def candidates(batch: DataFrame) -> DataFrame:
        return fx_jobs.fx_rows(batch).where(F.col("date").isNotNull())

    run_stream(source, candidates, upsert, wh.path("checkpoints", "fx_payloads"))
    upsert.publish()
    return final_rows(wh, contract)


# ---- over a folder of landed tables ------------------------------------------------
def weather_stream_load(
    spark: SparkSession, base_dir: str, now: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Run the stream; with the ``warehouse`` of an earlier run, go on where that one stopped."""
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "weather_stream_load")
    return stream_payloads_to_fact(
        wh,
        table_stream(spark, base_dir, "weather_payloads"),
        read_table(spark, base_dir, "weather_fact"),
        read_table(spark, base_dir, "source_systems"),
        now,
    )


def staging_stream_merge(
    spark: SparkSession, base_dir: str, now: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Run the stream; with the ``warehouse`` of an earlier run, go on where that one stopped."""
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "staging_stream_merge")
    return stream_staging_to_fact(
        wh,
        table_stream(spark, base_dir, "weather_staging"),
        read_table(spark, base_dir, "weather_fact"),
        read_table(spark, base_dir, "source_systems"),
        now,
    )


def fx_stream_load(
    spark: SparkSession, base_dir: str, now: dt.datetime | None = None, warehouse: str | None = None
) -> DataFrame:
    """Run the stream; with the ``warehouse`` of an earlier run, go on where that one stopped."""
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "fx_stream_load")
    return stream_fx_to_table(
        wh, table_stream(spark, base_dir, "fx_payloads"), read_table(spark, base_dir, "source_systems"), now
    )
