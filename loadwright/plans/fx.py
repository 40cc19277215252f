"""FX jobs: landed rates to the final table or a CSV snapshot, and the offline stand-in run."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import EZB_FX, Contract
from loadwright.operators.align import currency_filter, lineage_stamp, row_source_id
from loadwright.operators.merge import latest_per_key
from loadwright.plans.common import run_time
from loadwright.plans.fact_load import MergeCounts, merge_into_final
from loadwright.plans.weather import AUDIT_TABLE, resolve_source_id
from loadwright.sinks.audit import AuditTrail
from loadwright.sinks.csv import read_csv, write_csv
from loadwright.sinks.warehouse import Warehouse
from loadwright.sources.fx import fx_flatten, fx_payload_quarantine, fx_series_grid, span_bounds
from loadwright.functions.casts import wall_time

SNAPSHOT_COLUMNS = ["date", "currency", "base_currency", "exchange_rate", "source", "source_id", "load_dts"]
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("currency", T.StringType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("exchange_rate", T.DoubleType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_id", T.LongType()),
        T.StructField("load_dts", T.TimestampNTZType()),
    ]
)
RUN_LOG_SCHEMA = "run_dts timestamp_ntz, rows_fetched bigint, file_written string"
EXPORT_LOG_SCHEMA = "file string, rows bigint, dump_dts timestamp_ntz"


def default_currencies(contract: Contract = EZB_FX) -> tuple[str, ...]:
    return tuple(contract.source.parameters.get("currencies", ("USD", "GBP")))


def fx_rows(payloads: DataFrame, currencies: Sequence[str] | None = None, contract: Contract = EZB_FX) -> DataFrame:
    """Observations of the contract currencies, with payload ordering columns."""
    flat = fx_flatten(payloads, contract, with_position=True)
    return currency_filter(flat, currencies or default_currencies(contract))


def fx_winners(payloads: DataFrame, currencies: Sequence[str] | None = None, contract: Contract = EZB_FX) -> DataFrame:
    """One rate per (date, currency): latest requested_at, then payload_id, then body position."""
    rows = fx_rows(payloads, currencies, contract).where(F.col("date").isNotNull())
    return latest_per_key(
        rows, contract.model.key_names, ["requested_at", "payload_id", "obs_pos"], contract.model.names
    ).select(*contract.model.names)


def snapshot_rows(rows: DataFrame, load_dts: dt.datetime) -> DataFrame:
    """FX rows with the lineage columns of the CSV snapshot: source, source_id, load_dts."""
    return row_source_id(rows).select(
        "date", "currency", "base_currency", "exchange_rate", "source", "source_id",
        wall_time(load_dts).alias("load_dts"),
    )


def write_snapshot(spark: SparkSession, rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Overwrite a CSV snapshot with the batch as it is; return it read back and its size."""
    obs = Observation("snapshot")
    write_csv(rows.select(*SNAPSHOT_COLUMNS).observe(obs, F.count(F.lit(1)).alias("rows")), path, "overwrite")
    return read_csv(spark, path, SNAPSHOT_SCHEMA), int(obs.get.get("rows", 0))


def append_run_logs(wh: Warehouse, path: str, rows: int, now: dt.datetime) -> None:
    """Append the run log (time, rows fetched, file) and the export log (file, rows, time)."""
    spark = wh.spark
    spark.createDataFrame([(now, rows, path)], RUN_LOG_SCHEMA).write.mode("append").parquet(
        wh.path("log", "fx_runs")
    )
    spark.createDataFrame([(path, rows, now)], EXPORT_LOG_SCHEMA).write.mode("append").parquet(
        wh.path("log", "exports")
    )


def export_fx_to_csv(
    wh: Warehouse,
    payloads: DataFrame,
    path: str,
    load_dts: dt.datetime | None = None,
    currencies: Sequence[str] | None = None,
    contract: Contract = EZB_FX,
) -> DataFrame:
    """The FX job: flatten, keep contract currencies, add lineage, snapshot and log."""
    load_dts = run_time(load_dts)
    rows = fx_rows(payloads, currencies, contract)
    out, n = write_snapshot(wh.spark, snapshot_rows(rows, load_dts), path)
    append_run_logs(wh, path, n, load_dts)
    audit = AuditTrail(contract.name, contract.source.system, load_dts, contract.final.table)
    audit.step("csv_export", n)
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return out


def export_fx_stand_in(
    wh: Warehouse,
    payloads: DataFrame,
    path: str,
    load_dts: dt.datetime | None = None,
    currencies: Sequence[str] | None = None,
    contract: Contract = EZB_FX,
) -> DataFrame:
    """Offline FX run: the stand-in rate grid over the landed span, snapshot and logs."""
    load_dts = run_time(load_dts)
    start, end = span_bounds(payloads)
    grid = fx_series_grid(
        wh.spark, start, end, currencies or default_currencies(contract),
        contract.source.parameters.get("base_currency", "EUR"), contract.source.system,
    )
    out, n = write_snapshot(wh.spark, snapshot_rows(grid, load_dts), path)
    append_run_logs(wh, path, n, load_dts)
    return out


def load_fx_to_table(
    wh: Warehouse,
    payloads: DataFrame,
    source_systems: DataFrame,
    now: dt.datetime | None = None,
    currencies: Sequence[str] | None = None,
    contract: Contract = EZB_FX,
) -> MergeCounts:
    """Stage the winning rate per (date, currency) with source 'ECB', then merge into final."""
    now = run_time(now)
    audit = AuditTrail(contract.name, contract.source.system, now, contract.final.table)
    obs = Observation("fx_staging")
    failed = fx_payload_quarantine(payloads).where(F.col("reason").isNotNull())
    wh.write_table(failed.withColumn("execution_date", wall_time(now)), "quarantine", "fx_payloads", "append")
    staged = lineage_stamp(fx_winners(payloads, currencies, contract), contract, "stg", label=contract.source.system)
    wh.write_staging(staged.observe(obs, F.count(F.lit(1)).alias("rows")), contract, truncate=True)
    audit.step("staging_load", obs.get.get("rows", 0))
    source_id = resolve_source_id(wh, source_systems, contract.source.system, now)
    counts = merge_into_final(
        wh, wh.read_staging(contract).select(*contract.model.names), contract, now, source_id
    )
    audit.step("merge", counts.updated + counts.inserted)
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return counts
