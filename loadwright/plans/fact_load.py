"""Upsert of resolved rows into a contract's final table.

Only the months holding loaded keys are read and written. Merged months are written once, to
a new folder, and become visible together with the largest id by one entry in the table's
manifest; a load stopped before that leaves the table, and the ids it will give, as they were.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from loadwright.contracts import Contract
from loadwright.operators.merge import assign_surrogate_keys, latest_per_key
from loadwright.plans.common import key_buckets
from loadwright.sinks.months import month_of
from loadwright.sinks.warehouse import Warehouse
from loadwright.functions.casts import wall_time


@dataclass
class MergeCounts:
    updated: int
    inserted: int
    unchanged: int
    periods: list[int]


def plan_merge(
    touched: DataFrame,
    winners: DataFrame,
    contract: Contract,
    now: dt.datetime,
    source_id: int,
    start_after: int,
    buckets: int,
) -> DataFrame:
    """Merged rows of the touched months, with a ``change`` column.

    Stored rows whose key was loaded take the loaded values, ``load_dts`` and
    ``source_id`` ('updated'); other stored rows stay ('unchanged'); loaded keys not
    stored become new rows with fresh ids ('inserted').
    """
    keys = contract.model.key_names
    values = [c for c in contract.model.names if c not in keys]
    now_lit = wall_time(now)
    incoming = winners.select(*keys, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn(
        "_hit", F.lit(True)
    )
    existing = touched.join(incoming, keys, "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    stored_rows = existing.select(
        "id",
        *keys,
        *[F.when(hit, F.col(f"_new_{v}")).otherwise(F.col(v)).alias(v) for v in values],
        F.when(hit, now_lit).otherwise(F.col("load_dts")).alias("load_dts"),
        F.when(hit, F.lit(source_id)).otherwise(F.col("source_id")).cast("int").alias("source_id"),
        F.when(hit, F.lit("updated")).otherwise(F.lit("unchanged")).alias("change"),
    )
    new_keys = winners.select(*keys, *values).join(touched.select(*keys), keys, "left_anti")
    inserted = assign_surrogate_keys(new_keys, keys, start_after, buckets).select(
        "id",
        *keys,
        *values,
        now_lit.alias("load_dts"),
        F.lit(source_id).cast("int").alias("source_id"),
        F.lit("inserted").alias("change"),
    )
    return stored_rows.unionByName(inserted)


def merge_into_final(
    wh: Warehouse,
    winners: DataFrame,
    contract: Contract,
    now: dt.datetime,
    source_id: int,
    periods: list[int] | None = None,
) -> MergeCounts:
    """Upsert ``winners`` (one row per business key) into the warehouse's final table.

    ``periods`` (yyyyMM months holding the winners' dates) may come from metrics the
    caller observed while writing the winners; otherwise they are computed here.
    """
    if periods is None:
        periods = [r[0] for r in winners.select(month_of(contract.date_key).alias("p")).distinct().collect()]
    periods = sorted(p for p in periods if p is not None)
    if not periods:
        return MergeCounts(0, 0, 0, [])
    final = wh.final(contract)
    start_after = final.largest_id()
    merged = plan_merge(
        final.read(periods), winners, contract, now, source_id, start_after, key_buckets(wh.spark)
    )
    changes = ("updated", "inserted", "unchanged")
    written = final.write(merged, periods, *[F.count_if(F.col("change") == c).alias(c) for c in changes])
    counts = MergeCounts(*[int(written.metrics[c]) for c in changes], periods)
    final.commit(written, start_after + counts.inserted)
    return counts


def repair_keys(wh: Warehouse, contract: Contract, now: dt.datetime) -> int:
    """Leave one row for each business key of the final table; return how many rows went.

    The row loaded last stays, then the one with the larger id, unchanged in every column.
    Only months with repeated keys are written. Removed rows go to the quarantine.
    """
    final, keys = wh.final(contract), contract.model.key_names
    repeated = final.read().groupBy(*keys).count().where("count > 1").select(month_of(contract.date_key).alias("m"))
    months = sorted(r["m"] for r in repeated.distinct().collect() if r["m"] is not None)
    if not months:
        return 0
    touched = final.read(months)
    kept = latest_per_key(touched, keys, ["load_dts", "id"], [c for c in touched.columns if c not in (*keys, "load_dts", "id")])
    written = final.write(kept, months)
    # Equal rows cancel out before the shuffle, so a key with many copies costs no more.
    removed = touched.exceptAll(kept.select(touched.columns)).withColumn("execution_date", wall_time(now))
    seen = Observation("removed")
    removed.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(wh.path("quarantine", "repeated_keys"))
    final.commit(written, final.largest_id())
    return int(seen.get["rows"])


def observed_periods(contract: Contract) -> F.Column:
    """Metric listing the months a batch touches (at most twelve a year of dates)."""
    return F.collect_set(month_of(contract.date_key)).alias("periods")


def final_rows(wh: Warehouse, contract: Contract) -> DataFrame:
    """The final table in contract layout."""
    return wh.final(contract).read()


__all__ = ["MergeCounts", "merge_into_final", "plan_merge", "repair_keys", "final_rows"]
