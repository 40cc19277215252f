"""Weather jobs: staged batch to fact, landed payloads to fact or CSV, incremental loads.

Each job is a handful of lazy DataFrame plans separated by writes: the staging and
merge writes cut lineage, so a lost executor only recomputes from the last write, and
rerunning a job with the same clock leaves the same final table.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loadwright.contracts import MAX_STRING_LENGTH, WEATHER_DAILY, Contract
from loadwright.operators.align import aligned_columns, contract_align, export_layout, lineage_stamp
from loadwright.operators.calendar import calendar_coverage, calendar_dimension, calendar_upkeep, wanted_years
from loadwright.operators.merge import latest_per_key, lookup_source_id, reversed_order, source_resolve
from loadwright.operators.quality import constraint_check
from loadwright.plans.common import run_time
from loadwright.plans.fact_load import MergeCounts, final_rows, merge_into_final, observed_periods, repair_keys
from loadwright.sinks.audit import AuditTrail, merge_watermark
from loadwright.sinks.csv import read_csv, write_csv
from loadwright.sinks.months import month_of
from loadwright.sinks.warehouse import Warehouse, constraint_metrics, loadable_key_filter
from loadwright.functions.casts import wall_time
from loadwright.sources.weather import fetch_counts, flatten_with_outcome, weather_flatten

CALENDAR_TABLE = ("dim", "calendar")
SOURCE_TABLE = ("dim", "source")
AUDIT_TABLE = ("audit", "load_log")


# ---- staged text batches ----------------------------------------------------------
def typed_staging(raw: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """Staged text rows cast to the contract, carrying ``received_at``."""
    return contract_align(raw, contract, keep=("received_at",))


def staging_quarantine(raw: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """Every staged row with the first reason it is rejected, or NULL when loadable.

    'null_key', 'long_string', 'cast_loss' (a non-NULL raw value lost in casting) and
    'tie' (another distinct row shares city, date and received_at).
    """
    keys = contract.model.key_names
    raw_cols = [c for c in contract.model.names if c in raw.columns]
    frame = raw.select(
        *aligned_columns(raw, contract),
        F.col("received_at"),
        *[F.col(c).alias(f"_raw_{c}") for c in raw_cols],
    )
    lost = F.lit(False)
    for c in raw_cols:
        lost = lost | (F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull())
    values = contract.model.names
    # Distinct typed rows per (keys, received_at): more than one means a tie.
    tie_groups = (
        frame.select(*values, "received_at")
        .where(F.greatest(*[F.col(k).isNull() for k in keys]) == F.lit(False))
        .groupBy(*keys, "received_at")
        .agg(F.count_distinct(F.struct(*values)).alias("_variants"))
        .where(F.col("_variants") > 1)
        .select(*keys, "received_at", F.lit(True).alias("_tie"))
    )
    with_tie = frame.join(tie_groups, [*keys, "received_at"], "left")
    key_null = F.greatest(*[F.col(k).isNull() for k in keys])
    reason = (
        F.when(key_null, F.lit("null_key"))
        .when(F.length("city") > MAX_STRING_LENGTH, F.lit("long_string"))
        .when(lost, F.lit("cast_loss"))
        .when(F.coalesce(F.col("_tie"), F.lit(False)), F.lit("tie"))
    )
    return with_tie.select("city", "date", "received_at", reason.alias("reason"))


def staging_latest(typed: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """Winning version per key: latest ``received_at``; differing rows tied there give none."""
    loadable = typed.where(
        F.greatest(*[F.col(k).isNull() for k in contract.model.key_names]) == F.lit(False)
    )
    return latest_per_key(
        loadable, contract.model.key_names, ["received_at"], contract.model.names, drop_ties=True
    ).select(*contract.model.names, "received_at")


def staged_resolution(typed: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """One row per loadable key with its winning values and a ``tie`` flag (one aggregate)."""
    keys = contract.model.key_names
    values = contract.model.names
    loadable = typed.where(loadable_key_filter(contract))
    payload = F.struct(*[F.col(v) for v in values]).alias("v")
    flipped = reversed_order(F.col("received_at"), T.TimestampNTZType()).alias("received_at")
    g = loadable.groupBy(*keys).agg(
        F.max(F.struct("received_at", payload)).alias("hi"),
        F.min(F.struct(flipped, payload)).alias("lo"),
    )
    return g.select(
        *[F.col(f"hi.v.{v}").alias(v) for v in values],
        F.col("hi.received_at").alias("received_at"),
        (~F.col("hi.v").eqNullSafe(F.col("lo.v"))).alias("tie"),
    )


# ---- landed payloads ---------------------------------------------------------------
def typed_payload_rows(payloads: DataFrame, contract: Contract = WEATHER_DAILY) -> DataFrame:
    """Flattened payload rows cast to the contract, with their payload ordering columns."""
    flat = weather_flatten(payloads, contract)
    return contract_align(flat, contract, keep=("requested_at", "payload_id"))


def payload_winners(
    payloads: DataFrame, contract: Contract = WEATHER_DAILY, enforce_length: bool = True
) -> DataFrame:
    """One row per key: latest ``requested_at`` wins, then the larger ``payload_id``.

    Repeated landings collapse on their own: identical rows meet in the same group.
    """
    typed = typed_payload_rows(payloads, contract)
    keep = loadable_key_filter(contract) if enforce_length else F.greatest(
        *[F.col(k).isNull() for k in contract.model.key_names]
    ) == F.lit(False)
    return latest_per_key(
        typed.where(keep), contract.model.key_names, ["requested_at", "payload_id"], contract.model.names
    ).select(*contract.model.names)


# ---- shared steps ------------------------------------------------------------------
def resolve_source_id(
    wh: Warehouse, source_systems: DataFrame, system: str, now: dt.datetime
) -> int:
    """SourceID of ``system``; registers it in the warehouse source dimension if unknown."""
    found = lookup_source_id(source_systems, system)
    if found is not None:
        return found
    names = wh.spark.createDataFrame([(system,)], "source_system string")
    resolved = source_resolve(source_systems, names, now)
    path = wh.scratch("source_dim")
    resolved.write.mode("overwrite").parquet(path)
    resolved = wh.spark.read.parquet(path)
    wh.write_table(resolved, *SOURCE_TABLE)
    return lookup_source_id(resolved, system)


def ensure_calendar(wh: Warehouse, as_of: dt.date, audit: AuditTrail) -> None:
    """Keep the warehouse calendar covering the wanted years (generate it if missing)."""
    spark = wh.spark
    if wh.exists(*CALENDAR_TABLE):
        stored = wh.read_table(*CALENDAR_TABLE)
        status = calendar_coverage(stored, as_of).first()
        audit.step("calendar_check", status["rows"], "INFO" if status["covered"] else "WARNING")
        if status["covered"]:
            return
        scratch = wh.scratch("calendar")
        calendar_upkeep(spark, stored, as_of).write.mode("overwrite").parquet(scratch)
        wh.write_table(spark.read.parquet(scratch), *CALENDAR_TABLE)
    else:
        audit.step("calendar_check", 0, "WARNING")
        ws, we = wanted_years(as_of)
        wh.write_table(calendar_dimension(spark, ws, we), *CALENDAR_TABLE)


def refuse_violations(counts: dict[str, int]) -> None:
    """Refuse the merge when observed violation counts (``rule:column``) are not zero."""
    found = {k: v for k, v in counts.items() if v}
    if found:
        detail = ", ".join(f"{k}={v}" for k, v in sorted(found.items()))
        raise ValueError(f"staged batch violates load constraints: {detail}")


def validate_before_merge(staged: DataFrame, contract: Contract) -> None:
    """Refuse the merge when staged rows break NOT NULL, length or key-uniqueness rules."""
    found = constraint_check(staged, contract).collect()
    if found:
        detail = ", ".join(f"{r['rule']}:{r['column_name']}={r['violations']}" for r in found)
        raise ValueError(f"staged batch violates load constraints: {detail}")


@dataclass
class RunResult:
    warehouse: Warehouse
    counts: MergeCounts
    audit: DataFrame


def _audit_for(contract: Contract, now: dt.datetime) -> AuditTrail:
    return AuditTrail(contract.name, contract.source.system, now, contract.final.table)


def written_resolution(wh: Warehouse, typed: DataFrame, contract: Contract) -> tuple[DataFrame, list[int]]:
    """The resolved keys of a staged batch, written once, and the months that will be merged."""
    path, seen = wh.scratch("resolved_staging"), Observation("resolution")
    periods = F.collect_set(F.when(~F.col("tie"), month_of(contract.date_key))).alias("periods")
    staged_resolution(typed, contract).observe(seen, periods).write.parquet(path)
    return wh.spark.read.parquet(path), list(seen.get.get("periods", []))


# ---- jobs --------------------------------------------------------------------------
def merge_staged(
    wh: Warehouse, raw_staging: DataFrame, source_systems: DataFrame, now: dt.datetime | None = None, contract: Contract = WEATHER_DAILY
) -> MergeCounts:
    """Upsert a staged text batch into the final table, without quarantine and audit.

    Rows that can't be loaded are left out: those without a key or with an over-long one, and
    keys tied at their latest ``received_at``.
    """
    now = run_time(now)
    resolved, periods = written_resolution(wh, typed_staging(raw_staging, contract), contract)
    source_id = resolve_source_id(wh, source_systems, contract.source.system, now)
    return merge_into_final(wh, resolved.where(~F.col("tie")).select(*contract.model.names), contract, now, source_id, periods)


def load_staging_to_fact(
    wh: Warehouse,
    raw_staging: DataFrame,
    source_systems: DataFrame,
    now: dt.datetime | None = None,
    contract: Contract = WEATHER_DAILY,
) -> RunResult:
    """Type, validate and upsert a staged text batch into the final table.

    Rejected rows (NULL or over-long keys, keys tied at their latest ``received_at``)
    are written to the quarantine table with their reason; audit rows record the batch
    size, the rows updated and inserted, and the rows quarantined.
    """
    now = run_time(now)
    audit = _audit_for(contract, now)
    typed = typed_staging(raw_staging, contract)
    # Metrics observed before a shuffle could count a retried map stage twice, so the
    # batch size is a plain count (answered from Parquet footers for a landed table).
    batch_rows = raw_staging.count()

    resolved, periods = written_resolution(wh, typed, contract)
    audit.step("staging_load", batch_rows)

    keys = contract.model.key_names
    values = contract.model.names
    tied = resolved.where("tie").select(*keys, F.lit(True).alias("_tied"))
    bad_key = F.greatest(*[F.col(k).isNull() for k in keys]) | (F.length("city") > MAX_STRING_LENGTH)
    rejected = (
        typed.select(*values, "received_at")
        .join(tied, keys, "left")
        .where(bad_key | F.col("_tied").isNotNull())
        .distinct()
        .withColumn(
            "reason",
            F.when(F.greatest(*[F.col(k).isNull() for k in keys]), F.lit("null_key"))
            .when(F.length("city") > MAX_STRING_LENGTH, F.lit("long_string"))
            .otherwise(F.lit("tie")),
        )
        .drop("_tied")
    )
    q_obs = Observation("quarantine")
    rejected.observe(q_obs, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(
        wh.path("quarantine", contract.staging.table)
    )

    winners = resolved.where(~F.col("tie")).select(*values)
    source_id = resolve_source_id(wh, source_systems, contract.source.system, now)
    counts = merge_into_final(wh, winners, contract, now, source_id, periods)
    audit.step("merge_updated", counts.updated)
    audit.step("merge_inserted", counts.inserted)
    audit.step("quarantined", q_obs.get.get("rows", 0))
    frame = audit.frame(wh.spark)
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return RunResult(wh, counts, frame)


def load_payloads_to_fact(
    wh: Warehouse,
    payloads: DataFrame,
    source_systems: DataFrame,
    now: dt.datetime | None = None,
    contract: Contract = WEATHER_DAILY,
    as_of: dt.date | None = None,
) -> RunResult:
    """The nightly load: calendar check, flatten, stage, validate, merge and audit."""
    now = run_time(now)
    as_of = as_of or now.date()
    audit = _audit_for(contract, now)
    ensure_calendar(wh, as_of, audit)

    # One parse of every body: day rows and failed-payload rows land together.
    outcome_path = wh.scratch("payload_outcome")
    flatten_with_outcome(payloads, contract).write.mode("overwrite").parquet(outcome_path)
    outcome = wh.spark.read.parquet(outcome_path)
    q_obs = Observation("payload_quarantine")
    (
        outcome.where(F.col("reason").isNotNull())
        .select("payload_id", "site_id", "city", "requested_at", "http_status", "reason")
        .observe(q_obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("append")
        .parquet(wh.path("quarantine", "weather_payloads"))
    )
    audit.step("payload_quarantine", q_obs.get.get("rows", 0), "INFO")

    stage_obs = Observation("staging")
    flat = outcome.where(F.col("reason").isNull())
    # Rows fetched for each site and in total, as part of the run's audit.
    wh.write_table(fetch_counts(flat).withColumn("execution_date", wall_time(now)), "audit", "fetched_rows", "append")
    typed = contract_align(flat, contract, keep=("requested_at", "payload_id"))
    winners = latest_per_key(
        typed.where(loadable_key_filter(contract)),
        contract.model.key_names,
        ["requested_at", "payload_id"],
        contract.model.names,
    ).select(*contract.model.names)
    staged = lineage_stamp(winners, contract, "stg")
    wh.write_staging(
        staged.observe(
            stage_obs,
            F.count(F.lit(1)).alias("rows"),
            observed_periods(contract),
            *constraint_metrics(contract),
        ),
        contract,
        truncate=True,
    )
    metrics = stage_obs.get
    audit.step("staging_load", metrics.get("rows", 0))

    staging = wh.read_staging(contract)
    # Keys are unique by construction (one aggregate per key); NULL and length rules
    # were counted while the staging rows were written.
    refuse_violations({k: v for k, v in metrics.items() if ":" in k})
    source_id = resolve_source_id(wh, source_systems, contract.source.system, now)
    audit.step("source_resolve", 1)
    counts = merge_into_final(
        wh, staging.select(*contract.model.names), contract, now, source_id, list(metrics.get("periods", []))
    )
    audit.step("merge", counts.updated + counts.inserted)
    frame = audit.frame(wh.spark)
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return RunResult(wh, counts, frame)


def repair_fact_keys(wh: Warehouse, now: dt.datetime, contract: Contract = WEATHER_DAILY) -> int:
    """Remove repeated keys from the final table and record how many rows went."""
    removed = repair_keys(wh, contract, now)
    audit = _audit_for(contract, now)
    audit.step("key_repair", removed)
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return removed


def load_new_payloads(
    wh: Warehouse,
    payloads: DataFrame,
    source_systems: DataFrame,
    load_log: DataFrame,
    now: dt.datetime | None = None,
    contract: Contract = WEATHER_DAILY,
) -> RunResult | None:
    """Incremental load: only payloads landed after the last logged successful merge.

    The watermark reads the given log plus this warehouse's own audit table, so a rerun
    after a completed run finds nothing new and repeats no work.
    """
    log = load_log.select("execution_date", "contract_name", "step", "level")
    if wh.exists(*AUDIT_TABLE):
        log = log.unionByName(
            wh.read_table(*AUDIT_TABLE).select("execution_date", "contract_name", "step", "level")
        )
    mark = merge_watermark(log, contract.name)
    fresh = payloads if mark is None else payloads.where(F.col("requested_at") > F.lit(mark))
    return load_payloads_to_fact(wh, fresh, source_systems, now, contract)


def export_payloads_to_csv(
    wh: Warehouse,
    payloads: DataFrame,
    path: str,
    dts: dt.datetime | None = None,
    contract: Contract = WEATHER_DAILY,
) -> tuple[DataFrame, int]:
    """Write the latest version of every (city, date) as one contract-shaped CSV export."""
    dts = run_time(dts)
    rows = export_layout(payload_winners(payloads, contract, enforce_length=False), contract, dts)
    obs = Observation("csv_export")
    write_csv(rows.observe(obs, F.count(F.lit(1)).alias("rows")), path, mode="overwrite")
    n = obs.get.get("rows", 0)
    audit = _audit_for(contract, dts)
    audit.step("csv_export", n)
    audit.flush(wh.spark, wh.path(*AUDIT_TABLE))
    return read_csv(wh.spark, path, rows.schema), n


def export_schema(contract: Contract = WEATHER_DAILY) -> T.StructType:
    fields = {f.name: f for f in contract.model.schema().fields}
    keys = [contract.date_key] + [k for k in contract.model.key_names if k != contract.date_key]
    rest = [c for c in contract.model.names if c not in keys]
    out = [fields[k] for k in keys] + [T.StructField("dts", T.TimestampNTZType())] + [fields[r] for r in rest]
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in out])


__all__ = [
    "typed_staging",
    "staging_quarantine",
    "staging_latest",
    "staged_resolution",
    "payload_winners",
    "merge_staged",
    "load_staging_to_fact",
    "load_payloads_to_fact",
    "load_new_payloads",
    "repair_fact_keys",
    "export_payloads_to_csv",
    "final_rows",
]
