"""Jobs and reports over a folder of landed tables, each a function of (spark, base_dir).

``base_dir`` holds one Parquet folder per table (``sites``, ``weather_payloads``,
``weather_staging``, ``weather_fact``, ``fx_payloads``, ``source_systems``,
``calendar_days``, ``load_log``, ``contract_columns``, ``catalog_columns``, and the recorded
API responses ``weather_archive`` and ``fx_archive``, and the ``request_log`` of earlier calls). Jobs that
write (staging, final tables, CSV exports, logs) do so in a fresh warehouse folder under
the session's work root and return what they wrote, read back.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadwright.contracts import EZB_FX, WEATHER_DAILY
from loadwright.functions import calendar as cal
from loadwright.io import read_table
from loadwright.operators import align, calendar, climate, history, merge, names, places, quality, reports
from loadwright.plans import fx as fx_jobs
from loadwright.plans import changes, live, nightly
from loadwright.plans import weather as wx
from loadwright.plans.common import key_buckets, run_date, run_time
from loadwright.plans.fact_load import final_rows
from loadwright.sinks.audit import audit_reconcile as reconcile
from loadwright.sinks.audit import load_audit_summary
from loadwright.sinks.csv import read_csv, write_csv
from loadwright.sinks.warehouse import Warehouse, loadable_key_filter
from loadwright.sources import fx as fx_src
from loadwright.sources.fetch import RecordedResponses, answered
from loadwright.sources import weather as wx_src
from loadwright.functions.casts import wall_time

F_DEFAULT = cal.DEFAULT_FIRST_DAY


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _continued_warehouse(spark: SparkSession, base_dir: str, purpose: str) -> Warehouse:
    """A fresh warehouse whose final weather table continues the landed ``weather_fact``."""
    wh = Warehouse.fresh(spark, purpose)
    wh.continue_final(_t(spark, base_dir, "weather_fact"), WEATHER_DAILY)
    return wh


def _aligned_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return align.contract_align(_t(spark, base_dir, "weather_staging"), WEATHER_DAILY)


# ---- calendar attributes of the fact table's dates ---------------------------------
def _fact_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.distinct_dates(_t(spark, base_dir, "weather_fact"), "date")


def date_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.date_parts(F.col("DateID")))


def date_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.date_names(F.col("DateID")))


def week_numbers(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.week_numbers(F.col("DateID"), f))


def period_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.period_bounds(F.col("DateID")))


def year_flags(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.year_flags(F.col("DateID"), f))


def date_styles(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.date_styles(F.col("DateID")))


def week_bounds(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.week_bounds(F.col("DateID"), f))


def period_labels(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    return calendar.with_date_attributes(_fact_dates(spark, base_dir), cal.period_labels(F.col("DateID"), f))


# ---- calendar dimension --------------------------------------------------------------
def date_spine(spark: SparkSession, base_dir: str) -> DataFrame:
    lo, hi = calendar.year_bounds(_t(spark, base_dir, "weather_fact"), "date")
    return calendar.date_spine(spark, lo, hi)


def calendar_dimension(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    lo, hi = calendar.year_bounds(_t(spark, base_dir, "weather_fact"), "date")
    return calendar.calendar_dimension(spark, lo, hi, f)


def calendar_dimension_as_shipped(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    lo, hi = calendar.year_bounds(_t(spark, base_dir, "calendar_days"), "DateID")
    return calendar.calendar_dimension(spark, lo, hi, f, as_shipped=True)


def calendar_coverage(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return calendar.calendar_coverage(_t(spark, base_dir, "calendar_days"), run_date(as_of))


def calendar_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.calendar_gaps(spark, _t(spark, base_dir, "calendar_days"))


def calendar_merge(
    spark: SparkSession, base_dir: str, start_year: int | None = None, end_year: int | None = None, f: int = F_DEFAULT
) -> DataFrame:
    """Upsert a generated range (default: the wanted years of the run date) into the stored calendar."""
    ws, we = calendar.wanted_years(run_date(None))
    generated = calendar.calendar_dimension(spark, start_year or ws, end_year or we, f)
    return calendar.calendar_merge(_t(spark, base_dir, "calendar_days"), generated)


def calendar_extend(
    spark: SparkSession, base_dir: str, start_year: int | None = None, end_year: int | None = None, f: int = F_DEFAULT
) -> DataFrame:
    ws, we = calendar.wanted_years(run_date(None))
    return calendar.calendar_extend(spark, _t(spark, base_dir, "calendar_days"), start_year or ws, end_year or we, f)


def calendar_repair_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return calendar.calendar_repair_diff(spark, _t(spark, base_dir, "calendar_days"), 7)


def calendar_upkeep(spark: SparkSession, base_dir: str, as_of: dt.date | None = None, f: int = F_DEFAULT) -> DataFrame:
    """Check coverage, regenerate the wanted years, upsert and write all 32 columns."""
    as_of = run_date(as_of)
    wh = Warehouse.fresh(spark, "calendar_upkeep")
    stored = _t(spark, base_dir, "calendar_days")
    status = calendar.calendar_coverage(stored, as_of)
    wh.write_table(status, "audit", "calendar_coverage")
    wh.write_table(calendar.calendar_upkeep(spark, stored, as_of, f), *wx.CALENDAR_TABLE)
    return wh.read_table(*wx.CALENDAR_TABLE)


# ---- staged batches -------------------------------------------------------------------
def contract_project(spark: SparkSession, base_dir: str) -> DataFrame:
    return align.contract_project(_t(spark, base_dir, "weather_staging"), WEATHER_DAILY)


def contract_align(spark: SparkSession, base_dir: str) -> DataFrame:
    return _aligned_staging(spark, base_dir)


def lineage_stamp(spark: SparkSession, base_dir: str) -> DataFrame:
    return align.lineage_stamp(_aligned_staging(spark, base_dir), WEATHER_DAILY, "stg")


def export_layout(spark: SparkSession, base_dir: str, dts: dt.datetime | None = None) -> DataFrame:
    return align.export_layout(_aligned_staging(spark, base_dir), WEATHER_DAILY, run_time(dts))


def cast_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.cast_report(_t(spark, base_dir, "weather_staging"), WEATHER_DAILY)


def constraint_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.constraint_check(_aligned_staging(spark, base_dir), WEATHER_DAILY)


def staging_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx.staging_quarantine(_t(spark, base_dir, "weather_staging"), WEATHER_DAILY)


def staging_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx.staging_latest(wx.typed_staging(_t(spark, base_dir, "weather_staging")))


def provisional_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.provisional_rows(wx.typed_staging(_t(spark, base_dir, "weather_staging")))


def staging_load(spark: SparkSession, base_dir: str, truncate: bool = True) -> DataFrame:
    """Write aligned, stamped rows into a staging table created from the contract.

    Rows breaking NOT NULL or the 255-character limit are quarantined (and counted in
    the audit trail) instead of written.
    """
    wh = Warehouse.fresh(spark, "staging_load")
    stamped = align.lineage_stamp(_aligned_staging(spark, base_dir), WEATHER_DAILY, "stg")
    ok = loadable_key_filter(WEATHER_DAILY)
    obs = Observation("rejected")
    stamped.where(~ok | ok.isNull()).observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(
        "append"
    ).parquet(wh.path("quarantine", WEATHER_DAILY.staging.table))
    wh.write_staging(stamped.where(ok), WEATHER_DAILY, truncate=truncate)
    audit = wx.AuditTrail(WEATHER_DAILY.name, WEATHER_DAILY.source.system, run_time(None), WEATHER_DAILY.staging.table)
    audit.step("quarantined", obs.get.get("rows", 0))
    audit.flush(spark, wh.path(*wx.AUDIT_TABLE))
    return wh.read_staging(WEATHER_DAILY)


def csv_export(spark: SparkSession, base_dir: str, mode: str = "overwrite", dts: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse.fresh(spark, "csv_export")
    path = wh.path("export", "weather_daily_csv")
    rows = align.export_layout(_aligned_staging(spark, base_dir), WEATHER_DAILY, run_time(dts))
    write_csv(rows, path, mode)
    return read_csv(spark, path, wx.export_schema(WEATHER_DAILY))


# ---- merges ---------------------------------------------------------------------------
def staging_to_fact(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    wh = _continued_warehouse(spark, base_dir, "staging_to_fact")
    wx.load_staging_to_fact(wh, _t(spark, base_dir, "weather_staging"), _t(spark, base_dir, "source_systems"), now)
    return final_rows(wh, WEATHER_DAILY)


def fact_merge(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The upsert step alone: resolved staged rows merged into the stored final table."""
    wh = _continued_warehouse(spark, base_dir, "fact_merge")
    wx.merge_staged(wh, _t(spark, base_dir, "weather_staging"), _t(spark, base_dir, "source_systems"), now)
    return final_rows(wh, WEATHER_DAILY)


def run_audit_rows(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    wh = _continued_warehouse(spark, base_dir, "run_audit_rows")
    result = wx.load_staging_to_fact(
        wh, _t(spark, base_dir, "weather_staging"), _t(spark, base_dir, "source_systems"), now
    )
    return result.audit.select("execution_date", "contract_name", "source_system", "level", "step", "row_count")


def merge_change_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city: keys a merge would insert, update (values change) or leave identical."""
    keys = WEATHER_DAILY.model.key_names
    values = [c for c in WEATHER_DAILY.model.names if c not in keys]
    resolved = wx.staged_resolution(wx.typed_staging(_t(spark, base_dir, "weather_staging")))
    winners = resolved.where(~F.col("tie")).select(*WEATHER_DAILY.model.names)
    stored = _t(spark, base_dir, "weather_fact").select(
        *keys, F.struct(*[F.col(v) for v in values]).alias("_stored")
    )
    joined = winners.select(*keys, F.struct(*[F.col(v) for v in values]).alias("_new")).join(stored, keys, "left")
    per_key = joined.groupBy(*keys).agg(
        F.max(F.col("_stored").isNotNull()).alias("is_stored"),
        F.min(F.col("_stored").eqNullSafe(F.col("_new"))).alias("same"),
    )
    return per_key.groupBy("city").agg(
        F.count_if(~F.col("is_stored")).alias("inserted"),
        F.count_if(F.col("is_stored") & ~F.col("same")).alias("updated"),
        F.count_if(F.col("is_stored") & F.col("same")).alias("unchanged"),
    )


def surrogate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    keys = WEATHER_DAILY.model.key_names
    fact = _t(spark, base_dir, "weather_fact")
    new_keys = (
        _aligned_staging(spark, base_dir)
        .select(*keys)
        .where(F.col("city").isNotNull() & F.col("date").isNotNull())
        .distinct()
        .join(fact.select(*keys), keys, "left_anti")
    )
    return merge.assign_surrogate_keys(new_keys, keys, merge.max_id(fact), key_buckets(spark))


def source_resolve(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    names = _t(spark, base_dir, "weather_staging").select(merge.system_name(F.col("source")).alias("source_system"))
    return merge.source_resolve(_t(spark, base_dir, "source_systems"), names, run_time(now))


def max_source_id(spark: SparkSession, base_dir: str) -> DataFrame:
    return merge.max_source_id(_t(spark, base_dir, "source_systems"))


def monthly_weather_refresh(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the staged batch and summarise anew the months and cities that it touched."""
    wh = _continued_warehouse(spark, base_dir, "monthly_weather_refresh")
    return changes.load_and_refresh_summaries(wh, _t(spark, base_dir, "weather_staging"), _t(spark, base_dir, "source_systems"), now)


def weather_change_export(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Load the staged batch and export the rows of the final table that it changed."""
    wh = _continued_warehouse(spark, base_dir, "weather_change_export")
    path = wh.path("export", "weather_changes_csv")
    return changes.load_and_export_changes(wh, _t(spark, base_dir, "weather_staging"), _t(spark, base_dir, "source_systems"), path, now)


def staged_city_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return names.staged_city_match(_t(spark, base_dir, "weather_staging"), _t(spark, base_dir, "sites"))


# ---- landed weather payloads ----------------------------------------------------------
def weather_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day rows as text, numbers exactly as the response wrote them."""
    payloads = _t(spark, base_dir, "weather_payloads")
    return wx_src.weather_flatten(payloads.withColumn("body", wx_src.numbers_quoted(F.col("body"))))


def payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx_src.payload_quarantine(_t(spark, base_dir, "weather_payloads"))


def landed_payload_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx_src.landed_payload_dedup(_t(spark, base_dir, "weather_payloads"))


def fetch_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx_src.fetch_counts(wx_src.weather_flatten(_t(spark, base_dir, "weather_payloads")))


def union_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two payload groups flattened separately (one lacking a column), unioned by name."""
    flat = wx_src.weather_flatten(_t(spark, base_dir, "weather_payloads")).select(
        "payload_id", "city", "date", "temperature_2m_max"
    )
    even = flat.where(F.col("payload_id") % 2 == 0)
    odd = flat.where(F.col("payload_id") % 2 != 0).drop("temperature_2m_max")
    return align.union_batches([even, odd])


def weather_to_table(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    wh = _continued_warehouse(spark, base_dir, "weather_to_table")
    wx.load_payloads_to_fact(wh, _t(spark, base_dir, "weather_payloads"), _t(spark, base_dir, "source_systems"), now)
    return final_rows(wh, WEATHER_DAILY)


def weather_incremental_load(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    wh = _continued_warehouse(spark, base_dir, "weather_incremental_load")
    wx.load_new_payloads(
        wh,
        _t(spark, base_dir, "weather_payloads"),
        _t(spark, base_dir, "source_systems"),
        _t(spark, base_dir, "load_log"),
        now,
    )
    return final_rows(wh, WEATHER_DAILY)


def weather_to_csv(spark: SparkSession, base_dir: str, dts: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse.fresh(spark, "weather_to_csv")
    out, _ = wx.export_payloads_to_csv(
        wh, _t(spark, base_dir, "weather_payloads"), wh.path("export", "weather_daily_csv"), dts
    )
    return out


def weather_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each city's daily weather, with the time for which it held."""
    wh = Warehouse.fresh(spark, "weather_history")
    history.add_to_history(wh, _t(spark, base_dir, "weather_payloads"))
    return history.stored_history(wh)


# ---- sites and requests ---------------------------------------------------------------
def weather_requests(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Requests for the active sites; skipped sites are reported with their reason."""
    requests, skipped = wx_src.weather_requests(_t(spark, base_dir, "sites"), run_date(as_of))
    Warehouse.fresh(spark, "weather_requests").write_table(skipped, "audit", "skipped_sites")
    return requests


def clamp_window(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return wx_src.clamp_window(_t(spark, base_dir, "sites"), run_date(as_of))


def site_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx_src.site_quarantine(_t(spark, base_dir, "sites"))


def duplicate_site_cities(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx_src.duplicate_site_cities(_t(spark, base_dir, "sites"))


def nearest_sites(spark: SparkSession, base_dir: str) -> DataFrame:
    return places.nearest_sites(_t(spark, base_dir, "sites"))


def fetch_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fetch_failures(_t(spark, base_dir, "request_log"))


def weather_backfill_requests(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Requests for those wanted days only that the final table doesn't hold yet."""
    requests, _ = wx_src.weather_requests(_t(spark, base_dir, "sites"), run_date(as_of))
    return wx_src.backfill_requests(requests, _t(spark, base_dir, "weather_fact"))


def weather_latest_per_site(spark: SparkSession, base_dir: str) -> DataFrame:
    return wx_src.latest_windows(_t(spark, base_dir, "sites"), _t(spark, base_dir, "weather_payloads"))


# ---- runs that start at the API, answered from recorded responses ---------------------
def _recorded_weather(spark: SparkSession, base_dir: str) -> RecordedResponses:
    return RecordedResponses(_t(spark, base_dir, "weather_archive"), "site_id", F.col("site_id"))


def _recorded_rates(spark: SparkSession, base_dir: str) -> RecordedResponses:
    request = F.substring_index("url", "/EXR/", -1)
    return RecordedResponses(_t(spark, base_dir, "fx_archive"), "request", request)


def weather_fetch(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Request the wanted days of every active site and land the responses."""
    wh = Warehouse.fresh(spark, "weather_fetch")
    return live.land_weather(wh, _t(spark, base_dir, "sites"), _recorded_weather(spark, base_dir), run_time(now))


def fetch_payloads(
    spark: SparkSession, base_dir: str, now: dt.datetime | None = None, stop_on_error: bool = False, warehouse: str | None = None
) -> DataFrame:
    """Send each weather request once and land status and body as they come, null if there was no response.

    With the ``warehouse`` and ``now`` of an earlier run, only requests without a response are
    sent. With ``stop_on_error``, an error status makes the run fail once all is landed.
    """
    wh = Warehouse(spark, warehouse) if warehouse else Warehouse.fresh(spark, "fetch_payloads")
    sites, recorded = _t(spark, base_dir, "sites"), _recorded_weather(spark, base_dir)
    landed = live.land_weather(wh, sites, recorded, run_time(now), stop_on_error=stop_on_error)
    response = [F.when(answered(), F.col(c)).alias(c) for c in ("http_status", "body")]
    return landed.select("site_id", "city", "start_date", "end_date", "requested_at", *response)


def weather_fetch_to_table(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The whole weather job: request, land, stage and merge into the stored final table."""
    wh = _continued_warehouse(spark, base_dir, "weather_fetch_to_table")
    sites, systems = _t(spark, base_dir, "sites"), _t(spark, base_dir, "source_systems")
    return live.load_weather(wh, sites, systems, _recorded_weather(spark, base_dir), now)


def fx_fetch_to_table(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The whole exchange-rate job, from the requests to the final table."""
    wh = Warehouse.fresh(spark, "fx_fetch_to_table")
    contract, systems = dataclasses.replace(EZB_FX, medium="DB"), _t(spark, base_dir, "source_systems")
    return live.load_fx(wh, fx_requests(spark, base_dir), systems, _recorded_rates(spark, base_dir), now, contract)


def nightly_run(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Weather into its final table and exchange rates into a CSV export, with the rows each then holds."""
    wh = _continued_warehouse(spark, base_dir, "nightly_run")
    tables = [_t(spark, base_dir, t) for t in ("weather_payloads", "fx_payloads", "source_systems")]
    return nightly.nightly_run(wh, *tables, now, fx_contract=dataclasses.replace(EZB_FX, medium="CSV"))


def fact_key_repair(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """The stored final table with one row for each city and date."""
    now = run_time(now)
    wh = _continued_warehouse(spark, base_dir, "fact_key_repair")
    wx.repair_fact_keys(wh, now)
    return final_rows(wh, WEATHER_DAILY)


# ---- FX -------------------------------------------------------------------------------
def fx_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx_src.fx_flatten(_t(spark, base_dir, "fx_payloads"))


def fx_payload_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx_src.fx_payload_quarantine(_t(spark, base_dir, "fx_payloads"))


def currency_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = fx_src.fx_flatten(_t(spark, base_dir, "fx_payloads"))
    return align.currency_filter(flat, fx_jobs.default_currencies()).select(
        "payload_id", "date", "currency", "base_currency", "exchange_rate"
    )


def row_source_id(spark: SparkSession, base_dir: str) -> DataFrame:
    flat = fx_src.fx_flatten(_t(spark, base_dir, "fx_payloads"))
    return align.row_source_id(flat).select("date", "currency", "base_currency", "exchange_rate", "source_id")


def fx_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return fx_src.fx_requests(_t(spark, base_dir, "fx_payloads"))


def fx_series_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    start, end = fx_src.span_bounds(_t(spark, base_dir, "fx_payloads"))
    return fx_src.fx_series_grid(spark, start, end, fx_jobs.default_currencies())


def csv_snapshot(spark: SparkSession, base_dir: str, load_dts: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse.fresh(spark, "csv_snapshot")
    rows = fx_jobs.snapshot_rows(fx_src.fx_flatten(_t(spark, base_dir, "fx_payloads")), run_time(load_dts))
    out, _ = fx_jobs.write_snapshot(spark, rows, wh.path("export", "ezb_fx_csv"))
    return out


def fx_to_csv(spark: SparkSession, base_dir: str, load_dts: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse.fresh(spark, "fx_to_csv")
    return fx_jobs.export_fx_to_csv(wh, _t(spark, base_dir, "fx_payloads"), wh.path("export", "ezb_fx_csv"), load_dts)


def fx_mock_to_csv(spark: SparkSession, base_dir: str, load_dts: dt.datetime | None = None) -> DataFrame:
    wh = Warehouse.fresh(spark, "fx_mock_to_csv")
    return fx_jobs.export_fx_stand_in(wh, _t(spark, base_dir, "fx_payloads"), wh.path("export", "ezb_fx_csv"), load_dts)


def _fx_table(spark: SparkSession, base_dir: str, now: dt.datetime | None, purpose: str) -> DataFrame:
    wh = Warehouse.fresh(spark, purpose)
    fx_jobs.load_fx_to_table(wh, _t(spark, base_dir, "fx_payloads"), _t(spark, base_dir, "source_systems"), now)
    return final_rows(wh, EZB_FX)


def fx_to_table(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    return _fx_table(spark, base_dir, now, "fx_to_table")


def _fx_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows the FX load keeps: one winning rate per (date, currency), no write needed."""
    return fx_jobs.fx_winners(_t(spark, base_dir, "fx_payloads"))


def fx_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fx_day_gaps(_fx_rates(spark, base_dir))


def fx_monthly_average(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fx_monthly_average(_fx_rates(spark, base_dir))


def fx_cross_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fx_cross_rates(_fx_rates(spark, base_dir))


def fx_daily_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fx_daily_rates(_fx_rates(spark, base_dir))


def fx_latest_rates(spark: SparkSession, base_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return reports.fx_latest_rates(_fx_rates(spark, base_dir), run_date(as_of))


def fx_export_layout(spark: SparkSession, base_dir: str, dts: dt.datetime | None = None) -> DataFrame:
    return align.export_layout(_fx_rates(spark, base_dir), EZB_FX, run_time(dts))


def export_manifest(spark: SparkSession, base_dir: str, now: dt.datetime | None = None) -> DataFrame:
    """Write this run's exports (FX snapshot, weather CSV), then record each one read back."""
    now = run_time(now)
    wh = Warehouse.fresh(spark, "export_manifest")
    fx_path, wx_path = wh.path("export", "ezb_fx_csv"), wh.path("export", "weather_daily_csv")
    fx_rows = fx_jobs.snapshot_rows(fx_src.fx_flatten(_t(spark, base_dir, "fx_payloads")), now)
    fx_back, _ = fx_jobs.write_snapshot(spark, fx_rows, fx_path)
    write_csv(align.export_layout(_aligned_staging(spark, base_dir), WEATHER_DAILY, now), wx_path, "overwrite")
    wx_back = read_csv(spark, wx_path, wx.export_schema(WEATHER_DAILY))
    entries = [
        back.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(path).alias("file"), "rows", wall_time(now).alias("dump_dts")
        )
        for path, back in ((fx_path, fx_back), (wx_path, wx_back))
    ]
    manifest = entries[0].unionByName(entries[1])
    manifest.write.mode("append").parquet(wh.path("log", "export_manifest"))
    return spark.read.parquet(wh.path("log", "export_manifest"))


# ---- reports on final tables and logs -----------------------------------------------
def weekly_city_weather(spark: SparkSession, base_dir: str, f: int = F_DEFAULT) -> DataFrame:
    return reports.weekly_city_weather(_t(spark, base_dir, "weather_fact"), f)


def monthly_city_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.monthly_city_weather(_t(spark, base_dir, "weather_fact"))


def weather_with_calendar(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weather_with_calendar(_t(spark, base_dir, "weather_fact"), _t(spark, base_dir, "calendar_days"))


def weather_day_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.weather_day_gaps(_t(spark, base_dir, "weather_fact"))


def usual_weather(spark: SparkSession, base_dir: str) -> DataFrame:
    return climate.usual_weather(_t(spark, base_dir, "weather_fact"))


def rain_last_30_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running rain of each city, from the row of each city and date that was loaded last."""
    fact = merge.latest_per_key(_t(spark, base_dir, "weather_fact"), WEATHER_DAILY.model.key_names, ["load_dts", "id"], ["rain_sum"])
    return climate.running_rain(fact)


def fact_key_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fact_key_repeats(_t(spark, base_dir, "weather_fact"))


def audit_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconcile(_t(spark, base_dir, "load_log"), _t(spark, base_dir, "weather_fact"), WEATHER_DAILY.final.table)


def load_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_audit_summary(_t(spark, base_dir, "load_log"))


def schema_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.schema_drift(_t(spark, base_dir, "contract_columns"), _t(spark, base_dir, "catalog_columns"))


def contract_table_layouts(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.contract_table_layouts(_t(spark, base_dir, "contract_columns"))


def fact_source_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.fact_source_orphans(_t(spark, base_dir, "weather_fact"), _t(spark, base_dir, "source_systems"))


def late_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    return reports.late_arrivals(wx.typed_staging(_t(spark, base_dir, "weather_staging")))
