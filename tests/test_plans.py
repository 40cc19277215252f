"""Plan checks: no Python evaluation in the queries, no single-partition steps over facts."""

from __future__ import annotations

import contextlib
import io

import pytest

from loadwright.plans import landed

READ_ONLY_QUERIES = [
    "contract_align", "cast_report", "constraint_check", "staging_quarantine", "staging_latest",
    "weather_flatten", "payload_quarantine", "fx_flatten", "fx_payload_quarantine", "fetch_counts",
    "weekly_city_weather", "monthly_city_weather", "weather_with_calendar", "weather_day_gaps",
    "fact_key_repeats", "merge_change_summary", "surrogate_keys", "provisional_rows",
    "calendar_dimension", "calendar_repair_diff", "schema_drift", "contract_table_layouts",
    "fx_monthly_average", "fx_day_gaps", "fx_latest_rates", "load_audit", "audit_reconcile",
]
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", READ_ONLY_QUERIES)
def test_no_python_and_no_global_window(spark, sf0001, name):
    plan = physical_plan(getattr(landed, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan
    # A window without partition columns would pull every row into one task. (Global
    # aggregates still end in one task, but only after partial aggregation.)
    windows = [block for block in plan.split("\n(") if block.split(")", 1)[-1].strip().startswith("Window")]
    for block in windows:
        args = [line for line in block.splitlines() if line.startswith("Arguments:")]
        # Arguments list the window expressions, the partition columns and the ordering;
        # a window without partition columns prints only two of the three lists.
        assert args and args[0].count("], [") >= 2, block


def test_final_table_reads_push_months_down(spark, sf0001):
    from loadwright.contracts import WEATHER_DAILY
    from loadwright.io import read_table
    from loadwright.sinks.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "test_plans")
    wh.continue_final(read_table(spark, sf0001, "weather_fact"), WEATHER_DAILY)
    plan = physical_plan(wh.final(WEATHER_DAILY).read([202401]).select("id"))
    assert "GreaterThanOrEqual(date,2024-01-01), LessThanOrEqual(date,2024-01-31)" in plan
    assert "ReadSchema: struct<id:bigint,date:date>" in plan
