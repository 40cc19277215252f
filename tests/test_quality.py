"""Validation: planted violations are each reported; schema drift findings are exact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from loadwright.contracts import WEATHER_DAILY


def test_failed_validation_leaves_tables_as_they_were(spark, sf0001):
    import pytest

    from loadwright.io import read_table
    from loadwright.plans.fact_load import final_rows
    from loadwright.plans.weather import refuse_violations, validate_before_merge
    from loadwright.sinks.warehouse import Warehouse

    wh = Warehouse.fresh(spark, "test_validation")
    wh.continue_final(read_table(spark, sf0001, "weather_fact"), WEATHER_DAILY)
    before = sorted(map(tuple, final_rows(wh, WEATHER_DAILY).collect()))
    blank = {c: None for c in WEATHER_DAILY.model.names}
    bad = spark.createDataFrame(
        [tuple(dict(blank, city="x" * 300, date=dt.date(2025, 1, 1))[c] for c in WEATHER_DAILY.model.names) + ("s",)],
        T.StructType([T.StructField(f.name, f.dataType, True) for f in WEATHER_DAILY.model.schema().fields]
                     + [T.StructField("source", T.StringType())]),
    )
    wh.write_staging(bad, WEATHER_DAILY, truncate=True)
    with pytest.raises(ValueError, match="length"):
        validate_before_merge(wh.read_staging(WEATHER_DAILY), WEATHER_DAILY)
    with pytest.raises(ValueError, match="null:date"):
        refuse_violations({"null:date": 2, "length:city": 0})
    assert sorted(map(tuple, final_rows(wh, WEATHER_DAILY).collect())) == before
    assert wh.read_staging(WEATHER_DAILY).count() == 1
