"""The SQL table function returns exactly the DataFrame calendar."""

from __future__ import annotations

import pytest

from loadwright.functions.calendar_sql import register_calendar_function
from loadwright.operators.calendar import calendar_dimension


@pytest.mark.parametrize("start,end,f", [(1995, 2001, 7), (2019, 2021, 1), (2024, 2025, 3)])
def test_sql_function_matches_dataframe_calendar(spark, start, end, f):
    register_calendar_function(spark)
    from_sql = spark.sql(f"SELECT * FROM calendar_dates({start}, {end}, {f})")
    from_df = calendar_dimension(spark, start, end, f)
    assert from_sql.columns == from_df.columns
    assert from_sql.exceptAll(from_df).count() == 0 and from_df.exceptAll(from_sql).count() == 0


def test_reversed_range_is_empty(spark):
    register_calendar_function(spark)
    assert spark.sql("SELECT * FROM calendar_dates(2025, 2020)").count() == 0
    assert spark.sql("SELECT count(*) FROM calendar_dates(2000, 2030)").first()[0] == 11323
