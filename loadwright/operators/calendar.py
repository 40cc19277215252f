"""Calendar dimension: generation, coverage checks, gap finding and upserts.

Days are generated with ``spark.range`` (a distributed row source, no driver-side loop),
and every attribute is a built-in expression. The calendar is bounded by its year range
(366 rows per year), so its joins are small by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwright.functions.calendar import (
    CALENDAR_COLUMNS,
    DEFAULT_FIRST_DAY,
    calendar_attributes,
)

YEARS_BACK, YEARS_AHEAD = 12, 2


def wanted_years(as_of: dt.date) -> tuple[int, int]:
    """The year range a current load wants covered: 12 years back to 2 ahead."""
    return as_of.year - YEARS_BACK, as_of.year + YEARS_AHEAD


def date_spine(spark: SparkSession, start_year: int | None, end_year: int | None) -> DataFrame:
    """Every day from 1 January ``start_year`` to 31 December ``end_year``.

    A reversed or missing range gives an empty frame; there is no cap on its length.
    """
    if start_year is None or end_year is None or start_year > end_year:
        days = 0
        start = dt.date(1970, 1, 1)
    else:
        start = dt.date(start_year, 1, 1)
        days = (dt.date(end_year + 1, 1, 1) - start).days
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("DateID")
    )


def year_bounds(dates: DataFrame, column: str = "date") -> tuple[int | None, int | None]:
    """Least and greatest year of a date column (one tiny aggregate)."""
    row = dates.agg(F.min(F.year(column)), F.max(F.year(column))).first()
    return row[0], row[1]


def calendar_dimension(
    spark: SparkSession,
    start_year: int | None,
    end_year: int | None,
    f: int = DEFAULT_FIRST_DAY,
    as_shipped: bool = False,
) -> DataFrame:
    """The 32-column calendar for a year range."""
    return date_spine(spark, start_year, end_year).select(
        *calendar_attributes(F.col("DateID"), f, as_shipped)
    )


def distinct_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Distinct non-NULL dates of a column, named DateID (map-side pre-aggregated)."""
    return (
        df.select(F.col(column).alias("DateID"))
        .where(F.col("DateID").isNotNull())
        .distinct()
    )


def with_date_attributes(dates: DataFrame, cols: dict[str, Column]) -> DataFrame:
    return dates.select("DateID", *[c.alias(n) for n, c in cols.items()])


def calendar_coverage(stored: DataFrame, as_of: dt.date) -> DataFrame:
    """One status row: stored year range, row counts and whether the wanted years are covered."""
    ws, we = wanted_years(as_of)
    agg = stored.agg(
        F.min(F.year("DateID")).alias("min_year"),
        F.max(F.year("DateID")).alias("max_year"),
        F.count(F.lit(1)).alias("rows"),
    )
    expected = F.datediff(
        F.make_date(F.col("max_year") + 1, F.lit(1), F.lit(1)),
        F.make_date(F.col("min_year"), F.lit(1), F.lit(1)),
    ).cast("bigint")
    return agg.select(
        F.col("min_year").cast("int").alias("min_year"),
        F.col("max_year").cast("int").alias("max_year"),
        F.col("rows").cast("bigint").alias("rows"),
        expected.alias("expected_rows"),
        F.lit(ws).cast("int").alias("wanted_start"),
        F.lit(we).cast("int").alias("wanted_end"),
        F.coalesce(
            (F.col("min_year") <= ws) & (F.col("max_year") >= we) & (F.col("rows") == expected),
            F.lit(False),
        ).alias("covered"),
    )


def calendar_gaps(spark: SparkSession, stored: DataFrame) -> DataFrame:
    """Days missing inside the stored calendar's own year range."""
    lo, hi = year_bounds(stored, "DateID")
    spine = date_spine(spark, lo, hi)
    return spine.join(stored.select("DateID"), "DateID", "left_anti")


def calendar_merge(stored: DataFrame, generated: DataFrame) -> DataFrame:
    """Upsert on DateID: generated days win, stored days outside them stay, none deleted."""
    kept = stored.select(*CALENDAR_COLUMNS).join(
        generated.select("DateID"), "DateID", "left_anti"
    )
    return kept.unionByName(generated.select(*CALENDAR_COLUMNS))


def calendar_extend(
    spark: SparkSession,
    stored: DataFrame,
    start_year: int,
    end_year: int,
    f: int = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Add only the missing edge years; stored rows (and interior gaps) stay as they are."""
    lo, hi = year_bounds(stored, "DateID")
    if lo is None:
        ranges = [(start_year, end_year)]
    else:
        ranges = [(start_year, min(end_year, lo - 1)), (max(start_year, hi + 1), end_year)]
    out = stored.select(*CALENDAR_COLUMNS)
    for a, b in ranges:
        if a <= b:
            out = out.unionByName(calendar_dimension(spark, a, b, f))
    return out


def calendar_repair_diff(spark: SparkSession, stored: DataFrame, f: int = DEFAULT_FIRST_DAY) -> DataFrame:
    """Every (DateID, column) where the stored value differs from the intended one."""
    lo, hi = year_bounds(stored, "DateID")
    intended = calendar_dimension(spark, lo, hi, f)
    s, g = stored.alias("s"), intended.alias("g")
    joined = s.join(g, F.col("s.DateID") == F.col("g.DateID"), "inner")
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"s.{c}").cast("string").alias("stored"),
                F.col(f"g.{c}").cast("string").alias("intended"),
            )
            for c in CALENDAR_COLUMNS[1:]
        ]
    )
    return (
        joined.select(F.col("s.DateID").alias("DateID"), F.inline(cells))
        .where(~F.col("stored").eqNullSafe(F.col("intended")))
    )


def calendar_upkeep(
    spark: SparkSession,
    stored: DataFrame,
    as_of: dt.date,
    f: int = DEFAULT_FIRST_DAY,
) -> DataFrame:
    """Calendar after upkeep: every wanted day present with intended values, nothing deleted."""
    ws, we = wanted_years(as_of)
    return calendar_merge(stored, calendar_dimension(spark, ws, we, f))
