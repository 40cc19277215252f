"""Calendar attributes of a date column (the 32 columns of the calendar dimension).

``f`` is the first day of the week, 1 = Monday .. 7 = Sunday (default 7). Every function
takes a date column, so the same expressions serve the generated calendar and any fact
table's dates. All are built-in Spark expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FIRST_DAY = 7

# Calendar dimension columns in table order.
CALENDAR_COLUMNS = [
    "DateID", "Day", "DaySuffix", "DayName", "DayOfWeek", "DayOfYear", "Week", "ISOWeek",
    "Month", "MonthName", "Quarter", "Year", "FirstOfMonth", "LastOfMonth",
    "FirstOfNextMonth", "LastOfNextMonth", "FirstOfYear", "LastOfYear", "IsLeapYear",
    "Has53Weeks", "Has53ISOWeeks", "MMYYYY", "Style101", "Style103", "Style112",
    "Style120", "IsWeekend", "FirstOfWeek", "LastOfWeek", "atr_month", "atr_week",
    "atr_week_ISO",
]


def _check_first_day(f: int) -> int:
    if f not in range(1, 8):
        raise ValueError(f"first day of week must be 1..7, got {f}")
    return f


def day_of_week(d: Column, f: int = DEFAULT_FIRST_DAY) -> Column:
    """1..7, counting from the configured first day of the week."""
    _check_first_day(f)
    return (F.pmod(F.weekday(d) + F.lit(1 - f), F.lit(7)) + 1).cast("int")


def calendar_week(d: Column, f: int = DEFAULT_FIRST_DAY) -> Column:
    """Week of year where 1 January is always in week 1 and weeks start on day ``f``."""
    jan1 = F.trunc(d, "year")
    return (
        F.floor((F.dayofyear(d) + day_of_week(jan1, f) - 2) / 7) + 1
    ).cast("int")


def _dec31(d: Column) -> Column:
    return F.make_date(F.year(d), F.lit(12), F.lit(31))


def date_parts(d: Column) -> dict[str, Column]:
    return {
        "Day": F.dayofmonth(d),
        "DayOfYear": F.dayofyear(d),
        "Month": F.month(d),
        "Quarter": F.quarter(d),
        "Year": F.year(d),
    }


def day_suffix(d: Column, as_shipped: bool = False) -> Column:
    day = F.dayofmonth(d)
    if as_shipped:
        # The stored calendar's lookup read from the wrong end of its suffix string.
        last = day % 10
        return (
            F.when(day.between(10, 19) | (last == 1), F.lit("th"))
            .when(last == 2, F.lit("rd"))
            .when(last == 3, F.lit("nd"))
            .otherwise(F.lit("st"))
        )
    return (
        F.when(day.isin(1, 21, 31), F.lit("st"))
        .when(day.isin(2, 22), F.lit("nd"))
        .when(day.isin(3, 23), F.lit("rd"))
        .otherwise(F.lit("th"))
    )


def date_names(d: Column, as_shipped: bool = False) -> dict[str, Column]:
    return {
        "DayName": F.date_format(d, "EEEE"),
        "MonthName": F.date_format(d, "MMMM"),
        "DaySuffix": day_suffix(d, as_shipped),
    }


def week_numbers(d: Column, f: int = DEFAULT_FIRST_DAY) -> dict[str, Column]:
    return {
        "DayOfWeek": day_of_week(d, f),
        "Week": calendar_week(d, f),
        "ISOWeek": F.weekofyear(d),
    }


def period_bounds(d: Column) -> dict[str, Column]:
    return {
        "FirstOfMonth": F.trunc(d, "month"),
        "LastOfMonth": F.last_day(d),
        "FirstOfNextMonth": F.date_add(F.last_day(d), 1),
        "LastOfNextMonth": F.last_day(F.add_months(d, 1)),
        "FirstOfYear": F.make_date(F.year(d), F.lit(1), F.lit(1)),
        "LastOfYear": _dec31(d),
    }


def year_flags(d: Column, f: int = DEFAULT_FIRST_DAY) -> dict[str, Column]:
    dec31 = _dec31(d)
    return {
        "IsLeapYear": F.dayofyear(dec31) == 366,
        "Has53Weeks": calendar_week(dec31, f) == 53,
        "Has53ISOWeeks": F.weekofyear(dec31) == 53,
    }


def date_styles(d: Column) -> dict[str, Column]:
    return {
        "MMYYYY": F.date_format(d, "MMyyyy"),
        "Style101": F.date_format(d, "MM/dd/yyyy"),
        "Style103": F.date_format(d, "dd/MM/yyyy"),
        "Style112": F.date_format(d, "yyyyMMdd"),
        "Style120": F.date_format(d, "yyyy-MM-dd"),
    }


def is_weekend(d: Column, f: int = DEFAULT_FIRST_DAY, as_shipped: bool = False) -> Column:
    saturday_or_sunday = F.weekday(d) >= 5
    if as_shipped and f not in (1, 7):
        # The stored calendar only flagged the week's seventh day for other week starts.
        return day_of_week(d, f) == 7
    return saturday_or_sunday


def week_bounds(
    d: Column, f: int = DEFAULT_FIRST_DAY, as_shipped: bool = False
) -> dict[str, Column]:
    dow = day_of_week(d, f)
    return {
        "IsWeekend": is_weekend(d, f, as_shipped),
        "FirstOfWeek": F.date_sub(d, dow - 1),
        "LastOfWeek": F.date_add(d, 7 - dow),
    }


def period_labels(
    d: Column, f: int = DEFAULT_FIRST_DAY, as_shipped: bool = False
) -> dict[str, Column]:
    month = F.date_format(d, "yyyy-MM")
    iso_year = F.year(d) if as_shipped else F.extract(F.lit("YEAROFWEEK"), d)
    return {
        "atr_month": month,
        "atr_week": F.concat(
            month, F.lit("-W"), F.lpad(calendar_week(d, f).cast("string"), 2, "0")
        ),
        "atr_week_ISO": F.concat(
            iso_year.cast("string"),
            F.lit("-IW"),
            F.lpad(F.weekofyear(d).cast("string"), 2, "0"),
        ),
    }


def calendar_attributes(
    d: Column, f: int = DEFAULT_FIRST_DAY, as_shipped: bool = False
) -> list[Column]:
    """All 32 calendar columns of date ``d``, aliased and in table order.

    ``as_shipped`` reproduces the defects of the stored calendar (ordinal suffixes read
    backwards, ISO week paired with the calendar year, weekend flag for odd week starts).
    """
    _check_first_day(f)
    cols = {"DateID": d}
    cols.update(date_parts(d))
    cols.update(date_names(d, as_shipped))
    cols.update(week_numbers(d, f))
    cols.update(period_bounds(d))
    cols.update(year_flags(d, f))
    cols.update(date_styles(d))
    cols.update(week_bounds(d, f, as_shipped))
    cols.update(period_labels(d, f, as_shipped))
    return [cols[name].alias(name) for name in CALENDAR_COLUMNS]
