"""The calendar dimension as a SQL table function.

``register_calendar_function(spark)`` defines ``calendar_dates(start_year, end_year[, f])``
in the session, so SQL users can write ``SELECT * FROM calendar_dates(2014, 2028)``.
The body is a SQL function, which Catalyst inlines into the calling query.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Day of week counted from the first day f, and the calendar week where 1 January is in week 1.
_DOW = "(pmod(weekday({x}) + 1 - f, 7) + 1)"
_WK = "(div(dayofyear({x}) + " + _DOW.format(x="trunc({x}, 'year')") + " - 2, 7) + 1)"


def dow(x: str) -> str:
    return _DOW.format(x=x)


def wk(x: str) -> str:
    return _WK.format(x=x)


CALENDAR_FUNCTION_SQL = f"""
CREATE OR REPLACE TEMPORARY FUNCTION calendar_dates(start_year INT, end_year INT, f INT DEFAULT 7)
RETURNS TABLE (
  DateID DATE, Day INT, DaySuffix STRING, DayName STRING, DayOfWeek INT, DayOfYear INT, Week INT,
  ISOWeek INT, Month INT, MonthName STRING, Quarter INT, Year INT, FirstOfMonth DATE, LastOfMonth DATE,
  FirstOfNextMonth DATE, LastOfNextMonth DATE, FirstOfYear DATE, LastOfYear DATE, IsLeapYear BOOLEAN,
  Has53Weeks BOOLEAN, Has53ISOWeeks BOOLEAN, MMYYYY STRING, Style101 STRING, Style103 STRING,
  Style112 STRING, Style120 STRING, IsWeekend BOOLEAN, FirstOfWeek DATE, LastOfWeek DATE,
  atr_month STRING, atr_week STRING, atr_week_ISO STRING
)
RETURN
SELECT d,
       day(d),
       CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
            WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END,
       date_format(d, 'EEEE'),
       CAST({dow('d')} AS INT),
       dayofyear(d),
       CAST({wk('d')} AS INT),
       weekofyear(d),
       month(d),
       date_format(d, 'MMMM'),
       quarter(d),
       year(d),
       trunc(d, 'month'),
       last_day(d),
       date_add(last_day(d), 1),
       last_day(add_months(d, 1)),
       make_date(year(d), 1, 1),
       make_date(year(d), 12, 31),
       dayofyear(make_date(year(d), 12, 31)) = 366,
       {wk('make_date(year(d), 12, 31)')} = 53,
       weekofyear(make_date(year(d), 12, 31)) = 53,
       date_format(d, 'MMyyyy'),
       date_format(d, 'MM/dd/yyyy'),
       date_format(d, 'dd/MM/yyyy'),
       date_format(d, 'yyyyMMdd'),
       date_format(d, 'yyyy-MM-dd'),
       weekday(d) >= 5,
       date_sub(d, CAST({dow('d')} AS INT) - 1),
       date_add(d, 7 - CAST({dow('d')} AS INT)),
       date_format(d, 'yyyy-MM'),
       concat(date_format(d, 'yyyy-MM'), '-W', lpad(CAST(CAST({wk('d')} AS INT) AS STRING), 2, '0')),
       concat(CAST(extract(YEAROFWEEK FROM d) AS STRING), '-IW', lpad(CAST(weekofyear(d) AS STRING), 2, '0'))
FROM (
  SELECT explode(CASE WHEN start_year <= end_year
                      THEN sequence(make_date(start_year, 1, 1), make_date(end_year, 12, 31)) END) AS d
)
"""


def register_calendar_function(spark: SparkSession) -> None:
    """Define ``calendar_dates(start_year, end_year[, f])`` for SQL in this session."""
    spark.sql(CALENDAR_FUNCTION_SQL)
