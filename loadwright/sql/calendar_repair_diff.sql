WITH y AS (SELECT min(year(date)) AS lo, max(year(date)) AS hi FROM (SELECT DateID AS date FROM calendar_days) WHERE date IS NOT NULL),
days AS (
  SELECT CAST(g.d AS DATE) AS d
  FROM y, LATERAL generate_series(make_date(y.lo, 1, 1), make_date(y.hi, 12, 31), INTERVAL 1 DAY) AS g(d)
  WHERE y.lo IS NOT NULL
),
b AS (
  SELECT d,
         (isodow(d) - 7 + 7) % 7 + 1 AS dow,
         (dayofyear(d) + ((isodow(date_trunc('year', d)) - 7 + 7) % 7 + 1) - 2) // 7 + 1 AS wk,
         make_date(year(d), 12, 31) AS dec31
  FROM days
),
intended AS (
SELECT d AS DateID,
       CAST(day(d) AS INTEGER) AS Day,
       CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
            WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS DaySuffix,
       dayname(d) AS DayName,
       CAST(dow AS INTEGER) AS DayOfWeek,
       CAST(dayofyear(d) AS INTEGER) AS DayOfYear,
       CAST(wk AS INTEGER) AS Week,
       CAST(weekofyear(d) AS INTEGER) AS ISOWeek,
       CAST(month(d) AS INTEGER) AS Month,
       monthname(d) AS MonthName,
       CAST(quarter(d) AS INTEGER) AS Quarter,
       CAST(year(d) AS INTEGER) AS Year,
       CAST(date_trunc('month', d) AS DATE) AS FirstOfMonth,
       last_day(d) AS LastOfMonth,
       CAST(last_day(d) + INTERVAL 1 DAY AS DATE) AS FirstOfNextMonth,
       last_day(CAST(last_day(d) + INTERVAL 1 DAY AS DATE)) AS LastOfNextMonth,
       make_date(year(d), 1, 1) AS FirstOfYear,
       dec31 AS LastOfYear,
       dayofyear(dec31) = 366 AS IsLeapYear,
       (dayofyear(dec31) + ((isodow(date_trunc('year', dec31)) - 7 + 7) % 7 + 1) - 2) // 7 + 1 = 53 AS Has53Weeks,
       weekofyear(dec31) = 53 AS Has53ISOWeeks,
       strftime(d, '%m%Y') AS MMYYYY,
       strftime(d, '%m/%d/%Y') AS Style101,
       strftime(d, '%d/%m/%Y') AS Style103,
       strftime(d, '%Y%m%d') AS Style112,
       strftime(d, '%Y-%m-%d') AS Style120,
       isodow(d) >= 6 AS IsWeekend,
       CAST(d + CAST(1 - dow AS INTEGER) AS DATE) AS FirstOfWeek,
       CAST(d + CAST(7 - dow AS INTEGER) AS DATE) AS LastOfWeek,
       strftime(d, '%Y-%m') AS atr_month,
       strftime(d, '%Y-%m') || '-W' || lpad(CAST(wk AS VARCHAR), 2, '0') AS atr_week,
       CAST(isoyear(d) AS VARCHAR) || '-IW' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') AS atr_week_ISO
FROM b
),
cells AS (
  SELECT s.DateID, v.column_name, v.stored, v.intended
  FROM calendar_days s JOIN intended g ON g.DateID = s.DateID,
  LATERAL (VALUES
    ('Day', CAST(s.Day AS VARCHAR), CAST(g.Day AS VARCHAR)),
    ('DaySuffix', CAST(s.DaySuffix AS VARCHAR), CAST(g.DaySuffix AS VARCHAR)),
    ('DayName', CAST(s.DayName AS VARCHAR), CAST(g.DayName AS VARCHAR)),
    ('DayOfWeek', CAST(s.DayOfWeek AS VARCHAR), CAST(g.DayOfWeek AS VARCHAR)),
    ('DayOfYear', CAST(s.DayOfYear AS VARCHAR), CAST(g.DayOfYear AS VARCHAR)),
    ('Week', CAST(s.Week AS VARCHAR), CAST(g.Week AS VARCHAR)),
    ('ISOWeek', CAST(s.ISOWeek AS VARCHAR), CAST(g.ISOWeek AS VARCHAR)),
    ('Month', CAST(s.Month AS VARCHAR), CAST(g.Month AS VARCHAR)),
    ('MonthName', CAST(s.MonthName AS VARCHAR), CAST(g.MonthName AS VARCHAR)),
    ('Quarter', CAST(s.Quarter AS VARCHAR), CAST(g.Quarter AS VARCHAR)),
    ('Year', CAST(s.Year AS VARCHAR), CAST(g.Year AS VARCHAR)),
    ('FirstOfMonth', CAST(s.FirstOfMonth AS VARCHAR), CAST(g.FirstOfMonth AS VARCHAR)),
    ('LastOfMonth', CAST(s.LastOfMonth AS VARCHAR), CAST(g.LastOfMonth AS VARCHAR)),
    ('FirstOfNextMonth', CAST(s.FirstOfNextMonth AS VARCHAR), CAST(g.FirstOfNextMonth AS VARCHAR)),
    ('LastOfNextMonth', CAST(s.LastOfNextMonth AS VARCHAR), CAST(g.LastOfNextMonth AS VARCHAR)),
    ('FirstOfYear', CAST(s.FirstOfYear AS VARCHAR), CAST(g.FirstOfYear AS VARCHAR)),
    ('LastOfYear', CAST(s.LastOfYear AS VARCHAR), CAST(g.LastOfYear AS VARCHAR)),
    ('IsLeapYear', CAST(s.IsLeapYear AS VARCHAR), CAST(g.IsLeapYear AS VARCHAR)),
    ('Has53Weeks', CAST(s.Has53Weeks AS VARCHAR), CAST(g.Has53Weeks AS VARCHAR)),
    ('Has53ISOWeeks', CAST(s.Has53ISOWeeks AS VARCHAR), CAST(g.Has53ISOWeeks AS VARCHAR)),
    ('MMYYYY', CAST(s.MMYYYY AS VARCHAR), CAST(g.MMYYYY AS VARCHAR)),
    ('Style101', CAST(s.Style101 AS VARCHAR), CAST(g.Style101 AS VARCHAR)),
    ('Style103', CAST(s.Style103 AS VARCHAR), CAST(g.Style103 AS VARCHAR)),
    ('Style112', CAST(s.Style112 AS VARCHAR), CAST(g.Style112 AS VARCHAR)),
    ('Style120', CAST(s.Style120 AS VARCHAR), CAST(g.Style120 AS VARCHAR)),
    ('IsWeekend', CAST(s.IsWeekend AS VARCHAR), CAST(g.IsWeekend AS VARCHAR)),
    ('FirstOfWeek', CAST(s.FirstOfWeek AS VARCHAR), CAST(g.FirstOfWeek AS VARCHAR)),
    ('LastOfWeek', CAST(s.LastOfWeek AS VARCHAR), CAST(g.LastOfWeek AS VARCHAR)),
    ('atr_month', CAST(s.atr_month AS VARCHAR), CAST(g.atr_month AS VARCHAR)),
    ('atr_week', CAST(s.atr_week AS VARCHAR), CAST(g.atr_week AS VARCHAR)),
    ('atr_week_ISO', CAST(s.atr_week_ISO AS VARCHAR), CAST(g.atr_week_ISO AS VARCHAR))) AS v(column_name, stored, intended)
)
SELECT DateID, column_name, stored, intended FROM cells WHERE stored IS DISTINCT FROM intended
