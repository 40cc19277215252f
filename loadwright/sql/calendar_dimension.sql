WITH y AS (SELECT min(year(date)) AS lo, max(year(date)) AS hi FROM weather_fact WHERE date IS NOT NULL),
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
)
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
