SELECT DISTINCT date AS DateID,
       CAST(date_trunc('month', date) AS DATE) AS FirstOfMonth,
       last_day(date) AS LastOfMonth,
       CAST(last_day(date) + INTERVAL 1 DAY AS DATE) AS FirstOfNextMonth,
       last_day(CAST(last_day(date) + INTERVAL 1 DAY AS DATE)) AS LastOfNextMonth,
       make_date(year(date), 1, 1) AS FirstOfYear,
       make_date(year(date), 12, 31) AS LastOfYear
FROM weather_fact
WHERE date IS NOT NULL
