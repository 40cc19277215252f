SELECT DISTINCT date AS DateID,
       CAST(day(date) AS INTEGER) AS Day,
       CAST(dayofyear(date) AS INTEGER) AS DayOfYear,
       CAST(month(date) AS INTEGER) AS Month,
       CAST(quarter(date) AS INTEGER) AS Quarter,
       CAST(year(date) AS INTEGER) AS Year
FROM weather_fact
WHERE date IS NOT NULL
