WITH d AS (SELECT DISTINCT date AS DateID, (isodow(date) - 7 + 7) % 7 + 1 AS dow
           FROM weather_fact WHERE date IS NOT NULL)
SELECT DateID,
       isodow(DateID) >= 6 AS IsWeekend,
       CAST(DateID + CAST(1 - dow AS INTEGER) AS DATE) AS FirstOfWeek,
       CAST(DateID + CAST(7 - dow AS INTEGER) AS DATE) AS LastOfWeek
FROM d
