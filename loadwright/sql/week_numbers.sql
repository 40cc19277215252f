WITH d AS (SELECT DISTINCT date AS DateID FROM weather_fact WHERE date IS NOT NULL)
SELECT DateID,
       CAST((isodow(DateID) - 7 + 7) % 7 + 1 AS INTEGER) AS DayOfWeek,
       CAST((dayofyear(DateID) + ((isodow(date_trunc('year', DateID)) - 7 + 7) % 7 + 1) - 2) // 7 + 1 AS INTEGER) AS Week,
       CAST(weekofyear(DateID) AS INTEGER) AS ISOWeek
FROM d
