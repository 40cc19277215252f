SELECT DISTINCT date AS DateID,
       dayname(date) AS DayName,
       monthname(date) AS MonthName,
       CASE WHEN day(date) IN (1, 21, 31) THEN 'st'
            WHEN day(date) IN (2, 22) THEN 'nd'
            WHEN day(date) IN (3, 23) THEN 'rd'
            ELSE 'th' END AS DaySuffix
FROM weather_fact
WHERE date IS NOT NULL
