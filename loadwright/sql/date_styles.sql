SELECT DISTINCT date AS DateID,
       strftime(date, '%m%Y') AS MMYYYY,
       strftime(date, '%m/%d/%Y') AS Style101,
       strftime(date, '%d/%m/%Y') AS Style103,
       strftime(date, '%Y%m%d') AS Style112,
       strftime(date, '%Y-%m-%d') AS Style120
FROM weather_fact
WHERE date IS NOT NULL
