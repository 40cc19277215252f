WITH y AS (SELECT min(year(date)) AS lo, max(year(date)) AS hi FROM weather_fact WHERE date IS NOT NULL)
SELECT CAST(g.d AS DATE) AS DateID
FROM y, LATERAL generate_series(make_date(y.lo, 1, 1), make_date(y.hi, 12, 31), INTERVAL 1 DAY) AS g(d)
WHERE y.lo IS NOT NULL
