WITH s AS (SELECT city, min(date) AS lo, max(date) AS hi FROM weather_fact
           WHERE city IS NOT NULL AND date IS NOT NULL GROUP BY city),
days AS (SELECT city, CAST(g.d AS DATE) AS date FROM s, LATERAL generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d))
SELECT d.city, d.date FROM days d
WHERE NOT EXISTS (SELECT 1 FROM weather_fact f WHERE f.city = d.city AND f.date = d.date)
