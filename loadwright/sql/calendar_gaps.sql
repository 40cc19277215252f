WITH y AS (SELECT min(year(DateID)) AS lo, max(year(DateID)) AS hi FROM calendar_days),
days AS (
  SELECT CAST(g.d AS DATE) AS DateID
  FROM y, LATERAL generate_series(make_date(y.lo, 1, 1), make_date(y.hi, 12, 31), INTERVAL 1 DAY) AS g(d)
  WHERE y.lo IS NOT NULL
)
SELECT DateID FROM days WHERE DateID NOT IN (SELECT DateID FROM calendar_days WHERE DateID IS NOT NULL)
