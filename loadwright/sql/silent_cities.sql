WITH signs AS (
  SELECT DISTINCT city, received_at FROM weather_staging WHERE city IS NOT NULL
),
n AS (SELECT city, received_at, lead(received_at) OVER (PARTITION BY city ORDER BY received_at) AS following FROM signs)
SELECT city, received_at AS silent_since, following AS resumed_at FROM n
WHERE coalesce(following, (SELECT max(received_at) FROM weather_staging)) > received_at + INTERVAL 168 HOUR
