WITH wanted AS (
  WITH p AS (
    SELECT *,
           CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_start AS DATE) END AS s,
           CASE WHEN regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_end AS DATE) END AS e
    FROM sites WHERE active
  )
  SELECT site_id, city, latitude, longitude, s AS start_date,
         least(e, CAST(DATE '2026-02-01' - INTERVAL 5 DAY AS DATE)) AS end_date, timezone,
         'weather_code,temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,rain_sum,snowfall_sum,sunrise,sunset,daylight_duration,wind_speed_10m_max,wind_gusts_10m_max' AS daily
  FROM p
  WHERE timezone IS NOT NULL AND trim(timezone) <> '' AND s IS NOT NULL AND e IS NOT NULL
    AND least(e, CAST(DATE '2026-02-01' - INTERVAL 5 DAY AS DATE)) >= s
),
days AS (
  SELECT site_id, city, latitude, longitude, timezone,
         CAST(unnest(generate_series(CAST(start_date AS TIMESTAMP), CAST(end_date AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM wanted
),
missing AS (
  SELECT * FROM days d WHERE NOT EXISTS (SELECT 1 FROM weather_fact f WHERE f.city = d.city AND f.date = d.date)
),
starts AS (
  SELECT *, CASE WHEN lag(date) OVER (PARTITION BY site_id ORDER BY date) = date - 1 THEN 0 ELSE 1 END AS is_start FROM missing
),
runs AS (SELECT *, sum(is_start) OVER (PARTITION BY site_id ORDER BY date) AS run FROM starts)
SELECT site_id, city, latitude, longitude, timezone, min(date) AS start_date, max(date) AS end_date, count(*) AS days
FROM runs GROUP BY site_id, city, latitude, longitude, timezone, run
