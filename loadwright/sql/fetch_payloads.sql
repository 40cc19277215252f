WITH requests AS (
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
)
SELECT site_id, city, start_date, end_date, TIMESTAMP '2026-02-01 02:00:00' AS requested_at, http_status, body
FROM requests LEFT JOIN weather_archive USING (site_id)
