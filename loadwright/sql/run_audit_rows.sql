WITH typed AS (
  WITH n AS (
    SELECT *,
      CASE WHEN regexp_matches(weather_code, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           THEN try_cast(trim(weather_code) AS DOUBLE) END AS wc
    FROM weather_staging
  )
  SELECT received_at, city,
    CASE WHEN regexp_matches(date, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$') THEN try_cast(regexp_extract(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END AS date,
    CASE WHEN wc % 1 = 0 AND wc BETWEEN -2147483648 AND 2147483647 THEN CAST(wc AS INTEGER) END AS weather_code,
    CASE WHEN regexp_matches(temperature_2m_max, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(temperature_2m_max) AS DOUBLE) END AS temperature_2m_max,
    CASE WHEN regexp_matches(temperature_2m_min, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(temperature_2m_min) AS DOUBLE) END AS temperature_2m_min,
    CASE WHEN regexp_matches(temperature_2m_mean, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(temperature_2m_mean) AS DOUBLE) END AS temperature_2m_mean,
    CASE WHEN regexp_matches(precipitation_sum, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(precipitation_sum) AS DOUBLE) END AS precipitation_sum,
    CASE WHEN regexp_matches(rain_sum, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(rain_sum) AS DOUBLE) END AS rain_sum,
    CASE WHEN regexp_matches(snowfall_sum, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(snowfall_sum) AS DOUBLE) END AS snowfall_sum,
    CASE WHEN regexp_matches(sunrise, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\s*$') THEN try_cast(trim(sunrise) AS TIMESTAMP) END AS sunrise,
    CASE WHEN regexp_matches(sunset, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?\s*$') THEN try_cast(trim(sunset) AS TIMESTAMP) END AS sunset,
    CASE WHEN regexp_matches(daylight_duration, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(daylight_duration) AS DOUBLE) END AS daylight_duration,
    CASE WHEN regexp_matches(wind_speed_10m_max, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(wind_speed_10m_max) AS DOUBLE) END AS wind_speed_10m_max,
    CASE WHEN regexp_matches(wind_gusts_10m_max, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(wind_gusts_10m_max) AS DOUBLE) END AS wind_gusts_10m_max
  FROM n
),
d AS (SELECT DISTINCT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max, received_at FROM typed WHERE city IS NOT NULL AND date IS NOT NULL AND length(city) <= 255),
m AS (SELECT *, max(received_at) OVER (PARTITION BY city, date) AS top FROM d),
w AS (SELECT *, count(*) OVER (PARTITION BY city, date) AS n FROM m WHERE received_at = top),
win AS (SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max FROM w WHERE n = 1),
ties AS (SELECT DISTINCT city, date FROM w WHERE n > 1),
quarantined AS (
  SELECT DISTINCT t.* FROM typed t
  WHERE t.city IS NULL OR t.date IS NULL OR length(t.city) > 255
     OR EXISTS (SELECT 1 FROM ties x WHERE x.city = t.city AND x.date = t.date)
),
counts AS (
  SELECT 'staging_load' AS step, (SELECT count(*) FROM weather_staging) AS row_count
  UNION ALL SELECT 'merge_updated', (SELECT count(*) FROM weather_fact f JOIN win ON win.city = f.city AND win.date = f.date)
  UNION ALL SELECT 'merge_inserted', (SELECT count(*) FROM win WHERE NOT EXISTS (SELECT 1 FROM weather_fact f WHERE f.city = win.city AND f.date = win.date))
  UNION ALL SELECT 'quarantined', (SELECT count(*) FROM quarantined)
)
SELECT TIMESTAMP '2026-02-01 02:00:00' AS execution_date, 'weather_daily' AS contract_name, 'Open-Meteo' AS source_system,
       'INFO' AS level, step, CAST(row_count AS BIGINT) AS row_count
FROM counts
