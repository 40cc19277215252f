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
sid AS (SELECT CAST(min(source_id) AS INTEGER) AS sid FROM source_systems WHERE source_system = 'Open-Meteo')
SELECT f.city, f.date,
       CASE WHEN w.city IS NULL THEN f.weather_code ELSE w.weather_code END AS weather_code, CASE WHEN w.city IS NULL THEN f.temperature_2m_max ELSE w.temperature_2m_max END AS temperature_2m_max, CASE WHEN w.city IS NULL THEN f.temperature_2m_min ELSE w.temperature_2m_min END AS temperature_2m_min, CASE WHEN w.city IS NULL THEN f.temperature_2m_mean ELSE w.temperature_2m_mean END AS temperature_2m_mean, CASE WHEN w.city IS NULL THEN f.precipitation_sum ELSE w.precipitation_sum END AS precipitation_sum, CASE WHEN w.city IS NULL THEN f.rain_sum ELSE w.rain_sum END AS rain_sum, CASE WHEN w.city IS NULL THEN f.snowfall_sum ELSE w.snowfall_sum END AS snowfall_sum, CASE WHEN w.city IS NULL THEN f.sunrise ELSE w.sunrise END AS sunrise, CASE WHEN w.city IS NULL THEN f.sunset ELSE w.sunset END AS sunset, CASE WHEN w.city IS NULL THEN f.daylight_duration ELSE w.daylight_duration END AS daylight_duration, CASE WHEN w.city IS NULL THEN f.wind_speed_10m_max ELSE w.wind_speed_10m_max END AS wind_speed_10m_max, CASE WHEN w.city IS NULL THEN f.wind_gusts_10m_max ELSE w.wind_gusts_10m_max END AS wind_gusts_10m_max,
       CASE WHEN w.city IS NULL THEN f.load_dts ELSE TIMESTAMP '2026-02-01 02:00:00' END AS load_dts,
       CASE WHEN w.city IS NULL THEN f.source_id ELSE (SELECT sid FROM sid) END AS source_id
FROM weather_fact f LEFT JOIN win w ON w.city = f.city AND w.date = f.date
UNION ALL
SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max, TIMESTAMP '2026-02-01 02:00:00', (SELECT sid FROM sid)
FROM win w WHERE NOT EXISTS (SELECT 1 FROM weather_fact f WHERE f.city = w.city AND f.date = w.date)
