WITH typed AS (
  WITH n AS (
    SELECT *,
      CASE WHEN regexp_matches(weather_code, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
           THEN try_cast(trim(weather_code) AS DOUBLE) END AS wc
    FROM weather_staging
  )
  SELECT received_at, source AS raw_source, weather_code AS raw_weather_code, temperature_2m_max AS raw_temperature_2m_max, temperature_2m_min AS raw_temperature_2m_min, temperature_2m_mean AS raw_temperature_2m_mean, precipitation_sum AS raw_precipitation_sum, rain_sum AS raw_rain_sum, snowfall_sum AS raw_snowfall_sum, sunrise AS raw_sunrise, sunset AS raw_sunset, daylight_duration AS raw_daylight_duration, wind_speed_10m_max AS raw_wind_speed_10m_max, wind_gusts_10m_max AS raw_wind_gusts_10m_max, date AS raw_date, city,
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
)
SELECT 'city' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE city IS NOT NULL AND city IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'date' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_date IS NOT NULL AND date IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'weather_code' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_weather_code IS NOT NULL AND weather_code IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'temperature_2m_max' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_temperature_2m_max IS NOT NULL AND temperature_2m_max IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'temperature_2m_min' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_temperature_2m_min IS NOT NULL AND temperature_2m_min IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'temperature_2m_mean' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_temperature_2m_mean IS NOT NULL AND temperature_2m_mean IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'precipitation_sum' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_precipitation_sum IS NOT NULL AND precipitation_sum IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'rain_sum' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_rain_sum IS NOT NULL AND rain_sum IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'snowfall_sum' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_snowfall_sum IS NOT NULL AND snowfall_sum IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'sunrise' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_sunrise IS NOT NULL AND sunrise IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'sunset' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_sunset IS NOT NULL AND sunset IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'daylight_duration' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_daylight_duration IS NOT NULL AND daylight_duration IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'wind_speed_10m_max' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_wind_speed_10m_max IS NOT NULL AND wind_speed_10m_max IS NULL) AS BIGINT) AS lost FROM typed
UNION ALL
SELECT 'wind_gusts_10m_max' AS column_name, 'ok' AS status, CAST(count(*) FILTER (WHERE raw_wind_gusts_10m_max IS NOT NULL AND wind_gusts_10m_max IS NULL) AS BIGINT) AS lost FROM typed
