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
),
d AS (SELECT DISTINCT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max, received_at FROM typed WHERE city IS NOT NULL AND date IS NOT NULL AND length(city) <= 255),
m AS (SELECT *, max(received_at) OVER (PARTITION BY city, date) AS top FROM d),
w AS (SELECT *, count(*) OVER (PARTITION BY city, date) AS n FROM m WHERE received_at = top),
win AS (SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max FROM w WHERE n = 1),
k AS (
  SELECT win.city, win.date,
         bool_or(f.id IS NOT NULL) AS is_stored,
         bool_and(win.weather_code IS NOT DISTINCT FROM f.weather_code AND win.temperature_2m_max IS NOT DISTINCT FROM f.temperature_2m_max AND win.temperature_2m_min IS NOT DISTINCT FROM f.temperature_2m_min AND win.temperature_2m_mean IS NOT DISTINCT FROM f.temperature_2m_mean AND win.precipitation_sum IS NOT DISTINCT FROM f.precipitation_sum AND win.rain_sum IS NOT DISTINCT FROM f.rain_sum AND win.snowfall_sum IS NOT DISTINCT FROM f.snowfall_sum AND win.sunrise IS NOT DISTINCT FROM f.sunrise AND win.sunset IS NOT DISTINCT FROM f.sunset AND win.daylight_duration IS NOT DISTINCT FROM f.daylight_duration AND win.wind_speed_10m_max IS NOT DISTINCT FROM f.wind_speed_10m_max AND win.wind_gusts_10m_max IS NOT DISTINCT FROM f.wind_gusts_10m_max) AS same
  FROM win LEFT JOIN weather_fact f ON f.city = win.city AND f.date = win.date
  GROUP BY win.city, win.date
)
SELECT city,
       count(*) FILTER (WHERE NOT is_stored) AS inserted,
       count(*) FILTER (WHERE is_stored AND NOT same) AS updated,
       count(*) FILTER (WHERE is_stored AND same) AS unchanged
FROM k GROUP BY city
