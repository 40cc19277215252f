WITH weather AS (
WITH parsed AS (
  SELECT *,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.daily') = 'OBJECT'
              THEN json_extract(body, '$.daily') END AS daily
  FROM weather_payloads
),
classified AS (
  SELECT *,
         CASE WHEN http_status <> 200 THEN 'http_status'
              WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'bad_json'
              WHEN daily IS NULL THEN 'no_daily'
              WHEN json_type(daily, '$.time') IS DISTINCT FROM 'ARRAY'
                OR NOT list_bool_and(list_transform(json_keys(daily),
                       lambda k: json_type(daily, '$."' || k || '"') = 'ARRAY'
                            AND json_array_length(daily, '$."' || k || '"') = json_array_length(daily, '$.time')))
                THEN 'length_mismatch'
              WHEN json_array_length(daily, '$.time') = 0 THEN 'empty' END AS reason
  FROM parsed
),
flat AS (
  SELECT payload_id, site_id, city, requested_at,
         json_extract_string(daily, '$.time[' || i || ']') AS date,
       json_extract_string(daily, '$.weather_code[' || i || ']') AS weather_code,
       json_extract_string(daily, '$.temperature_2m_max[' || i || ']') AS temperature_2m_max,
       json_extract_string(daily, '$.temperature_2m_min[' || i || ']') AS temperature_2m_min,
       json_extract_string(daily, '$.temperature_2m_mean[' || i || ']') AS temperature_2m_mean,
       json_extract_string(daily, '$.precipitation_sum[' || i || ']') AS precipitation_sum,
       json_extract_string(daily, '$.rain_sum[' || i || ']') AS rain_sum,
       json_extract_string(daily, '$.snowfall_sum[' || i || ']') AS snowfall_sum,
       json_extract_string(daily, '$.sunrise[' || i || ']') AS sunrise,
       json_extract_string(daily, '$.sunset[' || i || ']') AS sunset,
       json_extract_string(daily, '$.daylight_duration[' || i || ']') AS daylight_duration,
       json_extract_string(daily, '$.wind_speed_10m_max[' || i || ']') AS wind_speed_10m_max,
       json_extract_string(daily, '$.wind_gusts_10m_max[' || i || ']') AS wind_gusts_10m_max
  FROM (SELECT *, unnest(range(CAST(json_array_length(daily, '$.time') AS BIGINT))) AS i FROM classified WHERE reason IS NULL)
),
ptyped AS (
  SELECT payload_id, requested_at, city,
         CASE WHEN regexp_matches(date, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$') THEN try_cast(regexp_extract(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END AS date,
         CASE WHEN CASE WHEN regexp_matches(weather_code, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(weather_code) AS DOUBLE) END % 1 = 0 AND CASE WHEN regexp_matches(weather_code, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(weather_code) AS DOUBLE) END BETWEEN -2147483648 AND 2147483647 THEN CAST(CASE WHEN regexp_matches(weather_code, '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$') THEN try_cast(trim(weather_code) AS DOUBLE) END AS INTEGER) END AS weather_code,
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
  FROM flat
),
pranked AS (
  SELECT *, row_number() OVER (PARTITION BY city, date ORDER BY requested_at DESC, payload_id DESC) AS rn
  FROM ptyped WHERE city IS NOT NULL AND date IS NOT NULL AND length(city) <= 255
),
pwin AS (SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max FROM pranked WHERE rn = 1),
sid AS (SELECT CAST(min(source_id) AS INTEGER) AS sid FROM source_systems WHERE source_system = 'Open-Meteo')
SELECT f.city, f.date,
       CASE WHEN w.city IS NULL THEN f.weather_code ELSE w.weather_code END AS weather_code, CASE WHEN w.city IS NULL THEN f.temperature_2m_max ELSE w.temperature_2m_max END AS temperature_2m_max, CASE WHEN w.city IS NULL THEN f.temperature_2m_min ELSE w.temperature_2m_min END AS temperature_2m_min, CASE WHEN w.city IS NULL THEN f.temperature_2m_mean ELSE w.temperature_2m_mean END AS temperature_2m_mean, CASE WHEN w.city IS NULL THEN f.precipitation_sum ELSE w.precipitation_sum END AS precipitation_sum, CASE WHEN w.city IS NULL THEN f.rain_sum ELSE w.rain_sum END AS rain_sum, CASE WHEN w.city IS NULL THEN f.snowfall_sum ELSE w.snowfall_sum END AS snowfall_sum, CASE WHEN w.city IS NULL THEN f.sunrise ELSE w.sunrise END AS sunrise, CASE WHEN w.city IS NULL THEN f.sunset ELSE w.sunset END AS sunset, CASE WHEN w.city IS NULL THEN f.daylight_duration ELSE w.daylight_duration END AS daylight_duration, CASE WHEN w.city IS NULL THEN f.wind_speed_10m_max ELSE w.wind_speed_10m_max END AS wind_speed_10m_max, CASE WHEN w.city IS NULL THEN f.wind_gusts_10m_max ELSE w.wind_gusts_10m_max END AS wind_gusts_10m_max,
       CASE WHEN w.city IS NULL THEN f.load_dts ELSE TIMESTAMP '2026-02-01 02:00:00' END AS load_dts,
       CASE WHEN w.city IS NULL THEN f.source_id ELSE (SELECT sid FROM sid) END AS source_id
FROM weather_fact f LEFT JOIN pwin w ON w.city = f.city AND w.date = f.date
UNION ALL
SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max, TIMESTAMP '2026-02-01 02:00:00', (SELECT sid FROM sid)
FROM pwin w WHERE NOT EXISTS (SELECT 1 FROM weather_fact f WHERE f.city = w.city AND f.date = w.date)
),
rates AS (
WITH obs AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data.observations') = 'ARRAY'
                 THEN json_extract(body, '$.data.observations') END AS o
  FROM fx_payloads
),
fx AS (
  SELECT payload_id, requested_at, i AS obs_pos,
         CASE WHEN regexp_matches(json_extract_string(o, '$[' || i || '].obsDimension'), '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$')
              THEN try_cast(substr(trim(json_extract_string(o, '$[' || i || '].obsDimension')), 1, 10) AS DATE) END AS date,
         json_extract_string(o, '$[' || i || '].seriesKey.CURRENCY') AS currency,
         'EUR' AS base_currency,
         CASE WHEN regexp_matches(json_extract_string(o, '$[' || i || '].obsValue'), '^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$')
              THEN try_cast(trim(json_extract_string(o, '$[' || i || '].obsValue')) AS DOUBLE) END AS exchange_rate,
         'ECB' AS source
  FROM (SELECT *, unnest(range(CAST(json_array_length(o) AS BIGINT))) AS i FROM obs WHERE http_status = 200 AND o IS NOT NULL)
)
SELECT date, currency, base_currency, exchange_rate, source, TIMESTAMP '2026-02-01 02:00:00' AS load_dts
FROM fx WHERE currency IN ('USD', 'GBP')
)
SELECT 'weather_daily' AS contract_name, 'DB' AS medium, count(*) AS row_count FROM weather
UNION ALL
SELECT 'ezb_fx', 'CSV', count(*) FROM rates
