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
  SELECT payload_id, site_id, city, requested_at, i AS place,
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
  SELECT payload_id, requested_at, place, city,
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
seen AS (
  SELECT * FROM ptyped WHERE city IS NOT NULL AND date IS NOT NULL AND length(city) <= 255
  QUALIFY row_number() OVER (PARTITION BY city, date, requested_at ORDER BY payload_id DESC, place DESC) = 1
),
compared AS (
  SELECT *, row_number() OVER w AS n, lag((weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max)) OVER w AS previous FROM seen
  WINDOW w AS (PARTITION BY city, date ORDER BY requested_at)
)
SELECT city, date, weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max, requested_at AS valid_from,
       lead(requested_at) OVER (PARTITION BY city, date ORDER BY requested_at) AS valid_to
FROM compared WHERE n = 1 OR previous IS DISTINCT FROM (weather_code, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, rain_sum, snowfall_sum, sunrise, sunset, daylight_duration, wind_speed_10m_max, wind_gusts_10m_max)
