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
d AS (SELECT site_id, CASE WHEN regexp_matches(date, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$')
                           THEN try_cast(regexp_extract(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END AS d FROM flat)
SELECT site_id, count(*) AS rows, min(d) AS first_date, max(d) AS last_date FROM d GROUP BY site_id
UNION ALL
SELECT NULL, count(*), min(d), max(d) FROM d
