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
usable AS (
  SELECT site_id, payload_id, requested_at, window_start, window_end,
         list_distinct(list_transform(CAST(json_extract(daily, '$.time') AS VARCHAR[]),
           lambda t: CASE WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(t AS DATE) END)) AS covered
  FROM classified WHERE reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY window_end DESC, requested_at DESC, payload_id DESC) = 1
)
SELECT s.site_id, payload_id, requested_at, window_start, window_end, list_min(covered) AS first_day, list_max(covered) AS last_day,
       coalesce(len(covered), 0) AS days
FROM (SELECT DISTINCT site_id FROM sites) s LEFT JOIN usable u USING (site_id)
