WITH calls AS (
  SELECT DISTINCT request_id, site_id, requested_at, http_status, CAST(requested_at AS DATE) AS day FROM request_log
),
per_day AS (SELECT day, count(*) AS day_calls FROM calls GROUP BY day)
SELECT day, http_status, count(*) AS calls, count(DISTINCT site_id) AS sites,
       min(requested_at) AS first_at, max(requested_at) AS last_at, any_value(day_calls) AS day_calls
FROM calls JOIN per_day USING (day)
WHERE http_status IS DISTINCT FROM 200
GROUP BY day, http_status
