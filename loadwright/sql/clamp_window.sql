WITH p AS (
  SELECT site_id,
         CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_start AS DATE) END AS s,
         CASE WHEN regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_end AS DATE) END AS e
  FROM sites
)
SELECT site_id, s AS start_date, least(e, CAST(DATE '2026-02-01' - INTERVAL 5 DAY AS DATE)) AS end_date
FROM p
WHERE s IS NOT NULL AND e IS NOT NULL AND least(e, CAST(DATE '2026-02-01' - INTERVAL 5 DAY AS DATE)) >= s
