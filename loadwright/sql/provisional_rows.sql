WITH t AS (
  SELECT city, received_at,
    CASE WHEN regexp_matches(date, '^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?\s*$') THEN try_cast(regexp_extract(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AS DATE) END AS date
  FROM weather_staging
)
SELECT city, date, received_at FROM t
WHERE date IS NOT NULL AND date > CAST(CAST(received_at AS DATE) - INTERVAL 5 DAY AS DATE)
