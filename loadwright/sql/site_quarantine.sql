WITH p AS (
  SELECT site_id, city, timezone,
         CASE WHEN regexp_full_match(date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_start AS DATE) END AS s,
         CASE WHEN regexp_full_match(date_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date_end AS DATE) END AS e
  FROM sites
)
SELECT site_id, city,
       CASE WHEN timezone IS NULL OR trim(timezone) = '' THEN 'no_timezone'
            WHEN s IS NULL OR e IS NULL THEN 'bad_window'
            WHEN e < s THEN 'reversed_window'
            WHEN length(city) > 255 THEN 'long_city' END AS reason
FROM p
