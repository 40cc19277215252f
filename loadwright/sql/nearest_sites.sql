WITH s AS (
  SELECT site_id, radians(latitude) AS la, radians(longitude) AS lo FROM sites
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT isnan(latitude) AND NOT isnan(longitude)
),
pairs AS (
  SELECT a.site_id, b.site_id AS other,
         CAST(round(2 * 6371000 * asin(least(1, sqrt(pow(sin((b.la - a.la) / 2), 2) + cos(a.la) * cos(b.la) * pow(sin((b.lo - a.lo) / 2), 2))))) AS BIGINT) AS m
  FROM s a JOIN s b ON a.site_id <> b.site_id
),
best AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY m, other) = 1)
SELECT site_id, other AS nearest_site_id, m AS distance_m FROM sites LEFT JOIN best USING (site_id)
