WITH names AS (
  SELECT DISTINCT CASE WHEN strpos(source, ' | ') > 0 THEN split_part(source, ' | ', 1) ELSE source END AS source_system
  FROM weather_staging WHERE source IS NOT NULL
),
unknown AS (SELECT source_system FROM names WHERE source_system NOT IN (SELECT source_system FROM source_systems))
SELECT source_id, source_system, description, created_date FROM source_systems
UNION ALL
SELECT CAST((SELECT coalesce(max(source_id), 0) FROM source_systems) + row_number() OVER (ORDER BY source_system) AS INTEGER),
       source_system, CAST(NULL AS VARCHAR), TIMESTAMP '2026-02-01 02:00:00'
FROM unknown
