SELECT source_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM weather_fact
WHERE source_id NOT IN (SELECT source_id FROM source_systems WHERE source_id IS NOT NULL)
GROUP BY source_id
