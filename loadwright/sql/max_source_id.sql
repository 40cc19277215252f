SELECT CAST(coalesce(max(source_id), 1) AS INTEGER) AS max_source_id FROM source_systems
