SELECT id, map_keys(resources)[1] AS first_key,
       CASE WHEN len(map_keys(resources)) > 0
            THEN map_keys(resources)[1] || '=' || coalesce(map_values(resources)[1], 'null') END AS first_entry
FROM dataset_catalog
