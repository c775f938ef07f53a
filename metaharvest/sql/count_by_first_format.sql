SELECT map_keys(resources)[1] AS format, count(*) AS count FROM dataset_catalog GROUP BY ALL
