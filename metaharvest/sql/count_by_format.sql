SELECT k AS format, count(*) AS count FROM (SELECT unnest(map_keys(resources)) AS k FROM dataset_catalog) GROUP BY ALL
