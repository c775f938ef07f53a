SELECT format || ',' || count(*) AS line
FROM (SELECT unnest(map_keys(resources)) AS format FROM dataset_catalog) GROUP BY format
