-- a host follows the scheme and ends before ':', '/' or '^'
WITH urls AS (SELECT unnest(map_values(resources)) AS url FROM dataset_catalog)
SELECT coalesce(regexp_extract(url, 'https?://([^:/^]*)', 1), '') AS host, count(*) AS count
FROM urls GROUP BY host
