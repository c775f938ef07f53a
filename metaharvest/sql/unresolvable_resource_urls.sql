-- entries without a scheme that a host could follow
WITH entries AS (SELECT id, unnest(map_entries(resources)) AS entry FROM dataset_catalog)
SELECT id, entry.key AS format, entry.value AS url
FROM entries WHERE entry.value IS NULL OR NOT regexp_matches(entry.value, 'https?://')
