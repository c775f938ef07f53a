WITH idx AS (SELECT DISTINCT doc_id AS id FROM index_writes),
cat AS (SELECT id, count(*) AS n FROM dataset_catalog GROUP BY id)
SELECT coalesce(idx.id, cat.id) AS id, idx.id IS NOT NULL AS in_index, coalesce(cat.n, 0) AS catalog_rows
FROM idx FULL OUTER JOIN cat ON idx.id = cat.id
