WITH harvests AS (
  SELECT DISTINCT portal_url, run_id FROM good_calls WHERE action = 'package_list' AND good
),
pairs AS (
  SELECT portal_url, run_id, lag(run_id) OVER (PARTITION BY portal_url ORDER BY run_id) AS prev_run FROM harvests
),
names AS (SELECT DISTINCT portal_url, run_id, dataset_name FROM listing),
shown AS (
  SELECT portal_url, run_id, dataset_name,
         [json_extract(doc, '$.result.id')::VARCHAR, json_extract(doc, '$.result.title')::VARCHAR,
          json_extract(doc, '$.result.author')::VARCHAR, json_extract(doc, '$.result.license_title')::VARCHAR,
          json_extract(doc, '$.result.organization.name')::VARCHAR,
          json_extract(doc, '$.result.organization.display_name')::VARCHAR,
          json_extract(doc, '$.result.groups[*].display_name')::VARCHAR,
          json_extract(doc, '$.result.tags[*].display_name')::VARCHAR,
          json_extract(doc, '$.result.resources[*].name')::VARCHAR,
          json_extract(doc, '$.result.resources[*].description')::VARCHAR,
          json_extract(doc, '$.result.resources[*].format')::VARCHAR,
          json_extract(doc, '$.result.resources[*].url')::VARCHAR] AS content
  FROM good_calls WHERE action = 'package_show' AND good
  QUALIFY row_number() OVER (PARTITION BY portal_url, run_id, dataset_name ORDER BY call_id DESC) = 1
)
SELECT p.portal_url, p.run_id, n.dataset_name, 'added' AS change
FROM pairs p JOIN names n USING (portal_url, run_id)
WHERE p.prev_run IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM names o WHERE o.portal_url = p.portal_url AND o.run_id = p.prev_run AND o.dataset_name = n.dataset_name)
UNION ALL
SELECT p.portal_url, p.run_id, o.dataset_name, 'removed'
FROM pairs p JOIN names o ON o.portal_url = p.portal_url AND o.run_id = p.prev_run
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.portal_url = p.portal_url AND n.run_id = p.run_id AND n.dataset_name = o.dataset_name)
UNION ALL
SELECT p.portal_url, p.run_id, n.dataset_name, 'changed'
FROM pairs p JOIN names n USING (portal_url, run_id)
JOIN names o ON o.portal_url = p.portal_url AND o.run_id = p.prev_run AND o.dataset_name = n.dataset_name
JOIN shown a ON a.portal_url = p.portal_url AND a.run_id = p.run_id AND a.dataset_name = n.dataset_name
JOIN shown b ON b.portal_url = p.portal_url AND b.run_id = p.prev_run AND b.dataset_name = n.dataset_name
WHERE a.content IS DISTINCT FROM b.content
