WITH busiest AS (
  SELECT portal_url FROM api_calls GROUP BY portal_url ORDER BY count(*) DESC, portal_url LIMIT 1
)
SELECT k.run_id, k.pos, json_extract_string(c.doc, '$.result.name') AS name,
       json_extract_string(c.doc, '$.result.title') AS title,
       json_extract_string(c.doc, '$.result.id') AS id,
       json_extract_string(c.doc, '$.result.organization.display_name') AS organization,
       CASE WHEN coalesce(json_type(c.doc, '$.result.groups'), 'NULL') <> 'NULL'
            THEN json_extract_string(c.doc, '$.result.groups[*].display_name') END AS groups,
       CASE WHEN coalesce(json_type(c.doc, '$.result.tags'), 'NULL') <> 'NULL'
            THEN json_extract_string(c.doc, '$.result.tags[*].display_name') END AS tags,
       json_extract_string(c.doc, '$.result.author') AS author,
       json_extract_string(c.doc, '$.result.license_title') AS license_title
FROM isolate_portal_failures k JOIN good_calls c USING (call_id)
WHERE k.portal_url = (SELECT portal_url FROM busiest) AND k.pos < 1000
