SELECT k.call_id, k.portal_url, json_extract_string(c.doc, '$.result.id') AS dataset_id, k.dataset_name,
       (generate_subscripts(json_extract(c.doc, '$.result.resources[*]'), 1) - 1)::INT AS pos,
       json_extract_string(unnest(json_extract(c.doc, '$.result.resources[*]')), '$.name') AS resource_name,
       json_extract_string(unnest(json_extract(c.doc, '$.result.resources[*]')), '$.description') AS description,
       json_extract_string(unnest(json_extract(c.doc, '$.result.resources[*]')), '$.format') AS format,
       json_extract_string(unnest(json_extract(c.doc, '$.result.resources[*]')), '$.url') AS url
FROM isolate_portal_failures k JOIN good_calls c USING (call_id)
