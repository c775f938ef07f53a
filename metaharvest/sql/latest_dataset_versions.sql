SELECT portal_url, json_extract_string(doc, '$.result.id') AS id, run_id, call_id, fetched_at,
       json_extract_string(doc, '$.result.name') AS name, json_extract_string(doc, '$.result.title') AS title,
       coalesce(json_array_length(doc, '$.result.resources'), 0)::INT AS resource_count
FROM good_calls
WHERE action = 'package_show' AND good AND json_extract_string(doc, '$.result.id') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY portal_url, json_extract_string(doc, '$.result.id')
                           ORDER BY fetched_at DESC, call_id DESC) = 1
