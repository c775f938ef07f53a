-- Names of good list pages at pos = page_offset + 0-based index, smallest pos per name.
SELECT run_id, portal_url, dataset_name, min(pos) AS pos
FROM (
  SELECT run_id, portal_url,
         unnest(json_extract_string(doc, '$.result[*]')) AS dataset_name,
         coalesce(page_offset, 0) + generate_subscripts(json_extract_string(doc, '$.result[*]'), 1) - 1 AS pos
  FROM good_calls WHERE action = 'package_list' AND good
)
GROUP BY ALL
