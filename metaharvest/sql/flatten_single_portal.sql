SELECT call_id,
  coalesce(json_extract_string(doc, '$.result.id'), 'null') AS id,
  coalesce(json_extract_string(doc, '$.result.name'), 'null') AS name,
  json_extract_string(doc, '$.result.title') AS title,
  coalesce(array_to_string(list_transform(json_extract_string(doc, '$.result.groups[*].display_name'), lambda x: coalesce(x, 'null')), ','), '') AS groups,
  CASE WHEN coalesce(json_type(doc, '$.result.organization'), 'NULL') = 'NULL' THEN ''
       ELSE coalesce(json_extract_string(doc, '$.result.organization.display_name'), 'null') END AS organization,
  coalesce(array_to_string(list_transform(json_extract_string(doc, '$.result.tags[*].display_name'), lambda x: coalesce(x, 'null')), ','), '') AS tags,
  coalesce(json_extract_string(doc, '$.result.license_title'), 'null') AS licensetitle,
  coalesce(json_extract_string(doc, '$.result.author'), 'null') AS author,
  coalesce(array_to_string(list_transform(json_extract(doc, '$.result.resources[*]'),
      lambda r: coalesce(json_extract_string(r, '$.format'), 'null') || ' ' || coalesce(json_extract_string(r, '$.url'), 'null')), ','), '') AS resources,
  replace(translate(coalesce(array_to_string(list_transform(json_extract(doc, '$.result.resources[*]'),
      lambda r: coalesce(json_extract_string(r, '$.description'), 'null')), ','), ''),
      chr(13) || chr(10), '  '), ' "', ' ') AS descriptions
FROM kept_records
