WITH portals AS (SELECT DISTINCT line AS portal_url FROM source_lines WHERE starts_with(path, 'lists/harvest-')),
b AS (
  SELECT f.*, k.run_id FROM flatten_dataset f JOIN isolate_portal_failures k USING (call_id)
  WHERE k.pos < 1 AND k.portal_url IN (SELECT portal_url FROM portals)
),
pieces AS (
  SELECT call_id AS rid, unnest(string_split(resources, ',')) AS p,
         generate_subscripts(string_split(resources, ','), 1) AS i
  FROM b
),
kv AS (
  SELECT rid, i,
         CASE WHEN strpos(p, ' ') > 0 THEN left(p, strpos(p, ' ') - 1) ELSE p END AS k,
         CASE WHEN strpos(p, ' ') > 0 THEN substr(p, strpos(p, ' ') + 1) END AS v
  FROM pieces
),
per_key AS (SELECT rid, k, min(i) AS first_i, list(v ORDER BY i DESC)[1] AS v FROM kv GROUP BY rid, k),
maps AS (SELECT rid, map_from_entries(list({'key': k, 'value': v} ORDER BY first_i)) AS m FROM per_key GROUP BY rid)
SELECT b.run_id, b.call_id, b.id, b.name, b.title, string_split(b.groups, ',') AS groups, b.organization,
       string_split(b.tags, ',') AS tags, b.licensetitle, b.author, maps.m AS resources,
       string_split(b.descriptions, ',') AS descriptions
FROM b LEFT JOIN maps ON maps.rid = b.call_id
