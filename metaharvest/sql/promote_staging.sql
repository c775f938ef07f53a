WITH s AS (SELECT row_number() OVER () AS rid, * FROM catalog_staging),
pieces AS (
  SELECT rid, unnest(string_split(resources, ',')) AS p, generate_subscripts(string_split(resources, ','), 1) AS i
  FROM s WHERE resources IS NOT NULL
),
kv AS (
  SELECT rid, i,
         CASE WHEN strpos(p, ' ') > 0 THEN left(p, strpos(p, ' ') - 1) ELSE p END AS k,
         CASE WHEN strpos(p, ' ') > 0 THEN substr(p, strpos(p, ' ') + 1) END AS v
  FROM pieces
),
per_key AS (SELECT rid, k, min(i) AS first_i, list(v ORDER BY i DESC)[1] AS v FROM kv GROUP BY rid, k),
maps AS (SELECT rid, map_from_entries(list({'key': k, 'value': v} ORDER BY first_i)) AS m FROM per_key GROUP BY rid)
SELECT s.id, s.name, s.title, string_split(s.groups, ',') AS groups, s.organization,
       string_split(s.tags, ',') AS tags, s.licensetitle, s.author,
       CASE WHEN s.resources IS NOT NULL THEN maps.m END AS resources,
       string_split(s.descriptions, ',') AS descriptions
FROM s LEFT JOIN maps USING (rid)
