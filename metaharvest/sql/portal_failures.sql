WITH shows AS (
  SELECT s.*, l.pos FROM good_calls s
  LEFT JOIN listing l USING (run_id, portal_url, dataset_name)
  WHERE s.action = 'package_show'
),
list_fail AS (
  SELECT run_id, portal_url, 'package_list' AS action, NULL::INT AS pos, call_id, status, error
  FROM good_calls WHERE action = 'package_list' AND NOT good
  QUALIFY row_number() OVER (PARTITION BY run_id, portal_url ORDER BY page_offset, call_id) = 1
),
show_fail AS (
  SELECT run_id, portal_url, 'package_show' AS action, pos::INT AS pos, call_id, status, error
  FROM shows WHERE NOT good
  QUALIFY row_number() OVER (PARTITION BY run_id, portal_url ORDER BY pos NULLS LAST, call_id) = 1
),
failed AS (
  SELECT * FROM list_fail
  UNION ALL
  SELECT * FROM show_fail s WHERE NOT EXISTS (SELECT 1 FROM list_fail l WHERE l.run_id = s.run_id AND l.portal_url = s.portal_url)
),
kept AS (SELECT run_id, portal_url, count(*) AS kept FROM isolate_portal_failures GROUP BY ALL),
good_shows AS (SELECT run_id, portal_url, count(*) AS n FROM shows WHERE good GROUP BY ALL)
SELECT f.run_id, f.portal_url, f.action, f.pos, f.call_id, f.status, f.error,
       (coalesce(g.n, 0) - coalesce(k.kept, 0))::BIGINT AS dropped
FROM failed f LEFT JOIN good_shows g USING (run_id, portal_url) LEFT JOIN kept k USING (run_id, portal_url)
