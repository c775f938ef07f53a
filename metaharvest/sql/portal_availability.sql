WITH runs AS (
  SELECT s.portal_url, s.run_id, s.kept, f.action
  FROM portal_harvest_summary s LEFT JOIN portal_failures f USING (run_id, portal_url)
)
SELECT portal_url, count(*) AS runs,
       count(*) FILTER (WHERE action = 'package_list') AS dead_runs,
       count(*) FILTER (WHERE action = 'package_show') AS cut_runs,
       count(*) FILTER (WHERE action IS NULL) AS clean_runs,
       sum(kept)::BIGINT AS kept,
       max(run_id) FILTER (WHERE action IS NULL) AS last_clean_run
FROM runs GROUP BY portal_url
