SELECT c.run_id, c.portal_url,
       count(*) FILTER (WHERE action = 'package_list') AS list_calls,
       count(*) FILTER (WHERE action = 'package_show') AS show_calls,
       coalesce(any_value(l.listed), 0) AS listed,
       count(*) FILTER (WHERE action = 'package_show' AND good) AS good_shows,
       count(*) FILTER (WHERE NOT good) AS failed_calls,
       coalesce(any_value(k.kept), 0) AS kept,
       min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM good_calls c
LEFT JOIN (SELECT run_id, portal_url, count(*) AS listed FROM listing GROUP BY ALL) l USING (run_id, portal_url)
LEFT JOIN (SELECT run_id, portal_url, count(*) AS kept FROM isolate_portal_failures GROUP BY ALL) k USING (run_id, portal_url)
GROUP BY c.run_id, c.portal_url
