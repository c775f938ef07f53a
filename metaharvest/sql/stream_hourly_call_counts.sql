SELECT portal_url, action, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
       count(*) AS calls, count(*) FILTER (WHERE NOT good) AS failed
FROM good_calls GROUP BY ALL
