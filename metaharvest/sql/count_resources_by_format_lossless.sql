SELECT format, count(*) AS count FROM resource_listing GROUP BY ALL
