SELECT group_name, count(*) AS count
FROM (SELECT DISTINCT rid, g AS group_name FROM (SELECT row_number() OVER () AS rid, unnest(groups) AS g FROM dataset_catalog))
GROUP BY ALL
