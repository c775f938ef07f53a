SELECT tag, count(*) AS count FROM (SELECT unnest(list_distinct(tags)) AS tag FROM dataset_catalog) GROUP BY ALL
