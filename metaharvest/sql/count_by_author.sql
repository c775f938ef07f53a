SELECT author, count(*) AS count FROM dataset_catalog GROUP BY ALL
