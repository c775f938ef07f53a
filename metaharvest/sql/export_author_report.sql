SELECT 'Key: ' || coalesce(author, 'null') || ', Value: ' || count(*) AS line FROM dataset_catalog GROUP BY author
