SELECT count(*) AS row_count FROM dataset_catalog
