SELECT run_id, portal_url, pos::INT AS pos, dataset_name FROM listing
