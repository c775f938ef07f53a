SELECT *, CASE WHEN NOT contains(id, '-') THEN 'id'
               WHEN resources IS NULL OR resources = 'null' THEN 'resources' END AS reason
FROM catalog_staging
