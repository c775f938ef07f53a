SELECT id, name, title, groups, organization, tags, licensetitle, author, resources, descriptions, count(*) AS copies
FROM dataset_catalog GROUP BY ALL
