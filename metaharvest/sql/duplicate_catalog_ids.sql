SELECT id, count(*) AS row_count,
       count(DISTINCT (id, name, title, groups, organization, tags, licensetitle, author,
                       map_entries(resources), descriptions)) AS versions
FROM dataset_catalog GROUP BY id HAVING count(*) >= 2
