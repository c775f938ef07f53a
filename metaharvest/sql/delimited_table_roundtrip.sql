SELECT name, buyer, units FROM load_delimited
WHERE path = (SELECT min(path) FROM source_lines WHERE starts_with(path, 'loads/'))
