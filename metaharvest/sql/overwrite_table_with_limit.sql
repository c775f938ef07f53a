SELECT name, buyer, units FROM load_delimited
ORDER BY name ASC NULLS FIRST, buyer ASC NULLS FIRST, units ASC NULLS FIRST
LIMIT 2
