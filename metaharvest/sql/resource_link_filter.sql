SELECT (row_number() OVER (ORDER BY line_no))::INT AS out_no, line
FROM source_lines
WHERE path = (SELECT min(path) FROM source_lines WHERE starts_with(path, 'links/')) AND contains(line, 'http')
