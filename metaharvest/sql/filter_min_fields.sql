SELECT path, line_no, line FROM source_lines
WHERE starts_with(path, 'links/') AND len(string_split(regexp_replace(line, ',+$', ''), ',')) >= 3
