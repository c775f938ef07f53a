SELECT path, line_no, line FROM source_lines WHERE starts_with(path, 'links/') AND contains(line, 'http')
