SELECT path, line_no, line AS portal_url FROM source_lines WHERE starts_with(path, 'lists/')
