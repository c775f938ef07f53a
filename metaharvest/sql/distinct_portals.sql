SELECT line AS portal_url, min({'path': path, 'line_no': line_no}).path AS first_path,
       min({'path': path, 'line_no': line_no}).line_no AS first_line_no, count(*) AS copies
FROM source_lines WHERE starts_with(path, 'lists/') AND contains(line, 'http')
GROUP BY line
