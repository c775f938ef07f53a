SELECT path, line_no,
       nullif(string_split(line, ',')[1], '\N') AS name,
       nullif(string_split(line, ',')[2], '\N') AS buyer,
       CASE WHEN regexp_full_match(nullif(string_split(line, ',')[3], '\N'), '[+-]?[0-9]+')
            THEN TRY_CAST(string_split(line, ',')[3] AS INTEGER) END AS units
FROM source_lines WHERE starts_with(path, 'loads/')
