SELECT line_id, file_name, brand,
    if(regexp_matches(line_text, '^[ \t\r\n]*\{'), 'broken_object', 'not_an_object') AS reason,
    line_text
FROM brand_lines
WHERE NOT is_record AND NOT is_blank
