SELECT file_name,
    nullif(regexp_extract(file_name, '^(clp|okay|spar|dats|cogo)-.*\.json$', 1), '') AS brand,
    CASE WHEN brand IS NULL THEN 'stray' WHEN brand IN ('clp', 'dats') THEN 'read'
        ELSE 'not_selected' END AS verdict,
    count(*) AS line_count, sum(strlen(line_text) + 1)::BIGINT AS byte_count,
    min(delivered_at) AS delivered_at
FROM place_lines
GROUP BY file_name
