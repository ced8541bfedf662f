WITH folder AS (
    SELECT file_name, file_text FROM place_files
    UNION ALL
    SELECT file_name, string_agg(line_text, chr(10) ORDER BY line_id)
    FROM place_lines
    WHERE file_name NOT IN (SELECT file_name FROM place_files)
    GROUP BY file_name
),
files AS MATERIALIZED (
    SELECT file_name, try_cast(file_text AS JSON) AS whole,
        list_filter(
            [try_cast(line AS JSON) FOR line IN string_split(file_text, chr(10))],
            lambda doc: json_type(doc) = 'OBJECT'
        ) AS line_records,
        CASE
            WHEN regexp_full_match(file_text, '[ \t\r\n]*') THEN 'blank'
            WHEN json_type(whole) IN ('OBJECT', 'ARRAY') THEN 'document'
            WHEN len(line_records) > 0 THEN 'lines'
            ELSE 'unreadable'
        END AS verdict
    FROM folder
    WHERE regexp_full_match(file_name, '(clp|okay|spar|dats|cogo)-.*\.json')
),
loaded AS (
    SELECT file_name, unnest(CASE json_type(whole)
        WHEN 'OBJECT' THEN [whole]
        WHEN 'ARRAY' THEN [e FOR e IN json_extract(whole, '$[*]') IF json_type(e) = 'OBJECT']
        ELSE line_records
    END) AS doc
    FROM files
),
coded AS (
    SELECT file_name, (doc -> 'address') ->> list_min([
        k FOR k IN json_keys(doc, '$.address') IF regexp_matches(k, '(?i)postal|zip|postcode')
    ]) AS postal_code
    FROM loaded
)
SELECT f.file_name, split_part(f.file_name, '-', 1) AS brand, verdict,
    count(c.file_name) AS public_rows, count(c.file_name) AS sensitive_rows,
    count(province) AS with_province
FROM files f
LEFT JOIN coded c ON c.file_name = f.file_name
LEFT JOIN province_ranges
    ON try_cast(regexp_extract(postal_code, '^ *\+?([0-9]+) *$', 1) AS BIGINT)
        BETWEEN postal_from AND postal_till
GROUP BY f.file_name, verdict
