WITH files AS (
    SELECT brand, file_name,
        lag(file_name) OVER (PARTITION BY brand ORDER BY min(delivered_at), file_name)
            AS previous_file
    FROM records
    GROUP BY brand, file_name
),
kinds AS (
    SELECT file_name, parent_key, field_key,
        string_agg(DISTINCT json_kind, ',' ORDER BY json_kind) AS kinds
    FROM record_fields
    WHERE json_kind <> 'null'
    GROUP BY ALL
),
earlier AS (
    SELECT files.file_name, parent_key, field_key, kinds
    FROM files JOIN kinds ON kinds.file_name = files.previous_file
)
SELECT file_name, parent_key, field_key, brand, previous_file,
    earlier.kinds AS old_kinds, kinds.kinds AS new_kinds,
    CASE WHEN old_kinds IS NULL THEN 'added' WHEN new_kinds IS NULL THEN 'dropped'
        ELSE 'retyped' END AS drift
FROM kinds
FULL JOIN earlier USING (file_name, parent_key, field_key)
JOIN files USING (file_name)
WHERE previous_file IS NOT NULL AND old_kinds IS DISTINCT FROM new_kinds
