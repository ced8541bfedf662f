WITH closures AS (
    SELECT line_id, brand, generate_subscripts(found, 1)::INTEGER AS element_no, unnest(found) AS c
    FROM (SELECT *, json_extract(doc, '$.temporaryClosures[*]') AS found FROM records)
)
SELECT line_id, element_no, brand,
    CASE json_type(c) WHEN 'OBJECT' THEN 'object' WHEN 'VARCHAR' THEN 'string' ELSE 'other' END
        AS source_shape,
    CASE WHEN json_type(c) = 'VARCHAR' THEN c ->> '$' ELSE c ->> 'from' END AS from_date,
    c ->> 'till' AS till_date
FROM closures
UNION ALL
SELECT line_id, 0, brand, 'discarded', NULL, NULL
FROM records
WHERE json_type(doc, '$.temporaryClosures') NOT IN ('ARRAY', 'NULL')
