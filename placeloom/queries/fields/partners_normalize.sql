WITH shaped AS (
    SELECT line_id, brand, partners,
        CASE coalesce(json_type(doc, '$.sellingPartners'), '') WHEN '' THEN 'absent'
            WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'array' ELSE 'single' END AS source_shape
    FROM record_values
)
SELECT line_id, generate_subscripts(partners, 1)::INTEGER AS element_no, brand, source_shape,
    unnest(partners) AS partner
FROM shaped
UNION ALL
SELECT line_id, 0, brand, source_shape, NULL FROM shaped WHERE coalesce(len(partners), 0) = 0
