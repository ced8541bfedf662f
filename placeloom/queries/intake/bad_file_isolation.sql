SELECT file_name, brand, count(doc) AS record_count,
    CASE WHEN count(doc) = 0 THEN 'no_records'
        WHEN bool_or(kind NOT IN ('ARRAY', 'NULL')) THEN 'partners_not_list'
        WHEN bool_and(kind = 'NULL') THEN 'partners_all_null' ELSE 'loaded' END AS verdict,
    if(verdict = 'loaded', record_count, 0) AS loaded_rows
FROM brand_lines
LEFT JOIN (SELECT line_id, doc, json_type(doc, '$.sellingPartners') AS kind FROM records)
    USING (line_id)
GROUP BY file_name, brand
