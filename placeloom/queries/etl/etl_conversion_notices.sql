WITH shapes AS (
    SELECT *,
        [json_type(e) FOR e IN json_extract(doc, '$.sellingPartners[*]')] AS partner_kinds,
        [json_type(e) FOR e IN json_extract(doc, '$.temporaryClosures[*]')] AS closure_kinds,
        ['BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN', 'ARRAY'] AS odd_kinds
    FROM record_values
),
noticed AS (
    SELECT file_name, brand, line_id, unnest([
        CASE WHEN json_type(doc, '$.sellingPartners') NOT IN ('ARRAY', 'NULL')
            OR list_has_any(partner_kinds, odd_kinds || ['OBJECT']) THEN 'partners_converted' END,
        CASE WHEN list_contains(closure_kinds, 'VARCHAR') THEN 'closures_converted' END,
        CASE WHEN json_type(doc, '$.temporaryClosures') NOT IN ('ARRAY', 'NULL')
            OR list_has_any(closure_kinds, odd_kinds) THEN 'closures_discarded' END,
        CASE WHEN json_type(doc, '$.handoverServices') NOT IN ('ARRAY', 'NULL')
            THEN 'services_discarded' END,
        CASE WHEN json_type(doc, '$.address') <> 'NULL' AND list_min(postal_keys) IS NULL
            THEN 'postal_key_missing' END,
        CASE
            WHEN coalesce(json_type(doc, '$.geoCoordinates'), 'NULL') = 'NULL' THEN NULL
            WHEN lat_key IS NULL OR lon_key IS NULL THEN 'coordinates_retained'
            WHEN (geo[lat_key] ->> '$') IS NOT NULL AND lat IS NULL
                OR (geo[lon_key] ->> '$') IS NOT NULL AND lon IS NULL THEN 'coordinate_discarded'
        END
    ]) AS notice
    FROM shapes
)
SELECT file_name, notice, brand, count(*) AS record_count, min(line_id) AS first_line_id
FROM noticed
WHERE notice IS NOT NULL
GROUP BY file_name, notice, brand
