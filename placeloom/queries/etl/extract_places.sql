SELECT brand, file_name, place_ref, place_name, partners,
    CASE WHEN json_type(doc, '$.temporaryClosures') IS DISTINCT FROM 'NULL' THEN [
        {
            'from_date': CASE WHEN json_type(c) = 'VARCHAR' THEN c ->> '$' ELSE c ->> 'from' END,
            'till_date': c ->> 'till'
        }
        FOR c IN json_extract(doc, '$.temporaryClosures[*]')
    ] END AS closures
FROM record_values
