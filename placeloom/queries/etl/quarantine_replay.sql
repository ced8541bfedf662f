WITH quarantined AS (
    SELECT * FROM brand_lines WHERE NOT is_record AND NOT is_blank
),
documents AS MATERIALIZED (
    SELECT file_name, brand, min(line_id) AS line_id,
        try_cast(string_agg(line_text, chr(10) ORDER BY line_id) AS JSON) AS whole
    FROM quarantined
    GROUP BY file_name, brand
    HAVING json_type(whole) IN ('OBJECT', 'ARRAY')
),
beginnings AS (
    SELECT line_id, brand, string_split(line_text, ',') AS parts,
        [try_cast(array_to_string(parts[:n], ',') || '}' AS JSON) FOR n IN range(1, len(parts))]
            AS closed
    FROM quarantined
    WHERE file_name NOT IN (SELECT file_name FROM documents)
),
repaired AS (
    SELECT line_id, brand, 'rejoined' AS repair,
        CASE WHEN json_type(whole) = 'OBJECT' THEN [whole]
            ELSE [e FOR e IN json_extract(whole, '$[*]') IF json_type(e) = 'OBJECT'] END AS docs
    FROM documents
    UNION ALL
    SELECT line_id, brand, 'shortened', [doc FOR doc IN closed IF json_type(doc) = 'OBJECT'][-1:]
    FROM beginnings
),
numbered AS (
    SELECT *, generate_subscripts(docs, 1)::INTEGER AS record_no, unnest(docs) AS doc FROM repaired
)
SELECT line_id, record_no, brand, repair, doc ->> 'placeId' AS place_ref,
    doc ->> 'name' AS place_name,
    (doc -> 'address') ->> list_min([
        k FOR k IN json_keys(doc, '$.address') IF regexp_matches(k, '(?i)postal|zip|postcode')
    ]) AS postal_code
FROM numbered
