WITH documents AS MATERIALIZED (
    SELECT file_name, try_cast(file_text AS JSON) AS doc
    FROM place_files
    WHERE regexp_full_match(file_name, '(clp|okay|spar|dats|cogo)-.*\.json')
),
objects AS (
    SELECT file_name,
        CASE WHEN json_type(doc) = 'OBJECT' THEN [doc]
            ELSE [e FOR e IN json_extract(doc, '$[*]') IF json_type(e) = 'OBJECT'] END AS docs
    FROM documents
),
numbered AS (
    SELECT file_name, generate_subscripts(docs, 1)::INTEGER AS record_no, unnest(docs) AS doc
    FROM objects
),
coded AS (
    SELECT *, (doc -> 'address') ->> list_min([
        k FOR k IN json_keys(doc, '$.address') IF regexp_matches(k, '(?i)postal|zip|postcode')
    ]) AS postal_code
    FROM numbered
)
SELECT file_name, record_no, split_part(file_name, '-', 1) AS brand, doc ->> 'placeId' AS place_ref,
    doc ->> 'name' AS place_name, postal_code, province
FROM coded
LEFT JOIN province_ranges
    ON try_cast(regexp_extract(postal_code, '^ *\+?([0-9]+) *$', 1) AS BIGINT)
        BETWEEN postal_from AND postal_till
