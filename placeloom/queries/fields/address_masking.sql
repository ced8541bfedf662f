SELECT line_id, e.key AS field_key, brand,
    regexp_matches(e.key, '(?i)house|number') AS is_house,
    regexp_matches(e.key, '(?i)street|road|avenue|lane') AS is_street,
    regexp_replace(e.value ->> '$', '(?s).+', '***') AS masked_value
FROM (SELECT line_id, brand, unnest(map_entries(address)) AS e FROM record_objects)
WHERE is_house OR is_street
