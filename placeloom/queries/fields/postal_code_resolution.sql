SELECT line_id, brand, list_min(postal_keys) AS postal_key, postal_code, province,
    CASE WHEN address IS NULL THEN 'no_address' WHEN postal_key IS NULL THEN 'no_key'
        WHEN postal_code IS NULL THEN 'no_value'
        WHEN NOT regexp_full_match(postal_code, ' *[+-]?[0-9]+ *') THEN 'not_integer'
        WHEN province IS NULL THEN 'out_of_range' ELSE 'ok' END AS outcome,
    coalesce(list_unique([address[k] ->> '$' FOR k IN postal_keys]) > 1, false) AS has_conflict
FROM transformed
