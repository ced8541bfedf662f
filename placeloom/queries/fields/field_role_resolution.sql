WITH roles (parent_key, role_name, pattern) AS (
    VALUES ('address', 'postal', 'postal|zip|postcode'), ('address', 'house', 'house|number'),
        ('address', 'street', 'street|road|avenue|lane'),
        ('geoCoordinates', 'latitude', 'lat'), ('geoCoordinates', 'longitude', 'lon|lng')
),
nested_keys AS (
    SELECT line_id, brand, 'address' AS parent_key, unnest(map_keys(address)) AS field_key
    FROM record_objects
    UNION ALL
    SELECT line_id, brand, 'geoCoordinates', unnest(map_keys(geo)) FROM record_objects
),
judged AS (
    SELECT k.*, role_name, min(field_key) OVER (PARTITION BY line_id, role_name) AS first_key
    FROM nested_keys k
    LEFT JOIN roles ON roles.parent_key = k.parent_key AND regexp_matches(lower(field_key), pattern)
)
SELECT brand, parent_key, field_key, coalesce(role_name, 'none') AS field_role,
    count(*) AS record_count,
    count(role_name) FILTER (role_name IN ('house', 'street') OR field_key = first_key)
        AS chosen_count
FROM judged
GROUP BY brand, parent_key, field_key, role_name
