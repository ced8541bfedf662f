WITH RECURSIVE fields(brand, parent, field_path, value) AS (
    SELECT brand, '', '/' || replace(replace(member.key, '~', '~0'), '/', '~1'), member.value
    FROM record_members
    WHERE member.key NOT IN ('address', 'geoCoordinates', 'handoverServices', 'sellingPartners',
        'temporaryClosures', 'placeSearchOpeningHours')
    UNION ALL
    SELECT brand, field_path,
        field_path || '/' || replace(replace(member.key, '~', '~0'), '/', '~1'), member.value
    FROM (
        SELECT brand, field_path, unnest(map_entries(value::MAP(VARCHAR, JSON))) AS member
        FROM fields
        WHERE json_type(value) = 'OBJECT'
    )
),
filled AS (
    SELECT *, json_type(value) AS kind FROM fields WHERE json_type(value) <> 'NULL'
),
types AS (
    SELECT field_path,
        CASE
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string'
        END AS stored_type
    FROM filled
    GROUP BY field_path
),
stored AS (
    SELECT *, CASE WHEN stored_type IN ('bigint', 'double') THEN value::DOUBLE END AS number
    FROM filled f
    JOIN types USING (field_path)
    WHERE NOT EXISTS (
        FROM types t
        WHERE t.stored_type <> 'struct' AND starts_with(f.field_path, t.field_path || '/')
    )
)
SELECT brand, field_path, stored_type, count(*) AS value_count,
    CASE
        WHEN stored_type = 'double' THEN count(DISTINCT number)
        WHEN stored_type NOT IN ('array', 'struct') THEN count(DISTINCT value ->> '$')
    END AS distinct_count,
    sum(number) AS number_sum
FROM stored
GROUP BY brand, field_path, stored_type
