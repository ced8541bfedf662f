-- Views that the queries' DuckDB statements share. They favour plainness over speed.
WITH brand_lines AS (
    SELECT *,
        split_part(file_name, '-', 1) AS brand,
        CASE WHEN json_valid(line_text) THEN json_type(line_text) = 'OBJECT' ELSE false END
            AS is_record,
        regexp_full_match(line_text, '[ \t\r\n]*') AS is_blank
    FROM place_lines
    WHERE regexp_full_match(file_name, '(clp|okay|spar|dats|cogo)-.*\.json')
),
records AS MATERIALIZED (
    SELECT line_id, file_name, delivered_at, brand, line_text, try_cast(line_text AS JSON) AS doc
    FROM brand_lines
    WHERE is_record
),
record_objects AS (
    SELECT *,
        CASE WHEN json_type(doc, '$.address') = 'OBJECT'
            THEN (doc -> 'address')::MAP(VARCHAR, JSON) END AS address,
        CASE WHEN json_type(doc, '$.geoCoordinates') = 'OBJECT'
            THEN (doc -> 'geoCoordinates')::MAP(VARCHAR, JSON) END AS geo
    FROM records
),
record_keys AS (
    SELECT *,
        [k FOR k IN map_keys(address) IF regexp_matches(k, '(?i)postal|zip|postcode')]
            AS postal_keys,
        list_min([k FOR k IN map_keys(geo) IF regexp_matches(k, '(?i)lat')]) AS lat_key,
        list_min([k FOR k IN map_keys(geo) IF regexp_matches(k, '(?i)lon|lng')]) AS lon_key,
        ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS decimal_pattern
    FROM record_objects
),
record_values AS (
    SELECT *,
        doc ->> 'placeId' AS place_ref,
        doc ->> 'name' AS place_name,
        address[list_min(postal_keys)] ->> '$' AS postal_code,
        CASE WHEN lon_key IS NOT NULL AND regexp_full_match(geo[lat_key] ->> '$', decimal_pattern)
            THEN (geo[lat_key] ->> '$')::DOUBLE END AS lat,
        CASE WHEN lat_key IS NOT NULL AND regexp_full_match(geo[lon_key] ->> '$', decimal_pattern)
            THEN (geo[lon_key] ->> '$')::DOUBLE END AS lon,
        regexp_replace(address['streetName'] ->> '$', '(?s).+', '***') AS street_name,
        regexp_replace(address['houseNumber'] ->> '$', '(?s).+', '***') AS house_number,
        list_sort(list_distinct([
            lower(s ->> '$') FOR s IN json_extract(doc, '$.handoverServices[*]')
            IF json_type(s) = 'VARCHAR' AND (s ->> '$') <> ''
        ])) AS services,
        CASE coalesce(json_type(doc, '$.sellingPartners'), 'ARRAY')
            WHEN 'ARRAY' THEN json_extract_string(doc, '$.sellingPartners[*]')
            WHEN 'NULL' THEN NULL
            ELSE [doc ->> 'sellingPartners']
        END AS partners
    FROM record_keys
),
transformed AS (
    SELECT v.*, r.province
    FROM record_values v
    LEFT JOIN province_ranges r
        ON try_cast(regexp_extract(postal_code, '^ *\+?([0-9]+) *$', 1) AS BIGINT)
            BETWEEN postal_from AND postal_till
),
record_members AS (
    SELECT brand, file_name, delivered_at, unnest(map_entries(doc::MAP(VARCHAR, JSON))) AS member
    FROM records
),
record_fields AS (
    SELECT brand, file_name, delivered_at, parent_key, member.key AS field_key,
        CASE coalesce(json_type(member.value), 'NULL')
            WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
            WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number'
        END AS json_kind
    FROM (
        SELECT brand, file_name, delivered_at, '' AS parent_key, member FROM record_members
        UNION ALL
        SELECT brand, file_name, delivered_at, member.key,
            unnest(map_entries(member.value::MAP(VARCHAR, JSON)))
        FROM record_members
        WHERE json_type(member.value) = 'OBJECT'
    )
),
listings AS (
    SELECT p.*,
        r.province,
        coalesce(r.province, 'Unknown') AS province_label,
        CASE WHEN r.province IS NOT NULL THEN trim(address.postal)::INTEGER END AS code,
        geo_coordinates.latitude AS lat,
        geo_coordinates.longitude AS lon,
        lat BETWEEN 49 AND 52 AND lon BETWEEN 2 AND 7 AS is_located,
        coalesce(list_sort(list_distinct([lower(s) FOR s IN handover_services IF s <> ''])), [])
            AS services,
        coalesce(list_distinct([s FOR s IN selling_partners IF s <> '']), []) AS partners
    FROM places p
    LEFT JOIN province_ranges r
        ON try_cast(regexp_extract(address.postal, '^ *\+?([0-9]+) *$', 1) AS BIGINT)
            BETWEEN postal_from AND postal_till
),
distances AS NOT MATERIALIZED (
    SELECT a.place_id, a.brand, b.place_id AS other_id, b.brand AS other_brand,
        2 * 6371000 * asin(sqrt(
            pow(sin(radians(b.lat - a.lat) / 2), 2)
            + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
        )) AS metres
    FROM listings a
    JOIN listings b ON a.place_id <> b.place_id
    WHERE a.is_located AND b.is_located
),
usable_closures AS (
    SELECT place_id, brand,
        try_cast(c.from_date AS DATE) AS first_day,
        try_cast(coalesce(c.till_date, c.from_date) AS DATE) AS last_day
    FROM (SELECT place_id, brand, unnest(temporary_closures) AS c FROM places)
    WHERE regexp_full_match(c.from_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND regexp_full_match(coalesce(c.till_date, c.from_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        AND first_day <= last_day
),
closed_days AS (
    SELECT DISTINCT place_id, brand, first_day + unnest(range(last_day - first_day + 1))::INTEGER
        AS closed_day
    FROM usable_closures
),
applicable_updates AS (
    SELECT DISTINCT * FROM place_updates WHERE place_id IS NOT NULL AND changed_at IS NOT NULL
),
images AS (
    SELECT *, false AS is_removed FROM places
    UNION ALL BY NAME
    SELECT * FROM applicable_updates
),
current_places AS (
    SELECT * FROM images
    QUALIFY row_number() OVER (
        PARTITION BY place_id ORDER BY changed_at DESC NULLS LAST, update_id DESC
    ) = 1 AND NOT is_removed
)
