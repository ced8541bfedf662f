WITH cleaned AS (
    SELECT request_id, [
        lower(trim(regexp_replace(
            coalesce(item, 'none'), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g'
        ), '''"'))
        FOR item IN coalesce(string_split(brands_text, ','), brands_list)
    ] AS items
    FROM brand_requests
),
distinct_items AS (
    SELECT *, coalesce(
        list_filter(items, lambda item, i: item <> '' AND list_position(items, item) = i), []
    ) AS brands
    FROM cleaned
)
SELECT request_id, brands,
    [b FOR b IN brands IF b NOT IN ('clp', 'okay', 'spar', 'dats', 'cogo')] AS invalid_brands,
    CASE WHEN items IS NULL THEN 'no_input' WHEN len(brands) = 0 THEN 'empty'
        WHEN len(invalid_brands) > 0 THEN 'invalid' ELSE 'ok' END AS verdict
FROM distinct_items
